"""Typed readers for the input tables.

Each table is read with an explicit schema, so a changed export fails at the
scan instead of silently changing types downstream.  Paths are arguments; a
table named ``t`` lives at ``<base_dir>/t.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PURCHASE_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("member_number", T.LongType()),
    T.StructField("purchase_date", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("items", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("price", T.DecimalType(10, 2)),
    T.StructField("category", T.StringType()),
])

PRODUCT_REVISIONS = T.StructType([
    T.StructField("revision_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("price", T.DecimalType(10, 2)),
    T.StructField("category", T.StringType()),
    T.StructField("revised_at", T.TimestampNTZType()),
])

SCORE_UPLOADS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("upload_name", T.StringType()),
    T.StructField("r", T.IntegerType()),
    T.StructField("f", T.IntegerType()),
    T.StructField("m", T.IntegerType()),
])

VALUE_UPLOADS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("upload_name", T.StringType()),
    T.StructField("recency", T.DoubleType()),
    T.StructField("frequency", T.DoubleType()),
    T.StructField("monetary", T.DoubleType()),
    T.StructField("category_diversity", T.DoubleType()),
])

#: Columns that some exports leave out; they read as null.
OPTIONAL_COLUMNS = ["category_diversity"]

SCHEMAS = {
    "purchase_lines": PURCHASE_LINES,
    "products": PRODUCTS,
    "product_revisions": PRODUCT_REVISIONS,
    "score_uploads": SCORE_UPLOADS,
    "value_uploads": VALUE_UPLOADS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema; a column that the file lacks is named."""
    stored = spark.read.parquet(table_path(base_dir, name))
    require_columns(stored, [c for c in SCHEMAS[name].names if c not in OPTIONAL_COLUMNS], name)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def purchase_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "purchase_lines")


def products(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "products")


def product_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "product_revisions")


def score_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "score_uploads")


def value_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "value_uploads")


def require_columns(df: DataFrame, required: list[str], what: str = "input") -> None:
    """Fail before any work when required columns are missing, naming them."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")
