"""Purchase-line jobs: date parsing, recency, enrichment, ingestion, catalogue gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.dates import (floor_days_between, purchase_time, purchase_time_strict,
                                        shift_days, year_month)
from basketlens.operators.lines import distinct_lines, enrich
from basketlens.plans.sql_fragments import LINES
from basketlens.session import scratch_path
from basketlens.sources import tables

CLEAN_COLUMNS = ["line_id", "member_number", "purchased_at", "product_id", "items", "loaded_at",
                 "purchase_month"]


def parse_purchase_dates(spark: SparkSession, data_dir: str, mode: str = "coerce") -> DataFrame:
    """Purchase date text to timestamps, one row per line id.

    ``coerce`` turns unparseable text into null; ``strict`` fails the job on the
    first such value, naming it.
    """
    if mode not in ("coerce", "strict"):
        raise ValueError(f"mode must be 'coerce' or 'strict', got {mode!r}")
    parse = purchase_time if mode == "coerce" else purchase_time_strict
    dl = distinct_lines(tables.purchase_lines(spark, data_dir).select("line_id", "purchase_date", "loaded_at"))
    return dl.select("line_id", "purchase_date", parse("purchase_date").alias("purchased_at"))


def recency_days(spark: SparkSession, data_dir: str, anchor: str | None = None,
                 offset_days: int = 0) -> DataFrame:
    """Last purchase time and floored whole days to the anchor (plus offset) per member."""
    dl = distinct_lines(tables.purchase_lines(spark, data_dir)
                        .select("line_id", "member_number", "purchase_date", "loaded_at"))
    dl = dl.withColumn("purchased_at", purchase_time("purchase_date"))
    per = dl.groupBy("member_number").agg(F.max("purchased_at").alias("last_purchased_at"))
    if anchor is None:
        anchor_col = per.select(F.max("last_purchased_at")).scalar()
    else:
        anchor_col = F.lit(anchor).cast("timestamp_ntz")
    anchor_col = shift_days(anchor_col, offset_days)
    return (per.where(F.col("member_number").isNotNull())
            .select("member_number", "last_purchased_at",
                    floor_days_between(F.col("last_purchased_at"), anchor_col).alias("recency")))


def enrich_purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct line joined to every catalogue listing of its product."""
    return enrich(tables.purchase_lines(spark, data_dir), tables.products(spark, data_dir))


def clean_lines(raw: DataFrame) -> DataFrame:
    """One row per line id (earliest load) with purchase time and month."""
    dl = distinct_lines(raw.select(*tables.PURCHASE_LINES.fieldNames()))
    return (dl.withColumn("purchased_at", purchase_time("purchase_date"))
            .withColumn("purchase_month", year_month("purchased_at")))


def ingest_lines(raw: DataFrame, clean_path: str, quarantine_path: str) -> tuple[str, str]:
    """Write the clean line table (partitioned by purchase month) and the quarantine.

    Both outputs are replaced as a whole, so rerunning on the same input leaves
    them unchanged.  Lines whose date does not parse go to the quarantine with
    their raw text; every distinct line id lands in exactly one output.
    """
    cl = clean_lines(raw)
    (cl.where(F.col("purchased_at").isNotNull()).select(*CLEAN_COLUMNS)
     .hint("rebalance", "purchase_month")
     .write.mode("overwrite").partitionBy("purchase_month").parquet(clean_path))
    (cl.where(F.col("purchased_at").isNull())
     .select("line_id", "member_number", "purchase_date", "product_id", "items", "loaded_at")
     .write.mode("overwrite").parquet(quarantine_path))
    return clean_path, quarantine_path


def read_clean_lines(spark: SparkSession, clean_path: str) -> DataFrame:
    return spark.read.parquet(clean_path).select(*CLEAN_COLUMNS)


def ingest_purchase_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest raw purchase lines into the clean line table; returns the stored table."""
    out = out_dir or scratch_path(spark, "ingest")
    clean, _ = ingest_lines(tables.purchase_lines(spark, data_dir), f"{out}/clean",
                            f"{out}/quarantine")
    return read_clean_lines(spark, clean)


def unmatched_product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose product is missing from the catalogue, per product id (nulls as one row)."""
    dl = distinct_lines(tables.purchase_lines(spark, data_dir))
    known = tables.products(spark, data_dir).select("product_id").distinct()
    unmatched = dl.join(known, "product_id", "left_anti")
    return (unmatched.withColumn("purchased_at", purchase_time("purchase_date"))
            .groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.coalesce(F.sum("items"), F.lit(0)).cast("long").alias("items_total"),
                 F.count_distinct("member_number").alias("members"),
                 F.min("purchased_at").alias("first_purchased_at"),
                 F.max("purchased_at").alias("last_purchased_at")))


# DuckDB restatements of the jobs above, used as independent checks.
PARSE_PURCHASE_DATES_SQL = "WITH " + LINES + "\nSELECT line_id, purchase_date, purchased_at FROM parsed"

RECENCY_DAYS_SQL = "WITH " + LINES + """,
anchor AS (SELECT max(purchased_at) AS a FROM parsed)
SELECT member_number, max(purchased_at) AS last_purchased_at,
       CAST(floor((epoch_us((SELECT a FROM anchor)) - epoch_us(max(purchased_at)))
                  / 86400000000.0) AS BIGINT) AS recency
FROM parsed WHERE member_number IS NOT NULL GROUP BY member_number"""

ENRICH_PURCHASE_LINES_SQL = "WITH " + LINES + """
SELECT l.line_id, l.member_number, l.purchased_at, l.product_id, l.items,
       c.product_name, c.price, c.category,
       CAST(l.items * c.price AS DECIMAL(38,2)) AS amount,
       strftime(l.purchased_at, '%Y-%m') AS year_month
FROM parsed l LEFT JOIN products c ON l.product_id = c.product_id"""

INGEST_PURCHASE_LINES_SQL = "WITH " + LINES + """
SELECT line_id, member_number, purchased_at, product_id, items, loaded_at,
       strftime(purchased_at, '%Y-%m') AS purchase_month
FROM parsed WHERE purchased_at IS NOT NULL"""

UNMATCHED_PRODUCT_REPORT_SQL = "WITH " + LINES + """
SELECT product_id, count(*) AS lines, CAST(coalesce(sum(items), 0) AS BIGINT) AS items_total,
       count(DISTINCT member_number) AS members,
       min(purchased_at) AS first_purchased_at, max(purchased_at) AS last_purchased_at
FROM parsed
WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products)
GROUP BY product_id"""
