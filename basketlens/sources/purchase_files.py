"""Purchase lines and the catalogue as delivered: folders of headed CSV files.

The tables they give fit wherever the stored ones do, for example
``MemberStudy(spark, lines=read_line_files(...), products=read_catalogue_files(...))``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.sources.csv_files import list_files, read_headed_csv
from basketlens.sources.tables import PRODUCTS, PURCHASE_LINES

#: Header in the files, by column of the table.
LINE_HEADERS = {"line_id": "line_id", "member_number": "Member_number", "purchase_date": "Date",
                "product_id": "productId", "items": "items", "loaded_at": "loaded_at"}
CATALOGUE_HEADERS = {"product_id": "productId", "product_name": "productName", "price": "price", "category": "Category"}


def _read(spark: SparkSession, folder: str, headers: dict[str, str], schema) -> DataFrame:
    kinds = {headers[field.name]: field.dataType.simpleString() for field in schema}
    rows = read_headed_csv(spark, list_files(spark, folder), kinds)
    return rows.select(*(F.col(header).alias(name) for name, header in headers.items()))


def read_line_files(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase lines, one row per data row, copies included."""
    return _read(spark, folder, LINE_HEADERS, PURCHASE_LINES)


def read_catalogue_files(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue listings, one row per data row."""
    return _read(spark, folder, CATALOGUE_HEADERS, PRODUCTS)


def scan_purchase_files(spark: SparkSession, line_folder: str, catalogue_folder: str) -> DataFrame:
    """All rows of both deliveries, told apart by ``source``; columns a file lacks are null."""
    lines = read_line_files(spark, line_folder).select(F.lit("lines").alias("source"), "*")
    listings = read_catalogue_files(spark, catalogue_folder).select(F.lit("products").alias("source"), "*")
    return lines.unionByName(listings, allowMissingColumns=True)
