"""Purchase-line cleaning and enrichment.

A line id never changes content apart from ``loaded_at``; copies and late
re-deliveries therefore collapse to one line by a single shuffle on
``line_id`` (unique keys, so no skew), keeping the earliest load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.dates import purchase_time, year_month


def distinct_lines(lines: DataFrame) -> DataFrame:
    """The earliest loaded copy of each ``line_id``, whole: its nulls stay null.

    Later copies add nothing, so the result doesn't depend on how deliveries are batched.
    """
    # Lines are sent to their copies first: few are copies, so comparing them where they are read
    # would sort all of them for nothing.
    copies = Window.partitionBy("line_id").orderBy(F.asc_nulls_last("loaded_at"))
    nth = lines.repartition("line_id").select("line_id", *[c for c in lines.columns if c != "line_id"], F.row_number().over(copies).alias("nth_copy"))
    return nth.where("nth_copy = 1").drop("nth_copy")


def with_purchase_time(lines: DataFrame) -> DataFrame:
    """Add ``purchased_at`` parsed from ``purchase_date`` (null when it does not parse)."""
    return lines.withColumn("purchased_at", purchase_time("purchase_date"))


def catalogue_summary(products: DataFrame) -> DataFrame:
    """One row per product id summarising all of its catalogue listings.

    ``listings`` counts the rows, ``price_sum`` adds their non-null prices and
    ``categories`` holds their distinct non-null categories.  A line joined to
    this summary gives the same totals as a line joined to every listing, since
    sum(items * price_i) = items * sum(price_i); it keeps one row per line.
    """
    return (products.where(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.sum("price").alias("price_sum"),
                 F.collect_set("category").alias("categories")))


def line_measures(lines: DataFrame, summary: DataFrame) -> DataFrame:
    """Per line: joined row count, counted rows, amount and categories.

    ``joined_rows`` = max(1, listings); ``counted_rows`` is that for a non-null
    product id and 0 otherwise; ``amount`` = items * price_sum (null when either
    is null); ``categories`` is empty for an unknown product.
    """
    j = lines.join(summary, "product_id", "left")
    joined = F.greatest(F.coalesce(F.col("listings"), F.lit(0)), F.lit(1))
    return (j.withColumn("joined_rows", joined)
             .withColumn("counted_rows",
                         F.when(F.col("product_id").isNotNull(), joined).otherwise(F.lit(0)))
             .withColumn("amount", F.col("items") * F.col("price_sum"))
             .withColumn("categories", F.coalesce(F.col("categories"),
                                                  F.array().cast("array<string>")))
             .drop("listings", "price_sum"))


def enrich(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each distinct line joined to every catalogue listing of its product.

    Unknown or null product ids keep one row with null product fields.
    """
    dl = with_purchase_time(distinct_lines(lines))
    cat = products.select("product_id", "product_name", "price", "category")
    out = dl.join(cat, "product_id", "left")
    return out.select(
        "line_id", "member_number", "purchased_at", "product_id", "items",
        "product_name", "price", "category",
        (F.col("items") * F.col("price")).cast("decimal(38,2)").alias("amount"),
        year_month("purchased_at").alias("year_month"))
