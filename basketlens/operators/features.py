"""Per-member recency, frequency, spend and category diversity.

Plan shape: scan -> dedup by line_id (one shuffle) -> broadcast join to the
one-row-per-product catalogue summary -> partial + final aggregate by member
(the second shuffle moves only partial aggregates, so a house card holding a
large share of lines costs no more than any other key).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.dates import floor_days_between, shift_days, year_month
from basketlens.operators.lines import (catalogue_summary, distinct_lines, line_measures,
                                        with_purchase_time)

FEATURES = ["recency", "frequency", "monetary", "category_diversity"]
LINE_COLUMNS = ["line_id", "member_number", "purchase_date", "product_id", "items", "loaded_at"]
#: Categories marked by the bits of one number, and categories that are marked at all.
MARKS, MOST_MARKED = 60, 240


def measured_lines(lines: DataFrame, products: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Distinct lines with purchase time and per-line measures against the catalogue.

    Purchase times are parsed before lines are sent to their copies, as they are shorter than text.
    ``summary`` is the catalogue's ``catalogue_summary``, to which columns may have been added.
    """
    timed = with_purchase_time(lines.select(*LINE_COLUMNS)).drop("purchase_date")
    return line_measures(distinct_lines(timed), summary or catalogue_summary(products))


def aggregate_members(measured: DataFrame) -> DataFrame:
    """Member aggregates from measured lines; the null member is kept as its own group.

    Columns: member_number, last_purchased_at, frequency, monetary, categories.
    All four aggregates merge associatively, so partial aggregation applies and
    stored aggregates can be merged with new ones later.
    """
    return (measured.groupBy("member_number")
            .agg(F.max("purchased_at").alias("last_purchased_at"),
                 F.sum("counted_rows").cast("long").alias("frequency"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("monetary"),
                 all_categories([]).alias("categories")))


def category_names(products: DataFrame) -> list[str]:
    """The catalogue's categories in order, or none if there are more than ``MOST_MARKED``."""
    known = products.where("product_id is not null and category is not null").select("category").distinct()
    names = sorted(row[0] for row in known.limit(MOST_MARKED + 1).collect())
    return names if len(names) <= MOST_MARKED else []


def _words(names: Sequence[str]) -> dict[str, Sequence[str]]:
    return {f"marks{i}": names[i:i + MARKS] for i in range(0, len(names), MARKS)}


def with_marks(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add numbers whose bits tell which of ``names`` are among a row's categories."""
    def marks(word: Sequence[str]) -> Column:
        def bit(name: Column) -> Column:
            place = F.array_position(F.array(*map(F.lit, word)), name)
            return F.when(place > 0, F.call_function("shiftleft", F.lit(1).cast("long"), (place - 1).cast("int"))).otherwise(F.lit(0).cast("long"))
        return F.aggregate("categories", F.lit(0).cast("long"), lambda found, name: found.bitwiseOR(bit(name)))
    return rows.withColumns({column: marks(word) for column, word in _words(names).items()}) if names else rows


def all_categories(names: Sequence[str]) -> Column:
    """The distinct categories of a group's rows, in order.

    Rows that were marked with ``names`` are gathered bit by bit, which needs neither sorting nor
    lists of text on the way; without names, lists are gathered.
    """
    def marked(column: str, word: Sequence[str]) -> Column:
        marks = F.coalesce(F.bit_or(column), F.lit(0).cast("long"))
        return F.filter(F.array(*map(F.lit, word)), lambda _, i: F.call_function("shiftright", marks, i.cast("int")).bitwiseAND(F.lit(1)) == 1)
    if not names:
        return F.array_sort(F.array_distinct(F.flatten(F.collect_set("categories"))))
    return F.concat(*[marked(column, word) for column, word in _words(names).items()])


def months_of_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """``member_months`` straight from raw purchase lines and the catalogue."""
    names = category_names(products)
    return member_months(measured_lines(lines, products, with_marks(catalogue_summary(products), names)), names)


def member_months(measured: DataFrame, names: Sequence[str] = ()) -> DataFrame:
    """Purchases per member and month from measured lines.

    Columns: member_number, year_month, lines, frequency, amount, categories,
    last_purchased_at.  Lines without a purchase time form a row with a null month, those
    without a member are rows of the null member.  ``names`` are those it was marked with.
    """
    return (measured.groupBy("member_number", year_month("purchased_at").alias("year_month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("counted_rows").cast("long").alias("frequency"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("amount"),
                 all_categories(names).alias("categories"),
                 F.max("purchased_at").alias("last_purchased_at")))


def aggregates_from_months(months: DataFrame, names: Sequence[str] = ()) -> DataFrame:
    """Member aggregates, as ``aggregate_members`` gives them, from the rows of ``member_months``.

    ``names`` are all categories in them; without, they are gathered as lists.
    """
    return (with_marks(months, names).groupBy("member_number")
            .agg(F.max("last_purchased_at").alias("last_purchased_at"),
                 F.sum("frequency").cast("long").alias("frequency"),
                 F.sum("amount").cast("decimal(38,2)").alias("monetary"),
                 all_categories(names).alias("categories")))


def member_aggregates(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Member aggregates straight from raw purchase lines and the catalogue."""
    return aggregate_members(measured_lines(lines, products))


def merge_aggregates(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merge two aggregate tables over disjoint line sets (an upsert by member)."""
    return combine_aggregates(stored.unionByName(new))


def combine_aggregates(parts: DataFrame) -> DataFrame:
    """One row per member from member aggregates over disjoint line sets."""
    return (parts.groupBy("member_number")
            .agg(F.max("last_purchased_at").alias("last_purchased_at"),
                 F.sum("frequency").cast("long").alias("frequency"),
                 F.sum("monetary").cast("decimal(38,2)").alias("monetary"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("categories"))))
                 .alias("categories")))


def latest_purchase(aggregates: DataFrame) -> Column:
    """Scalar subquery: latest purchase time over all lines, members or not."""
    return aggregates.select(F.max("last_purchased_at")).scalar()


def features_from_aggregates(aggregates: DataFrame, anchor: Column | None = None,
                             offset_days: int = 0) -> DataFrame:
    """Member feature table from aggregates; recency counts whole days to the anchor."""
    anchor = latest_purchase(aggregates) if anchor is None else anchor
    anchor = shift_days(anchor, offset_days)
    return (aggregates.where(F.col("member_number").isNotNull())
            .select("member_number",
                    floor_days_between(F.col("last_purchased_at"), anchor).alias("recency"),
                    "frequency", "monetary",
                    F.size("categories").cast("long").alias("category_diversity")))


def customer_features(lines: DataFrame, products: DataFrame) -> DataFrame:
    """member_number, recency, frequency, monetary decimal(38,2), category_diversity."""
    return features_from_aggregates(member_aggregates(lines, products))


def impute(features: DataFrame) -> DataFrame:
    """Missing recency becomes the largest recency; other missing features become 0."""
    worst = features.select(F.max("recency")).scalar()
    return features.select(
        "member_number",
        F.coalesce(F.col("recency"), worst).alias("recency"),
        F.coalesce(F.col("frequency"), F.lit(0)).cast("long").alias("frequency"),
        F.coalesce(F.col("monetary"), F.lit(0)).cast("decimal(38,2)").alias("monetary"),
        F.coalesce(F.col("category_diversity"), F.lit(0)).cast("long").alias("category_diversity"))
