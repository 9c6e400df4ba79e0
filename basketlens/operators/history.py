"""Members as they stood at the end of every month, rebuilt from their monthly purchases.

A member's recency, frequency and spend as of a month are running totals over the stored rows
per member and month, so no purchase line is read again however many months there are.  Scores
compare members within a month: the quartile edges of all months are found together, each month
being a group of its own.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.dates import floor_days_between
from basketlens.functions.rules import rfm_tier
from basketlens.operators.quantiles import exact_group_quantiles
from basketlens.operators.scoring import RFM_COLUMNS
from basketlens.operators.staging import materialize


def calendar(months: DataFrame) -> list[tuple[str, datetime]]:
    """Every month with a purchase by anyone, in order, and the latest purchase up to its end."""
    rows = (months.where("year_month is not null").groupBy("year_month")
            .agg(F.max("last_purchased_at").alias("latest")).orderBy("year_month").collect())
    return [(row["year_month"], row["latest"]) for row in rows]


def month_states(months: DataFrame, listed: list[tuple[str, datetime]]) -> DataFrame:
    """``member_number, place, recency, frequency, monetary`` at the end of each listed month.

    ``months`` are ``member_months`` rows, of which those with a member and a month count.
    ``place`` numbers the listed months from 1; a member has a row from their first month on.
    """
    names = F.array(*[F.lit(name) for name, _ in listed])
    anchors = F.array(*[F.lit(str(latest)).cast("timestamp_ntz") for _, latest in listed])
    by_month = Window.partitionBy("member_number").orderBy("year_month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    place = F.array_position(names, F.col("year_month")).cast("int")
    running = (months.where("member_number is not null and year_month is not null")
               .select("member_number", F.sum("frequency").over(so_far).alias("frequency"),
                       F.sum("amount").over(so_far).cast("decimal(38,2)").alias("monetary"),
                       F.max("last_purchased_at").over(so_far).alias("last_purchased_at"),
                       place.alias("from"), F.lead(place, 1, len(listed) + 1).over(by_month).alias("until")))
    return (running.withColumn("place", F.explode(F.sequence("from", F.col("until") - 1)))
            .select("member_number", "place",
                    floor_days_between(F.col("last_purchased_at"), F.element_at(anchors, F.col("place"))).alias("recency"),
                    "frequency", "monetary"))


def _bin(column: str) -> Column:
    """Number of the month's quartile edges strictly below the value."""
    return F.size(F.filter(f"{column}_edges", lambda edge: edge < F.col(column).cast("double")))


def tiers_by_month(months: DataFrame) -> DataFrame:
    """``member_number, year_month, place, rfm_score, segment``: each member's tier as of each month."""
    spark = months.sparkSession
    listed = calendar(months)
    if not listed:
        return spark.createDataFrame([], "member_number long, year_month string, place int, rfm_score int, segment string")
    states = materialize(month_states(months, listed), "month-states")
    values = F.array(*[F.struct(F.concat_ws(" ", F.col("place"), F.lit(c)).alias("feature"), F.col(c).cast("double").alias("value"))
                       for c in RFM_COLUMNS])
    edges = exact_group_quantiles(states.select(F.inline(values)))
    rows = [(i, name, *[edges.get(f"{i} {c}", (0, []))[1] for c in RFM_COLUMNS]) for i, (name, _) in enumerate(listed, 1)]
    by_place = spark.createDataFrame(rows, "place int, year_month string, " + ", ".join(f"{c}_edges array<double>" for c in RFM_COLUMNS))
    score = ((4 - _bin("recency")) + (1 + _bin("frequency")) + (1 + _bin("monetary"))).cast("int")
    return (states.join(F.broadcast(by_place), "place").withColumn("rfm_score", score)
            .select("member_number", "year_month", "place", "rfm_score", rfm_tier("rfm_score").alias("segment")))


def tier_moves(history: DataFrame) -> DataFrame:
    """``year_month, from_segment, to_segment, members``: members per tier and the tier they were
    in a listed month earlier, null for those who hadn't bought by then."""
    before = F.lag("segment").over(Window.partitionBy("member_number").orderBy("place"))
    return (history.select("year_month", before.alias("from_segment"), F.col("segment").alias("to_segment"))
            .groupBy("year_month", "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("members")))


def cohort_activity(months: DataFrame) -> DataFrame:
    """How many members of each first-purchase month still buy in every later month, and for how much.

    Columns: cohort_month, year_month, months_since, members, active, retention, amount.
    """
    bought = months.where("member_number is not null and year_month is not null")
    first = F.min("year_month").over(Window.partitionBy("member_number"))
    active = materialize(bought.select(first.alias("cohort_month"), "year_month", "amount")
                         .groupBy("cohort_month", "year_month")
                         .agg(F.count(F.lit(1)).alias("active"), F.sum("amount").alias("amount")), "cohort-activity")
    sizes = active.where(F.col("cohort_month") == F.col("year_month")).select("cohort_month", F.col("active").alias("members"))
    later = active.select("year_month").distinct()

    def number(month: str) -> Column:
        return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")
    # One row per pair of months: as small as the calendar squared.
    return (sizes.join(F.broadcast(later), F.col("year_month") >= F.col("cohort_month"))
            .join(active, ["cohort_month", "year_month"], "left")
            .select("cohort_month", "year_month", (number("year_month") - number("cohort_month")).alias("months_since"), "members",
                    F.coalesce("active", F.lit(0)).alias("active"),
                    (F.coalesce("active", F.lit(0)) / F.col("members")).alias("retention"),
                    F.coalesce("amount", F.lit(0)).cast("decimal(38,2)").alias("amount")))
