"""Report operators over member tables: profiles, shares, counts, histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.operators.features import FEATURES


def share(count_col: str, total) -> F.Column:
    """100 * count / total, unrounded, as double."""
    return F.lit(100.0) * F.col(count_col).cast("double") / total.cast("double")


def group_profile(members: DataFrame, by: list[str]) -> DataFrame:
    """Members and mean raw features per group, nulls skipped; percent of all members."""
    total = members.select(F.count(F.lit(1))).scalar()
    means = [F.avg(F.col(c).cast("double")).alias(f"{c}_mean") for c in FEATURES]
    return (members.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("members"), *means)
            .withColumn("percent", share("members", total)))


def equal_width_histogram(df: DataFrame, cols: list[str], bins: int = 20) -> DataFrame:
    """Equal-width bins per column, empty bins kept: feature, bin, lower, upper, members.

    Bin i covers [min + (i-1)w, min + iw) with w = (max - min)/bins; the last bin
    includes max; a constant column is widened to min - 0.5 .. min + 0.5.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
                      for c in cols])
    vals = (df.select(F.explode(pairs).alias("kv")).select("kv.feature", "kv.value")
            .where(F.col("value").isNotNull()))
    stats = (vals.groupBy("feature").agg(F.min("value").alias("vmin"), F.max("value").alias("vmax"))
             .select("feature",
                     F.when(F.col("vmax") == F.col("vmin"), F.col("vmin") - 0.5)
                     .otherwise(F.col("vmin")).alias("lo"),
                     F.when(F.col("vmax") == F.col("vmin"), F.col("vmax") + 0.5)
                     .otherwise(F.col("vmax")).alias("hi"))
             .withColumn("w", (F.col("hi") - F.col("lo")) / bins))
    inner = F.expr(f"aggregate(sequence(1, {bins - 1}), 0, "
                   "(acc, i) -> acc + if(value >= lo + i * w, 1, 0))")
    counted = (vals.join(F.broadcast(stats), "feature")
               .withColumn("bin", (inner + 1).cast("int"))
               .groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("members")))
    grid = stats.select("feature", "lo", "w",
                        F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(counted, ["feature", "bin"], "left")
            .select("feature", F.col("bin").cast("int").alias("bin"),
                    (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
                    (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
                    F.coalesce(F.col("members"), F.lit(0)).cast("long").alias("members")))


def ranked_counts(df: DataFrame, group: str, label: str) -> DataFrame:
    """Members per (group, label), ranked within the group by count desc, label asc."""
    counts = df.groupBy(group, label).agg(F.count(F.lit(1)).alias("members"))
    w = Window.partitionBy(group).orderBy(F.desc("members"), F.asc(label))
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def rounded_share(members_col: str, total) -> F.Column:
    """Percent rounded to 2 decimals half to even."""
    return F.bround(share(members_col, total), 2)
