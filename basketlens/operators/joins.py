"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def skew_aware_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner",
                    hot_fraction: float = 0.001) -> DataFrame:
    """Join ``big`` to ``small`` on ``key``, splitting off the hot keys of ``big``.

    Keys holding at least ``hot_fraction`` of big's rows (a bounded set: at most
    1/hot_fraction keys) are joined by broadcasting just their rows of ``small``,
    so a hot key's lines spread over all tasks of ``big`` instead of landing in
    one.  The remaining keys take an ordinary shuffle join.  ``small`` must have
    at most one row per key for the hot part to stay small.
    """
    counts = big.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    hot = (counts.where(F.col(key).isNotNull() & (F.col("n") >= total * F.lit(hot_fraction)))
           .select(key))
    hot = F.broadcast(hot)
    big_hot = big.join(hot, key, "left_semi")
    big_cold = big.join(hot, key, "left_anti")
    small_hot = F.broadcast(small.join(hot, key, "left_semi"))
    return big_hot.join(small_hot, key, how).unionByName(big_cold.join(small, key, how))
