"""Writing intermediate tables to the shared folder and reading them back.

A stored table both cuts lineage (a lost executor costs a re-read, not a
recomputation) and gives the optimizer a fresh, flat plan, which iterative
jobs need: a checkpointed plan still carries its origin for statistics, and
that history grows with every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from basketlens.session import scratch_path


def materialize(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` (to ``path``, or a new folder under the shared folder) and
    return the stored table."""
    spark = df.sparkSession
    path = path or scratch_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
