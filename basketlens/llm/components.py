"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators.staging import materialize


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for links ``a, b``: the smallest node that each node but the roots reaches.

    Every node hands its larger neighbours, then its smaller ones, to the smallest it knows,
    until nothing changes.  That takes few rounds even for long chains, and a node with many
    links is never gathered in one task.  Each round is stored, so lost executors cost one.
    """
    edges = materialize(_ordered(links.select(F.col("a").alias("node"), F.col("b").alias("root"))), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low"))
        edges = _ordered(both.where("root > node").join(lowest, "node").select(F.col("root").alias("node"), F.col("low").alias("root")))
        lowest = edges.groupBy("node").agg(F.min("root").alias("low"))
        handed = edges.join(lowest, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        edges = materialize(_ordered(handed.unionByName(lowest.select("node", F.col("low").alias("root")))), "links")
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return edges


def _ordered(edges: DataFrame) -> DataFrame:
    return edges.where("node != root").select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")).distinct()
