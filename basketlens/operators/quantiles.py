"""Exact and approximate quantile edges, and the bins they define.

Exact edges interpolate linearly between order statistics: for n sorted values
v0 <= ... <= v(n-1) the edge for p sits at h = p(n-1),
q = v[floor h] + (h - floor h)(v[ceil h] - v[floor h]).  A value's bin is the
number of edges strictly below it, so the minimum is in bin 0, equal values
share a bin and tied edges leave bins empty.

Finding order statistics exactly without pulling values into one task: an
approximate quantile sketch (rank error at most n/accuracy) gives, for each
wanted rank, a value bracket that should contain it.  One pass then counts the
values below each bracket and ranks only the values inside it (about
4n/accuracy of them), which yields the exact order statistic.  Whether each
bracket really held its rank is checked; a miss widens the brackets and
repeats, so the result is exact whatever the sketch does.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

QUARTILES = (0.25, 0.5, 0.75)

_TARGETS = T.StructType([
    T.StructField("tfeature", T.StringType()),
    T.StructField("t", T.IntegerType()),
    T.StructField("lo_v", T.DoubleType()),
    T.StructField("hi_v", T.DoubleType()),
    T.StructField("r_lo", T.LongType()),
    T.StructField("r_hi", T.LongType()),
])


def long_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """(feature, value) rows for the non-null, non-NaN values of ``cols`` as doubles."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
                      for c in cols])
    out = df.select(F.explode(pairs).alias("kv")).select("kv.feature", "kv.value")
    return out.where(F.col("value").isNotNull() & ~F.isnan("value"))


def exact_quantiles(df: DataFrame, cols: list[str], probs=QUARTILES,
                    accuracy: int = 10_000) -> dict:
    """Exact linear-interpolation quantiles: {column: (n, [edge per prob] or None)}."""
    found = exact_group_quantiles(long_values(df, cols), probs, accuracy)
    return {c: found.get(c, (0, None)) for c in cols}


def exact_group_quantiles(vals: DataFrame, probs=QUARTILES, accuracy: int = 10_000) -> dict:
    """Exact quantiles of many groups at once: {feature: (n, [edge per prob])}.

    ``vals`` has ``feature, value`` (see ``long_values``), where ``feature`` names the group.
    It is read three times, however many groups there are.

    The sketch is read at a geometric grid of offsets around each probability,
    so once n is known the narrowest bracket whose rank margin covers the
    sketch error (n/accuracy) plus rounding can be chosen without another pass.
    """
    spark = vals.sparkSession
    probs = [float(p) for p in probs]
    offsets = [2.0 ** j / accuracy for j in range(int(math.log2(accuracy)) + 2)]
    grid = sorted({min(1.0, max(0.0, p + sgn * d)) for p in probs for d in offsets
                   for sgn in (-1, 1)} | {0.0, 1.0})
    sketch = {r["feature"]: (int(r["n"]), dict(zip(grid, r["q"]))) for r in
              vals.groupBy("feature").agg(F.count(F.lit(1)).alias("n"),
                                          F.percentile_approx("value", grid,
                                                              accuracy).alias("q"))
              .collect()}
    margin_ranks = 2.0
    while True:  # ends at the latest with the full range, which holds every rank
        targets, wanted = [], {}
        for c, (n, q) in sketch.items():
            need = margin_ranks + 2.0 * n / accuracy
            for t, p in enumerate(probs):
                h = p * (n - 1)
                d = next((d for d in offsets if d * max(n - 1, 1) >= need), 1.0)
                lo_p, hi_p = max(0.0, p - d), min(1.0, p + d)
                lo_v = q[min(grid, key=lambda g: abs(g - lo_p))] if d < 1.0 else q[0.0]
                hi_v = q[min(grid, key=lambda g: abs(g - hi_p))] if d < 1.0 else q[1.0]
                r_lo, r_hi = math.floor(h), math.ceil(h)
                targets.append((c, t, float(lo_v), float(hi_v), r_lo, r_hi))
                wanted[(c, t)] = (h - r_lo, r_lo, r_hi)
        found = _rank_values(spark, vals, targets) if targets else {}
        if all(k in found and r_lo in found[k] and r_hi in found[k]
               for k, (_, r_lo, r_hi) in wanted.items()):
            out = {}
            for c in sketch:
                edges = []
                for t in range(len(probs)):
                    frac, r_lo, r_hi = wanted[(c, t)]
                    v_lo, v_hi = found[(c, t)][r_lo], found[(c, t)][r_hi]
                    edges.append(v_lo + frac * (v_hi - v_lo))
                out[c] = (sketch[c][0], edges)
            return out
        margin_ranks *= 16


def _rank_values(spark: SparkSession, vals: DataFrame, targets: list[tuple]) -> dict:
    """{(feature, t): {rank: value}} for the ranks r_lo and r_hi of each target bracket."""
    tg = F.broadcast(spark.createDataFrame(targets, _TARGETS))
    on_feature = vals.join(tg, F.col("feature") == F.col("tfeature"))
    below = (on_feature.groupBy("feature", "t")
             .agg(F.sum((F.col("value") < F.col("lo_v")).cast("long")).alias("below")))
    inside = (on_feature.where(F.col("value").between(F.col("lo_v"), F.col("hi_v")))
              .groupBy("feature", "t", "value", "r_lo", "r_hi")
              .agg(F.count(F.lit(1)).alias("cnt")))
    run = Window.partitionBy("feature", "t").orderBy("value").rowsBetween(
        Window.unboundedPreceding, 0)
    ranked = (inside.withColumn("end", F.sum("cnt").over(run))
              .join(below, ["feature", "t"])
              .withColumn("end", F.col("end") + F.col("below"))
              .withColumn("start", F.col("end") - F.col("cnt")))
    covers_lo = (F.col("r_lo") >= F.col("start")) & (F.col("r_lo") < F.col("end"))
    covers_hi = (F.col("r_hi") >= F.col("start")) & (F.col("r_hi") < F.col("end"))
    hits = ranked.where(covers_lo | covers_hi).select(
        "feature", "t", "value", "r_lo", "r_hi", covers_lo.alias("is_lo"),
        covers_hi.alias("is_hi")).collect()
    found: dict = {}
    for h in hits:
        d = found.setdefault((h["feature"], h["t"]), {})
        if h["is_lo"]:
            d[h["r_lo"]] = h["value"]
        if h["is_hi"]:
            d[h["r_hi"]] = h["value"]
    return found


def approx_quantiles(df: DataFrame, cols: list[str], probs=QUARTILES,
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles (rank error at most n/accuracy): (feature, n, edges)."""
    vals = long_values(df, cols)
    return (vals.groupBy("feature")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("value", list(probs), accuracy).alias("edges")))


def bin_of(value: Column, edges: list[float] | None) -> Column:
    """Number of edges strictly below the value; null for a null value or no edges."""
    if not edges:
        return F.lit(None).cast("int")
    v = value.cast("double")
    total = None
    for e in edges:
        term = (v > F.lit(float(e))).cast("int")
        total = term if total is None else total + term
    return F.when(~F.isnan(v), total)


@dataclass
class QuantileEdges:
    """Fitted per-feature quantile edges; a small model that can be saved and loaded."""

    edges: dict[str, list[float] | None] = field(default_factory=dict)
    counts: dict[str, int] = field(default_factory=dict)

    @classmethod
    def fit(cls, df: DataFrame, cols: list[str], probs=QUARTILES, exact: bool = True,
            accuracy: int = 10_000) -> "QuantileEdges":
        if exact:
            res = exact_quantiles(df, cols, probs)
            return cls({c: res[c][1] for c in cols}, {c: res[c][0] for c in cols})
        rows = {r["feature"]: r for r in approx_quantiles(df, cols, probs, accuracy).collect()}
        edges = {c: ([float(x) for x in rows[c]["edges"]] if c in rows else None) for c in cols}
        counts = {c: int(rows[c]["n"]) if c in rows else 0 for c in cols}
        return cls(edges, counts)

    def bin(self, feature: str, value: Column | None = None) -> Column:
        return bin_of(F.col(feature) if value is None else value, self.edges.get(feature))

    def tied(self) -> bool:
        """True when any feature has two equal edges."""
        for e in self.edges.values():
            if e and len(set(e)) < len(e):
                return True
        return False

    def to_json(self) -> str:
        return json.dumps({"edges": self.edges, "counts": self.counts})

    @classmethod
    def from_json(cls, text: str) -> "QuantileEdges":
        d = json.loads(text)
        return cls(d["edges"], d.get("counts", {}))

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(k, v, self.counts.get(k, 0)) for k, v in self.edges.items()]
        (spark.createDataFrame(rows, "feature string, edges array<double>, n long")
         .coalesce(1).write.mode("overwrite").parquet(path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QuantileEdges":
        rows = spark.read.parquet(path).collect()
        return cls({r["feature"]: (list(r["edges"]) if r["edges"] is not None else None)
                    for r in rows},
                   {r["feature"]: int(r["n"]) for r in rows})
