"""Shared building blocks of the member jobs.

``MemberStudy`` gives the member table and everything computed from it.  Purchases
per member and month and the member features are stored in the shared folder the
first time that any job needs them.  Later jobs find them there and read no purchase
line, for as long as the input files stay the same.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import features as feat
from basketlens.operators.scoring import RfmModel, score_labels, tiers, value_labels
from basketlens.operators.staging import materialize
from basketlens.operators.store import kept, kept_table
from basketlens.session import scratch_path
from basketlens.sources import tables

# Labelling methods compared by the method reports, in report order.
METHODS = ["rfm", "tier", "score", "value"]


class MemberStudy:
    """Member features, RFM scores and rule labellings of one set of inputs.

    The inputs are the tables of ``data_dir``, or ``lines`` and ``products`` in their
    place; only results of stored tables can be shared with other jobs.
    """

    def __init__(self, spark: SparkSession, data_dir: str | None = None, *,
                 lines: DataFrame | None = None, products: DataFrame | None = None):
        self.spark = spark
        self.lines = lines if lines is not None else tables.purchase_lines(spark, data_dir)
        self.products = products if products is not None else tables.products(spark, data_dir)
        self.inputs = None
        if lines is None and products is None:
            self.inputs = [tables.table_path(data_dir, t) for t in ("purchase_lines", "products")]

    def kept(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """A stored table made from the inputs, shared with other jobs if they can find it."""
        return kept_table(self.spark, name, self.inputs, build) if self.inputs else materialize(build(), name)

    def kept_folder(self, name: str, write: Callable[[str], None]) -> str:
        """As ``kept``, for results that ``write(folder)`` stores by itself, such as fitted models."""
        if self.inputs:
            return kept(self.spark, name, self.inputs, write)
        path = scratch_path(self.spark, name)
        write(path)
        return path

    @cached_property
    def months(self) -> DataFrame:
        """Purchases per member and month, the null member included (see ``member_months``)."""
        return self.kept("member-months", lambda: feat.months_of_lines(self.lines, self.products))

    @cached_property
    def features(self) -> DataFrame:
        """member_number, recency, frequency, monetary, category_diversity."""
        return self.kept("member-features",
                         lambda: feat.features_from_aggregates(feat.aggregates_from_months(self.months, feat.category_names(self.products))))

    @cached_property
    def imputed(self) -> DataFrame:
        return feat.impute(self.features)

    @cached_property
    def rfm_model(self) -> RfmModel:
        return RfmModel.fit(self.imputed)

    @cached_property
    def members(self) -> DataFrame:
        """One row per member: raw features, RFM scores, RFM cluster, tier and both
        rule segments.  A single projection over the stored feature table."""
        f = self.features
        worst = f.select(F.max("recency")).scalar()
        base = f.withColumn("recency_imputed", F.coalesce(F.col("recency"), worst))
        scored = self.rfm_model.scores(base, keep=f.columns, recency_col="recency_imputed")
        return value_labels(score_labels(tiers(self.rfm_model.clusters(scored))))

    @cached_property
    def scored(self) -> DataFrame:
        """member_number, r_score, f_score, m_score, rfm_score, rfm_cluster, segment."""
        return self.members.select("member_number", "r_score", "f_score", "m_score",
                                   "rfm_score", "rfm_cluster", "segment")

    @cached_property
    def labels(self) -> DataFrame:
        """Wide labels: member_number, rfm, tier, score, value, rfm_score, rfm_segment."""
        return self.members.select(
            "member_number",
            F.col("rfm_cluster").cast("string").alias("rfm"),
            F.col("segment").alias("tier"),
            F.col("score_segment").alias("score"),
            F.col("value_segment").alias("value"),
            "rfm_score",
            F.col("segment").alias("rfm_segment"))

    @cached_property
    def long_labels(self) -> DataFrame:
        """Long labels: member_number, method, label."""
        return to_long(self.labels, METHODS)


def to_long(wide: DataFrame, methods: list[str], key: str = "member_number") -> DataFrame:
    """(key, method, label) rows from one label column per method."""
    pairs = F.array(*[F.struct(F.lit(m).alias("method"), F.col(m).cast("string").alias("label"))
                      for m in methods])
    return wide.select(key, F.explode(pairs).alias("ml")).select(key, "ml.method", "ml.label")
