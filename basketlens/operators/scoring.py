"""RFM scores, RFM clusters, quartile codes and rule labellings of members."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions import rules
from basketlens.operators.quantiles import QuantileEdges

RFM_COLUMNS = ["recency", "frequency", "monetary"]


@dataclass
class RfmModel:
    """Quartile edges of recency, frequency, monetary and of the summed score."""

    feature_edges: QuantileEdges
    score_edges: QuantileEdges

    def scores(self, df: DataFrame, keep: list[str] | None = None,
               recency_col: str = "recency") -> DataFrame:
        """r_score = 4 - bin(recency); f_score, m_score = bin + 1; rfm_score = their sum."""
        fe = self.feature_edges
        keep = keep if keep is not None else ["member_number"]
        r = (F.lit(4) - fe.bin("recency", F.col(recency_col))).cast("int")
        f = (fe.bin("frequency") + 1).cast("int")
        m = (fe.bin("monetary") + 1).cast("int")
        return (df.select(*keep, r.alias("r_score"), f.alias("f_score"), m.alias("m_score"))
                .withColumn("rfm_score",
                            (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int")))

    def clusters(self, scored: DataFrame) -> DataFrame:
        """Adds rfm_cluster: the quartile bin of rfm_score among members."""
        return scored.withColumn("rfm_cluster",
                                 self.score_edges.bin("rfm_score").cast("int"))

    @classmethod
    def fit(cls, imputed: DataFrame, exact: bool = True) -> "RfmModel":
        fe = QuantileEdges.fit(imputed, RFM_COLUMNS, exact=exact)
        scored = cls(fe, QuantileEdges()).scores(imputed)
        se = QuantileEdges.fit(scored, ["rfm_score"])
        return cls(fe, se)

    def save(self, spark, path: str) -> None:
        self.feature_edges.save(spark, f"{path}/feature_edges")
        self.score_edges.save(spark, f"{path}/score_edges")

    @classmethod
    def load(cls, spark, path: str) -> "RfmModel":
        return cls(QuantileEdges.load(spark, f"{path}/feature_edges"),
                   QuantileEdges.load(spark, f"{path}/score_edges"))


def tiers(scored: DataFrame) -> DataFrame:
    """Adds segment, the tier of rfm_score."""
    return scored.withColumn("segment", rules.rfm_tier("rfm_score"))


def score_labels(scored: DataFrame) -> DataFrame:
    """Adds the four-label score segment from r_score, f_score, m_score."""
    return scored.withColumn("score_segment",
                             rules.score_segment("r_score", "f_score", "m_score"))


def value_labels(features: DataFrame, r_thresh=90, f_thresh=10, m_thresh=2000) -> DataFrame:
    """Adds the four-label value segment from raw recency, frequency and monetary."""
    return features.withColumn(
        "value_segment",
        rules.value_segment(F.col("recency").cast("double"), F.col("frequency").cast("double"),
                            F.col("monetary").cast("double"), r_thresh, f_thresh, m_thresh))
