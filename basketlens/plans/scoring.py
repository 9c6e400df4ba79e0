"""Quartile bins, RFM scores, clusters, tiers and rule segments of members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators.features import FEATURES
from basketlens.operators.quantiles import QuantileEdges, long_values
from basketlens.operators.scoring import RfmModel
from basketlens.plans.common import MemberStudy
from basketlens.plans.sql_fragments import MEMBERS, features_cte


def quartile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartile bin of every member feature (no imputation), one row per member and feature."""
    feats = MemberStudy(spark, data_dir).features
    edges = QuantileEdges.fit(feats, FEATURES)
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"),
                               F.col(c).cast("double").alias("value"),
                               edges.bin(c).cast("int").alias("bin")) for c in FEATURES])
    return feats.select("member_number", F.explode(pairs).alias("b")).select(
        "member_number", "b.feature", "b.value", "b.bin")


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """1..4 recency, frequency and spend scores by exact quartiles, and their sum."""
    st = MemberStudy(spark, data_dir)
    return st.rfm_model.scores(st.imputed)


def approx_rfm_scores(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """RFM scores from approximate quartile edges (rank error at most n/accuracy)."""
    st = MemberStudy(spark, data_dir)
    model = RfmModel(QuantileEdges.fit(st.imputed, ["recency", "frequency", "monetary"],
                                       exact=False, accuracy=accuracy), QuantileEdges())
    return model.scores(st.imputed)


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartile of each member's summed RFM score among all members."""
    return MemberStudy(spark, data_dir).scored.select("member_number", "rfm_score", "rfm_cluster")


def rfm_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier of each member from the summed RFM score."""
    return MemberStudy(spark, data_dir).scored.select("member_number", "rfm_score", "segment")


def rfm_codes_zero_on_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """0..3 quartile codes of four features; all zero when any feature's edges tie."""
    imp = MemberStudy(spark, data_dir).imputed
    edges = QuantileEdges.fit(imp, FEATURES)
    tied = edges.tied()
    names = {"recency": "r_code", "frequency": "f_code", "monetary": "m_code",
             "category_diversity": "d_code"}
    codes = [(F.lit(0) if tied else edges.bin(c)).cast("int").alias(n) for c, n in names.items()]
    out = imp.select("member_number", *codes)
    return out.select("member_number", "r_code", "f_code", "m_code", "d_code",
                      (F.col("r_code") + F.col("f_code") + F.col("m_code")).cast("int")
                      .alias("code_sum"),
                      F.lit(tied).alias("edges_tied"))


def classify_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-label segment of each member from its 1..4 scores."""
    m = MemberStudy(spark, data_dir).members
    return m.select("member_number", F.col("r_score").alias("r"), F.col("f_score").alias("f"),
                    F.col("m_score").alias("m"), F.col("score_segment").alias("segment"))


def classify_raw(spark: SparkSession, data_dir: str, r_thresh: float = 90, f_thresh: float = 10,
                 m_thresh: float = 2000) -> DataFrame:
    """Four-label segment of each member from raw values against thresholds."""
    from basketlens.operators.scoring import value_labels
    f = value_labels(MemberStudy(spark, data_dir).features, r_thresh, f_thresh, m_thresh)
    return f.select("member_number", "recency", "frequency",
                    F.col("monetary").cast("double").alias("monetary"),
                    F.col("value_segment").alias("segment"))


# DuckDB restatements of the jobs above, used as independent checks.
QUARTILE_BINS_SQL = "WITH " + features_cte() + """,
longv AS (
    SELECT member_number, 'recency' AS feature, CAST(recency AS DOUBLE) AS value FROM features
    UNION ALL SELECT member_number, 'frequency', CAST(frequency AS DOUBLE) FROM features
    UNION ALL SELECT member_number, 'monetary', CAST(monetary AS DOUBLE) FROM features
    UNION ALL SELECT member_number, 'category_diversity', CAST(category_diversity AS DOUBLE)
              FROM features
),
e AS (SELECT feature, quantile_cont(value, [0.25, 0.5, 0.75]) AS q FROM longv GROUP BY feature)
SELECT member_number, longv.feature, value,
       CAST((value > q[1])::INTEGER + (value > q[2])::INTEGER + (value > q[3])::INTEGER
            AS INTEGER) AS bin
FROM longv JOIN e ON longv.feature = e.feature"""

RFM_SCORES_SQL = ("WITH " + MEMBERS + "\nSELECT member_number, r_score, f_score, m_score, "
                  "rfm_score FROM members")

RFM_CLUSTERS_SQL = "WITH " + MEMBERS + "\nSELECT member_number, rfm_score, rfm_cluster FROM members"

RFM_TIERS_SQL = "WITH " + MEMBERS + "\nSELECT member_number, rfm_score, segment FROM members"

CLASSIFY_SCORES_SQL = ("WITH " + MEMBERS + "\nSELECT member_number, r_score AS r, f_score AS f, "
                       "m_score AS m, score_segment AS segment FROM members")

CLASSIFY_RAW_SQL = ("WITH " + MEMBERS + "\nSELECT member_number, recency, frequency, "
                    "CAST(monetary AS DOUBLE) AS monetary, value_segment AS segment FROM members")

RFM_CODES_ZERO_ON_TIES_SQL = "WITH " + MEMBERS + """,
qe AS (
    SELECT quantile_cont(CAST(recency AS DOUBLE), [0.25, 0.5, 0.75]) AS re,
           quantile_cont(CAST(frequency AS DOUBLE), [0.25, 0.5, 0.75]) AS fe,
           quantile_cont(CAST(monetary AS DOUBLE), [0.25, 0.5, 0.75]) AS me,
           quantile_cont(CAST(category_diversity AS DOUBLE), [0.25, 0.5, 0.75]) AS de
    FROM imputed
),
tie AS (
    SELECT (re[1] = re[2] OR re[2] = re[3] OR re[1] = re[3]
            OR fe[1] = fe[2] OR fe[2] = fe[3] OR fe[1] = fe[3]
            OR me[1] = me[2] OR me[2] = me[3] OR me[1] = me[3]
            OR de[1] = de[2] OR de[2] = de[3] OR de[1] = de[3]) AS tied, * FROM qe
),
codes AS (
    SELECT member_number, tied,
        CASE WHEN tied THEN 0 ELSE (recency > re[1])::INT + (recency > re[2])::INT
             + (recency > re[3])::INT END AS r_code,
        CASE WHEN tied THEN 0 ELSE (frequency > fe[1])::INT + (frequency > fe[2])::INT
             + (frequency > fe[3])::INT END AS f_code,
        CASE WHEN tied THEN 0 ELSE (CAST(monetary AS DOUBLE) > me[1])::INT
             + (CAST(monetary AS DOUBLE) > me[2])::INT
             + (CAST(monetary AS DOUBLE) > me[3])::INT END AS m_code,
        CASE WHEN tied THEN 0 ELSE (category_diversity > de[1])::INT
             + (category_diversity > de[2])::INT + (category_diversity > de[3])::INT END AS d_code
    FROM imputed, tie
)
SELECT member_number, CAST(r_code AS INTEGER) AS r_code, CAST(f_code AS INTEGER) AS f_code,
       CAST(m_code AS INTEGER) AS m_code, CAST(d_code AS INTEGER) AS d_code,
       CAST(r_code + f_code + m_code AS INTEGER) AS code_sum, tied AS edges_tied
FROM codes"""
