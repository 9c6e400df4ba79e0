"""Tier reports: the flagship segment report, shares, counts, captions, histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators.reports import equal_width_histogram, group_profile, ranked_counts, share
from basketlens.plans.common import MemberStudy
from basketlens.plans.sql_fragments import MEMBERS, features_cte
from basketlens.sources import tables

SEGMENT_REPORT_COLUMNS = ["segment", "members", "recency_mean", "frequency_mean",
                          "monetary_mean", "category_diversity_mean", "percent"]


def rfm_segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members per RFM tier with mean features and share of all members."""
    return group_profile(MemberStudy(spark, data_dir).members, ["segment"]).select(
        *SEGMENT_REPORT_COLUMNS)


def segment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's tier with the tier's share of all members."""
    m = MemberStudy(spark, data_dir).members.select("member_number", "segment")
    total = m.select(F.count(F.lit(1))).scalar()
    per = m.groupBy("segment").agg(F.count(F.lit(1)).alias("n"))
    return (m.join(F.broadcast(per), "segment")
            .select("member_number", "segment", share("n", total).alias("percent")))


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members per value of each RFM score."""
    s = MemberStudy(spark, data_dir).scored
    pairs = F.array(*[F.struct(F.lit(c).alias("score_name"), F.col(c).alias("score"))
                      for c in ["r_score", "f_score", "m_score"]])
    return (s.select(F.explode(pairs).alias("p")).select("p.score_name", "p.score")
            .groupBy("score_name", "score").agg(F.count(F.lit(1)).alias("members")))


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members per segment for the score rule and the raw-value rule, largest first."""
    m = MemberStudy(spark, data_dir).members
    pairs = F.array(F.struct(F.lit("score").alias("rule"), F.col("score_segment").alias("segment")),
                    F.struct(F.lit("value").alias("rule"), F.col("value_segment").alias("segment")))
    long = m.select(F.explode(pairs).alias("p")).select("p.rule", "p.segment")
    return ranked_counts(long, "rule", "segment").orderBy("rule", "rank")


def feature_histograms(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Twenty equal-width bins of recency, frequency and spend, empty bins kept."""
    return equal_width_histogram(MemberStudy(spark, data_dir).features,
                                 ["recency", "frequency", "monetary"], bins)


def preview_customers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n members with the smallest member numbers, with features, score and tier."""
    m = MemberStudy(spark, data_dir).members
    return (m.select("member_number", "recency", "frequency", "monetary", "category_diversity",
                     "rfm_score", "segment")
            .orderBy("member_number").limit(n))


def _whole(x) -> F.Column:
    return F.bround(x, 0).cast("decimal(38,0)").cast("string")


def profile_captions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One five-line chart caption per tier: days, lines, spend, members and share."""
    m = MemberStudy(spark, data_dir).members
    total = m.select(F.count(F.lit(1))).scalar()
    g = m.groupBy("segment").agg(
        F.count(F.lit(1)).alias("members"),
        F.avg(F.col("recency").cast("double")).alias("r"),
        F.avg(F.col("frequency").cast("double")).alias("f"),
        (F.sum("monetary") / F.count("monetary")).alias("mon"))
    pct = F.format_string("%.2f", F.bround(share("members", total), 2))
    caption = F.concat_ws("\n", F.col("segment"),
                          F.concat(_whole(F.col("r")), F.lit(" days")),
                          F.concat(_whole(F.col("f")), F.lit(" orders")),
                          F.concat(_whole(F.col("mon")), F.lit(" $")),
                          F.concat(F.col("members").cast("string"), F.lit(" customers ("),
                                   pct, F.lit("%)")))
    return g.select("segment", caption.alias("caption"))


def input_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows, columns and distinct non-null first-column values of each input."""
    parts = []
    for name in ["purchase_lines", "products", "product_revisions", "score_uploads",
                 "value_uploads"]:
        df = tables.read_table(spark, data_dir, name)
        first = df.columns[0]
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"),
                            F.count_distinct(first).alias("distinct_first"))
                     .select(F.lit(name).alias("table_name"), "rows",
                             F.lit(len(df.columns)).alias("columns"), "distinct_first"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# DuckDB restatements of the jobs above, used as independent checks.
RFM_SEGMENT_REPORT_SQL = "WITH " + MEMBERS + """
SELECT segment, count(*) AS members,
       avg(CAST(recency AS DOUBLE)) AS recency_mean,
       avg(CAST(frequency AS DOUBLE)) AS frequency_mean,
       avg(CAST(monetary AS DOUBLE)) AS monetary_mean,
       avg(CAST(category_diversity AS DOUBLE)) AS category_diversity_mean,
       100.0 * count(*) / (SELECT count(*) FROM members) AS percent
FROM members GROUP BY segment"""

SEGMENT_SHARE_SQL = "WITH " + MEMBERS + """
SELECT member_number, segment,
       100.0 * count(*) OVER (PARTITION BY segment) / (SELECT count(*) FROM members) AS percent
FROM members"""

SCORE_DISTRIBUTION_SQL = "WITH " + MEMBERS + """
SELECT score_name, score, count(*) AS members FROM (
    SELECT 'r_score' AS score_name, r_score AS score FROM members
    UNION ALL SELECT 'f_score', f_score FROM members
    UNION ALL SELECT 'm_score', m_score FROM members)
GROUP BY score_name, score"""

SEGMENT_COUNTS_SQL = "WITH " + MEMBERS + """
SELECT rule, segment, members,
       CAST(row_number() OVER (PARTITION BY rule ORDER BY members DESC, segment ASC)
            AS INTEGER) AS rank
FROM (SELECT rule, segment, count(*) AS members FROM (
          SELECT 'score' AS rule, score_segment AS segment FROM members
          UNION ALL SELECT 'value', value_segment FROM members)
      GROUP BY rule, segment)"""

FEATURE_HISTOGRAMS_SQL = "WITH " + features_cte() + """,
longv AS (
    SELECT 'recency' AS feature, CAST(recency AS DOUBLE) AS value FROM features
    UNION ALL SELECT 'frequency', CAST(frequency AS DOUBLE) FROM features
    UNION ALL SELECT 'monetary', CAST(monetary AS DOUBLE) FROM features
),
stats AS (
    SELECT feature,
           CASE WHEN max(value) = min(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
           CASE WHEN max(value) = min(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
    FROM longv WHERE value IS NOT NULL GROUP BY feature
),
grid AS (
    SELECT feature, CAST(b AS INTEGER) AS bin, lo + (b - 1) * ((hi - lo) / 20) AS lower,
           lo + b * ((hi - lo) / 20) AS upper
    FROM stats, range(1, 21) r(b)
)
SELECT g.feature, g.bin, g.lower, g.upper,
       (SELECT count(*) FROM longv v WHERE v.feature = g.feature AND v.value IS NOT NULL
          AND v.value >= g.lower AND (v.value < g.upper OR g.bin = 20)) AS members
FROM grid g"""

PREVIEW_CUSTOMERS_SQL = "WITH " + MEMBERS + """
SELECT member_number, recency, frequency, monetary, category_diversity, rfm_score, segment
FROM members ORDER BY member_number LIMIT 10"""

PROFILE_CAPTIONS_SQL = "WITH " + MEMBERS + """
SELECT segment,
       segment || chr(10)
       || CAST(CAST(round_even(avg(CAST(recency AS DOUBLE)), 0) AS BIGINT) AS VARCHAR) || ' days'
       || chr(10)
       || CAST(CAST(round_even(avg(CAST(frequency AS DOUBLE)), 0) AS BIGINT) AS VARCHAR)
       || ' orders' || chr(10)
       || CAST(CAST(round_even(avg(CAST(monetary AS DOUBLE)), 0) AS BIGINT) AS VARCHAR) || ' $'
       || chr(10) || CAST(count(*) AS VARCHAR) || ' customers ('
       || printf('%.2f', round_even(100.0 * count(*) / (SELECT count(*) FROM members), 2))
       || '%)' AS caption
FROM members GROUP BY segment"""

INPUT_SHAPES_SQL = """
SELECT 'purchase_lines' AS table_name, count(*) AS rows, 6 AS columns,
       count(DISTINCT line_id) AS distinct_first FROM purchase_lines
UNION ALL SELECT 'products', count(*), 4, count(DISTINCT product_id) FROM products
UNION ALL SELECT 'product_revisions', count(*), 6, count(DISTINCT revision_id)
          FROM product_revisions
UNION ALL SELECT 'score_uploads', count(*), 5, count(DISTINCT row_id) FROM score_uploads
UNION ALL SELECT 'value_uploads', count(*), 6, count(DISTINCT row_id) FROM value_uploads"""
