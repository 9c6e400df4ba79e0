"""Method reports: every labelling of the members side by side.

The labellings compared are rfm (RFM cluster as text), tier, score (four-label
score rule) and value (four-label raw-value rule).  Reports run on the long
(member, method, label) table so that one shuffle serves all methods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators.features import FEATURES
from basketlens.operators.joins import skew_aware_join
from basketlens.operators.lines import enrich
from basketlens.operators.reports import rounded_share
from basketlens.plans.common import METHODS, MemberStudy
from basketlens.plans.sql_fragments import MEMBERS


def method_label_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per member with every method's label, the RFM score and the tier."""
    return MemberStudy(spark, data_dir).labels


def _label_counts(st: MemberStudy) -> tuple[DataFrame, F.Column]:
    long = st.long_labels
    total = st.labels.select(F.count(F.lit(1))).scalar()
    return long.groupBy("method", "label").agg(F.count(F.lit(1)).alias("members")), total


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members, mean features and rounded share per method and label."""
    st = MemberStudy(spark, data_dir)
    total = st.labels.select(F.count(F.lit(1))).scalar()
    feats = st.features.select("member_number", *FEATURES)
    joined = st.long_labels.join(feats, "member_number")
    means = [F.avg(F.col(c).cast("double")).alias(f"{c}_mean") for c in FEATURES]
    return (joined.groupBy("method", "label")
            .agg(F.count(F.lit(1)).alias("members"), *means)
            .withColumn("percent", rounded_share("members", total)))


def method_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members and rounded percent per method and label."""
    counts, total = _label_counts(MemberStudy(spark, data_dir))
    return counts.withColumn("percent", rounded_share("members", total))


def method_share_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels as rows, methods as columns, cells the rounded percent of members."""
    counts, total = _label_counts(MemberStudy(spark, data_dir))
    pct = counts.withColumn("percent", rounded_share("members", total))
    return (pct.groupBy("label").pivot("method", METHODS).agg(F.first("percent"))
            .select("label", *[F.col(m).cast("double").alias(m) for m in METHODS]))


def method_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member, the rounded share of members sharing its label in each method."""
    st = MemberStudy(spark, data_dir)
    counts, total = _label_counts(st)
    pct = F.broadcast(counts.withColumn("percent", rounded_share("members", total))
                      .select("method", "label", "percent"))
    out = st.labels
    for m in METHODS:
        lk = pct.where(F.col("method") == m).select(F.col("label").alias(m),
                                                    F.col("percent").alias(f"{m}_percent"))
        out = out.join(lk, m, "left")
    return out.select("member_number", *[f"{m}_percent" for m in METHODS])


def distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct labels (sorted by code point) and their number per method."""
    long = MemberStudy(spark, data_dir).long_labels
    return (long.groupBy("method").agg(F.array_sort(F.collect_set("label")).alias("labels"))
            .select("method", F.size("labels").cast("long").alias("clusters"), "labels"))


def profiles_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-method profiles stacked, each method's label in its own column."""
    prof = cluster_profiles(spark, data_dir)
    parts = []
    for m in METHODS:
        parts.append(prof.where(F.col("method") == m)
                     .select("method", *[f"{c}_mean" for c in FEATURES],
                             F.col("label").alias(f"{m}_label")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.select("method", *[f"{c}_mean" for c in FEATURES],
                      *[F.col(f"{m}_label").cast("string").alias(f"{m}_label") for m in METHODS])


def member_month_spend(st: MemberStudy) -> DataFrame:
    """Spend per (member, month) over lines with a member and a purchase time."""
    return (st.months.where("member_number is not null and year_month is not null")
            .select("member_number", "year_month", "amount"))


def monthly_spend_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly spend per label of every method, months with sales only."""
    st = MemberStudy(spark, data_dir)
    mm = member_month_spend(st)
    joined = mm.join(st.labels, "member_number")
    pairs = F.array(*[F.struct(F.lit(m).alias("method"), F.col(m).alias("label")) for m in METHODS])
    long = joined.select("year_month", "amount", F.explode(pairs).alias("p"))
    return (long.groupBy("p.method", "year_month", "p.label")
            .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("amount"))
            .select("method", "year_month", "label", "amount"))


def monthly_spend_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the trend, plus zero rows for months in which a label bought nothing."""
    st = MemberStudy(spark, data_dir)
    trend = monthly_spend_trend(spark, data_dir)
    months = member_month_spend(st).select(
        F.array_sort(F.collect_set("year_month"))).scalar()
    labels = st.long_labels.select("method", "label").distinct()
    grid = labels.select("method", "label", F.explode(months).alias("year_month"))
    return (grid.join(trend, ["method", "year_month", "label"], "left")
            .select("method", "year_month", "label",
                    F.coalesce(F.col("amount"), F.lit(0).cast("decimal(38,2)"))
                    .cast("decimal(38,2)").alias("amount")))


def label_purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member purchase line (one row per catalogue listing) with each method's label."""
    st = MemberStudy(spark, data_dir)
    lines = enrich(st.lines, st.products).where(F.col("member_number").isNotNull())
    lines = lines.select("line_id", "member_number", "year_month", "amount")
    joined = skew_aware_join(lines, st.labels.select("member_number", *METHODS), "member_number")
    pairs = F.array(*[F.struct(F.lit(m).alias("method"), F.col(m).alias("label")) for m in METHODS])
    return joined.select("line_id", "member_number", "year_month", "amount",
                         F.explode(pairs).alias("p")).select(
        "line_id", "member_number", "year_month", "amount", "p.method", "p.label")


# DuckDB restatements of the jobs above, used as independent checks.
METHOD_LABEL_TABLE_SQL = "WITH " + MEMBERS + "\nSELECT * FROM labels"

_COUNTS = """,
counts AS (SELECT method, label, count(*) AS members FROM long_labels GROUP BY method, label),
total AS (SELECT count(*) AS n FROM labels)"""

CLUSTER_PROFILES_SQL = "WITH " + MEMBERS + _COUNTS + """
SELECT l.method, l.label, count(*) AS members,
       avg(CAST(m.recency AS DOUBLE)) AS recency_mean,
       avg(CAST(m.frequency AS DOUBLE)) AS frequency_mean,
       avg(CAST(m.monetary AS DOUBLE)) AS monetary_mean,
       avg(CAST(m.category_diversity AS DOUBLE)) AS category_diversity_mean,
       round_even(100.0 * count(*) / (SELECT n FROM total), 2) AS percent
FROM long_labels l JOIN members m USING (member_number)
GROUP BY l.method, l.label"""

METHOD_SUMMARIES_SQL = "WITH " + MEMBERS + _COUNTS + """
SELECT method, label, members, round_even(100.0 * members / (SELECT n FROM total), 2) AS percent
FROM counts"""

METHOD_SHARE_MATRIX_SQL = "WITH " + MEMBERS + _COUNTS + """,
pct AS (SELECT method, label, round_even(100.0 * members / (SELECT n FROM total), 2) AS p
        FROM counts)
SELECT label,
       max(CASE WHEN method = 'rfm' THEN p END) AS rfm,
       max(CASE WHEN method = 'tier' THEN p END) AS tier,
       max(CASE WHEN method = 'score' THEN p END) AS score,
       max(CASE WHEN method = 'value' THEN p END) AS value
FROM pct GROUP BY label"""

METHOD_SHARES_SQL = "WITH " + MEMBERS + _COUNTS + """,
pct AS (SELECT method, label, round_even(100.0 * members / (SELECT n FROM total), 2) AS p
        FROM counts)
SELECT l.member_number,
       (SELECT p FROM pct WHERE method = 'rfm' AND label = l.rfm) AS rfm_percent,
       (SELECT p FROM pct WHERE method = 'tier' AND label = l.tier) AS tier_percent,
       (SELECT p FROM pct WHERE method = 'score' AND label = l.score) AS score_percent,
       (SELECT p FROM pct WHERE method = 'value' AND label = l.value) AS value_percent
FROM labels l"""

DISTINCT_LABELS_SQL = "WITH " + MEMBERS + """
SELECT method, count(DISTINCT label) AS clusters, list_sort(list(DISTINCT label)) AS labels
FROM long_labels GROUP BY method"""

PROFILES_UNION_SQL = "WITH " + MEMBERS + """,
prof AS (
    SELECT l.method, l.label,
           avg(CAST(m.recency AS DOUBLE)) AS recency_mean,
           avg(CAST(m.frequency AS DOUBLE)) AS frequency_mean,
           avg(CAST(m.monetary AS DOUBLE)) AS monetary_mean,
           avg(CAST(m.category_diversity AS DOUBLE)) AS category_diversity_mean
    FROM long_labels l JOIN members m USING (member_number) GROUP BY l.method, l.label
)
SELECT method, recency_mean, frequency_mean, monetary_mean, category_diversity_mean,
       CASE WHEN method = 'rfm' THEN label END AS rfm_label,
       CASE WHEN method = 'tier' THEN label END AS tier_label,
       CASE WHEN method = 'score' THEN label END AS score_label,
       CASE WHEN method = 'value' THEN label END AS value_label
FROM prof"""

_MEMBER_ROWS = """,
member_rows AS (
    SELECT j.line_id, j.member_number, strftime(j.purchased_at, '%Y-%m') AS year_month,
           CAST(j.items * j.price AS DECIMAL(38,2)) AS amount, j.purchased_at
    FROM joined j WHERE j.member_number IS NOT NULL
)"""

MONTHLY_SPEND_TREND_SQL = "WITH " + MEMBERS + _MEMBER_ROWS + """
SELECT l.method, r.year_month, l.label, CAST(coalesce(sum(r.amount), 0) AS DECIMAL(38,2)) AS amount
FROM member_rows r JOIN long_labels l USING (member_number)
WHERE r.purchased_at IS NOT NULL
GROUP BY l.method, r.year_month, l.label"""

MONTHLY_SPEND_FILLED_SQL = "WITH " + MEMBERS + _MEMBER_ROWS + """,
trend AS (
    SELECT l.method, r.year_month, l.label, sum(r.amount) AS amount
    FROM member_rows r JOIN long_labels l USING (member_number)
    WHERE r.purchased_at IS NOT NULL
    GROUP BY l.method, r.year_month, l.label
),
months AS (SELECT DISTINCT year_month FROM member_rows WHERE purchased_at IS NOT NULL),
method_labels AS (SELECT DISTINCT method, label FROM long_labels)
SELECT ml.method, mo.year_month, ml.label, CAST(coalesce(t.amount, 0) AS DECIMAL(38,2)) AS amount
FROM method_labels ml CROSS JOIN months mo
LEFT JOIN trend t ON t.method = ml.method AND t.label = ml.label AND t.year_month = mo.year_month"""

LABEL_PURCHASE_LINES_SQL = "WITH " + MEMBERS + _MEMBER_ROWS + """
SELECT r.line_id, r.member_number, r.year_month, r.amount, l.method, l.label
FROM member_rows r JOIN long_labels l USING (member_number)"""
