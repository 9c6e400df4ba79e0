"""Report-page scoring from purchase lines alone.

The report page scores members without the catalogue: the anchor is one day
after the latest purchase, spend is the line count, and quartile codes (0..3,
recency not reversed) feed both the score rule and the raw-value rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions import rules
from basketlens.functions.dates import floor_days_between, shift_days
from basketlens.operators.lines import distinct_lines, with_purchase_time
from basketlens.operators.quantiles import QuantileEdges
from basketlens.plans.common import materialize
from basketlens.plans.sql_fragments import LINES
from basketlens.sources import tables

RFM = ["recency", "frequency", "monetary"]


def transaction_features(lines: DataFrame, offset_days: int = 1,
                         amount_col: str | None = None) -> DataFrame:
    """member_number, recency, frequency, monetary from lines only.

    Recency counts whole days to the latest purchase plus ``offset_days``; a
    member without any parseable date gets the largest recency.  Monetary is
    the sum of ``amount_col`` when named (it must exist), else the line count.
    """
    if amount_col is not None:
        tables.require_columns(lines, [amount_col], "purchase lines")
    cols = ["line_id", "member_number", "purchase_date", "product_id", "loaded_at"]
    cols += [amount_col] if amount_col else []
    dl = with_purchase_time(distinct_lines(lines.select(*cols)))
    spend = (F.sum(amount_col) if amount_col
             else F.count("product_id"))
    per = dl.groupBy("member_number").agg(F.max("purchased_at").alias("last"),
                                          F.count("product_id").alias("frequency"),
                                          spend.alias("monetary"))
    anchor = shift_days(per.select(F.max("last")).scalar(), offset_days)
    members = per.where(F.col("member_number").isNotNull()).select(
        "member_number", floor_days_between(F.col("last"), anchor).alias("recency"),
        "frequency", "monetary")
    worst = members.select(F.max("recency")).scalar()
    return members.withColumn("recency", F.coalesce(F.col("recency"), worst))


def _coded(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = materialize(transaction_features(tables.purchase_lines(spark, data_dir)),
                        "snapshot-features")
    edges = QuantileEdges.fit(feats, RFM)
    return feats.select("member_number", *RFM,
                        *[F.coalesce(edges.bin(c), F.lit(0)).cast("int").alias(f"{c[0]}_code")
                          for c in RFM])


def rfm_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member: recency, frequency, spend (= lines) and quartile codes 0..3 with their sum."""
    c = _coded(spark, data_dir)
    return c.select("member_number", "recency", "frequency",
                    F.col("monetary").cast("long").alias("monetary"),
                    "r_code", "f_code", "m_code",
                    (F.col("r_code") + F.col("f_code") + F.col("m_code")).cast("int")
                    .alias("rfm_code_sum"))


def app_segment_report(spark: SparkSession, data_dir: str, r_thresh: float = 90,
                       f_thresh: float = 10, m_thresh: float = 2000) -> DataFrame:
    """Per member: score-based and value-based segments from transaction-only features."""
    c = _coded(spark, data_dir)
    s = c.select("member_number", "recency", "frequency",
                 F.col("monetary").cast("long").alias("monetary"),
                 (F.lit(4) - F.col("r_code")).cast("int").alias("r"),
                 (F.col("f_code") + 1).cast("int").alias("f"),
                 (F.col("m_code") + 1).cast("int").alias("m"))
    return s.select("*", rules.score_segment("r", "f", "m").alias("score_segment"),
                    rules.value_segment(F.col("recency").cast("double"),
                                        F.col("frequency").cast("double"),
                                        F.col("monetary").cast("double"),
                                        r_thresh, f_thresh, m_thresh).alias("value_segment"))


# DuckDB restatements of the jobs above, used as independent checks.
_SNAPSHOT = "WITH " + LINES + """,
per AS (
    SELECT member_number, max(purchased_at) AS last, count(product_id) AS frequency
    FROM parsed GROUP BY member_number
),
anchor AS (SELECT max(last) + INTERVAL 1 DAY AS a FROM per),
raw AS (
    SELECT member_number,
           CAST(floor((epoch_us((SELECT a FROM anchor)) - epoch_us(last)) / 86400000000.0)
                AS BIGINT) AS recency,
           frequency, frequency AS monetary
    FROM per WHERE member_number IS NOT NULL
),
f AS (
    SELECT member_number, coalesce(recency, (SELECT max(recency) FROM raw)) AS recency,
           frequency, monetary FROM raw
),
e AS (
    SELECT quantile_cont(CAST(recency AS DOUBLE), [0.25, 0.5, 0.75]) AS re,
           quantile_cont(CAST(frequency AS DOUBLE), [0.25, 0.5, 0.75]) AS fe,
           quantile_cont(CAST(monetary AS DOUBLE), [0.25, 0.5, 0.75]) AS me
    FROM f
),
coded AS (
    SELECT member_number, recency, frequency, monetary,
           CAST((recency > re[1])::INT + (recency > re[2])::INT + (recency > re[3])::INT
                AS INTEGER) AS r_code,
           CAST((frequency > fe[1])::INT + (frequency > fe[2])::INT + (frequency > fe[3])::INT
                AS INTEGER) AS f_code,
           CAST((monetary > me[1])::INT + (monetary > me[2])::INT + (monetary > me[3])::INT
                AS INTEGER) AS m_code
    FROM f, e
)"""

RFM_SNAPSHOT_SQL = _SNAPSHOT + """
SELECT member_number, recency, frequency, monetary, r_code, f_code, m_code,
       CAST(r_code + f_code + m_code AS INTEGER) AS rfm_code_sum
FROM coded"""

APP_SEGMENT_REPORT_SQL = _SNAPSHOT + """,
s AS (
    SELECT member_number, recency, frequency, monetary, CAST(4 - r_code AS INTEGER) AS r,
           CAST(f_code + 1 AS INTEGER) AS f, CAST(m_code + 1 AS INTEGER) AS m
    FROM coded
)
SELECT *,
       CASE WHEN r >= 3 AND f >= 3 AND m = 4 THEN 'VIP'
            WHEN f >= 3 AND r >= 2 AND m >= 2 THEN 'Loyal Customers'
            WHEN r = 2 AND f <= 1 AND m <= 1 THEN 'At Risk/Lost'
            ELSE 'New/Regular Customers' END AS score_segment,
       CASE WHEN recency <= 45.0 AND frequency >= 10.0 AND monetary >= 3000.0 THEN 'VIP'
            WHEN recency <= 90.0 AND frequency >= 5.0 THEN 'Loyal Customers'
            WHEN recency > 270.0 AND frequency <= 5.0 AND monetary <= 1000.0 THEN 'At Risk/Lost'
            ELSE 'New/Regular Customers' END AS value_segment
FROM s"""
