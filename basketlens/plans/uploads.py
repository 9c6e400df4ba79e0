"""Bulk classification of uploaded score and value files.

Uploads are classified row by row with native ``when`` chains (no shuffle), and
the predictions are written as headed UTF-8 CSV, one folder per upload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions import rules
from basketlens.session import scratch_path
from basketlens.sources import tables
from basketlens.sources.sinks import write_per_upload

SCORE_COLUMNS = ["r", "f", "m"]
VALUE_COLUMNS = ["recency", "frequency", "monetary"]


def nan_to_null(col: str) -> F.Column:
    c = F.col(col)
    return F.when(~F.isnan(c), c).alias(col)


def classify_score_rows(uploads: DataFrame) -> DataFrame:
    """Adds the four-label segment from r, f, m; other columns pass through."""
    tables.require_columns(uploads, SCORE_COLUMNS, "score upload")
    return uploads.withColumn("segment", rules.score_segment("r", "f", "m"))


def classify_value_rows(uploads: DataFrame, r_thresh: float = 90, f_thresh: float = 10,
                        m_thresh: float = 2000) -> DataFrame:
    """Adds the four-label segment from raw values; NaN is treated as null."""
    tables.require_columns(uploads, VALUE_COLUMNS, "value upload")
    clean = uploads.select(*[nan_to_null(c) if c in VALUE_COLUMNS else F.col(c)
                             for c in uploads.columns])
    return clean.withColumn("segment", rules.value_segment("recency", "frequency", "monetary",
                                                           r_thresh, f_thresh, m_thresh))


def bulk_score_prediction(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Segment every uploaded score row and write predictions per upload."""
    pred = classify_score_rows(tables.score_uploads(spark, data_dir)).select(
        "row_id", "upload_name", "r", "f", "m", "segment")
    write_per_upload(pred, out_dir or scratch_path(spark, "score-predictions"))
    return pred


def bulk_value_prediction(spark: SparkSession, data_dir: str, r_thresh: float = 90,
                          f_thresh: float = 10, m_thresh: float = 2000,
                          out_dir: str | None = None) -> DataFrame:
    """Segment every uploaded value row by thresholds and write predictions per upload."""
    pred = classify_value_rows(tables.value_uploads(spark, data_dir), r_thresh, f_thresh,
                               m_thresh).select("row_id", "upload_name", "recency", "frequency",
                                                "monetary", "segment")
    write_per_upload(pred, out_dir or scratch_path(spark, "value-predictions"))
    return pred


def classify_seven_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-label segment of every uploaded score row."""
    up = tables.score_uploads(spark, data_dir)
    tables.require_columns(up, SCORE_COLUMNS, "score upload")
    return up.select("row_id", "r", "f", "m", rules.seven_segment("r", "f", "m").alias("segment"))


def segment_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered marketing actions of each uploaded score row's segment."""
    pred = classify_score_rows(tables.score_uploads(spark, data_dir))
    return pred.select("row_id", "segment",
                       F.posexplode(rules.segment_actions("segment")).alias("pos", "action")
                       ).select("row_id", "segment", (F.col("pos") + 1).cast("int").alias("action_no"),
                                "action")


# DuckDB restatements of the jobs above, used as independent checks.
BULK_SCORE_PREDICTION_SQL = """
SELECT row_id, upload_name, r, f, m,
       CASE WHEN r >= 3 AND f >= 3 AND m = 4 THEN 'VIP'
            WHEN f >= 3 AND r >= 2 AND m >= 2 THEN 'Loyal Customers'
            WHEN r = 2 AND f <= 1 AND m <= 1 THEN 'At Risk/Lost'
            ELSE 'New/Regular Customers' END AS segment
FROM score_uploads"""

BULK_VALUE_PREDICTION_SQL = """
WITH v AS (
    SELECT row_id, upload_name,
           CASE WHEN isnan(recency) THEN NULL ELSE recency END AS recency,
           CASE WHEN isnan(frequency) THEN NULL ELSE frequency END AS frequency,
           CASE WHEN isnan(monetary) THEN NULL ELSE monetary END AS monetary
    FROM value_uploads
)
SELECT row_id, upload_name, recency, frequency, monetary,
       CASE WHEN recency <= 45.0 AND frequency >= 10.0 AND monetary >= 3000.0 THEN 'VIP'
            WHEN recency <= 90.0 AND frequency >= 5.0 THEN 'Loyal Customers'
            WHEN recency > 270.0 AND frequency <= 5.0 AND monetary <= 1000.0 THEN 'At Risk/Lost'
            ELSE 'New/Regular Customers' END AS segment
FROM v"""

CLASSIFY_SEVEN_SEGMENTS_SQL = """
SELECT row_id, r, f, m,
       CASE WHEN r = 4 AND f = 4 AND m = 4 THEN 'Champions'
            WHEN r = 1 THEN 'Lost Customers'
            WHEN r >= 3 AND f >= 3 THEN 'Loyal Customers'
            WHEN f = 4 THEN 'Frequent Buyers'
            WHEN m = 4 THEN 'Big Spenders'
            WHEN r = 2 AND f <= 2 AND m <= 2 THEN 'At Risk'
            ELSE 'Regular' END AS segment
FROM score_uploads"""
