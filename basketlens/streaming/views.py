"""Results read from the tables a line stream maintains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators.features import features_from_aggregates
from basketlens.streaming.lines import LineIngest


def streamed_clean_lines(spark: SparkSession, sink: LineIngest) -> DataFrame:
    return sink.clean(spark)


def streamed_customer_features(spark: SparkSession, sink: LineIngest) -> DataFrame:
    """Member features from the streamed aggregates, recency against the final anchor."""
    return features_from_aggregates(sink.members(spark))


def streamed_monthly_spend(spark: SparkSession, sink: LineIngest) -> DataFrame:
    return sink.months(spark)
