"""Which members are likely to buy again soon."""

from __future__ import annotations

import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.dates import floor_days_between
from basketlens.operators.staging import materialize
from basketlens.plans.lines import clean_lines
from basketlens.session import scratch_path
from basketlens.sources import tables


def purchase_histories(visits: DataFrame, as_of: datetime.datetime, horizon: datetime.timedelta) -> DataFrame:
    """``member_number, recency, inputs, bought_again`` as known at ``as_of``, but for the outcome.

    The inputs describe how long ago, how often and for how long a member has bought, and how
    the present pause compares with the usual one.
    """
    at, end = F.lit(as_of), F.lit(as_of + horizon)
    before = F.col("purchased_at") <= at
    members = (visits.where("member_number is not null").where(F.col("purchased_at") <= end).groupBy("member_number")
               .agg(F.max(F.when(before, F.col("purchased_at"))).alias("last"), F.min("purchased_at").alias("first"),
                    F.count(F.when(before, 1)).alias("visits"), F.max(~before).alias("bought_again"))
               .where("last is not null"))
    recency, tenure = floor_days_between(F.col("last"), at), floor_days_between(F.col("first"), at)
    usual = (tenure + 1) / F.col("visits")
    inputs = F.array(F.log1p(recency), recency / 100, F.log("visits"), F.log1p(tenure), F.log1p(recency / usual))
    return members.select("member_number", recency.cast("long").alias("recency"),
                          array_to_vector(F.transform(inputs, lambda x: x.cast("double"))).alias("inputs"), "bought_again")


def repurchase_forecast(spark: SparkSession, data_dir: str, as_of: datetime.datetime | None = None,
                        horizon_days: int = 90, model_dir: str | None = None) -> DataFrame:
    """Each member's chance to buy within ``horizon_days`` after ``as_of``, and whether they did.

    The model is fitted to the span of the same length that ends at ``as_of``, so purchases
    made later never change a chance.  It is stored in ``model_dir``.  Without earlier members
    to learn from every chance is 0.5.
    """
    horizon = datetime.timedelta(days=horizon_days)
    lines = clean_lines(tables.purchase_lines(spark, data_dir)).where("purchased_at is not null")
    visits = materialize(lines.select("member_number", "purchased_at").distinct(), "visits")
    latest = visits.agg(F.max("purchased_at")).first()[0]
    if latest is None:
        return spark.createDataFrame([], "member_number long, recency long, probability double, bought_again boolean")
    as_of = as_of or latest - horizon
    known = purchase_histories(visits, as_of - horizon, horizon).withColumn("label", F.col("bought_again").cast("double"))
    now = purchase_histories(visits, as_of, horizon)
    chance = F.lit(0.5)
    if not known.isEmpty():
        path = model_dir or scratch_path(spark, "repurchase-model")
        LogisticRegression(featuresCol="inputs", regParam=1e-4).fit(known).write().overwrite().save(path)
        now = LogisticRegressionModel.load(path).transform(now)
        chance = vector_to_array("probability")[1]
    seen = F.when(F.lit(as_of + horizon <= latest), F.col("bought_again"))
    return now.select("member_number", "recency", chance.alias("probability"), seen.alias("bought_again"))
