"""Laws of the member map, the forecast, Ward predictions and the fitted labellings' spend."""

import datetime

import numpy as np
from basketlens.operators.clustering import HALF_BITS, _distances, _halves, _nearest
from basketlens.plans import clustering, forecast
from basketlens.plans.affinity import bought_together, recommended
from pyspark.sql import functions as F


def test_large_basket_loses_no_pair(spark):
    everyone = [(member, product) for member in range(2) for product in range(600)]
    bought = spark.createDataFrame(everyone + [(2, 0)], "member_number long, product_id long")
    pairs = bought_together(bought, 2).persist()
    assert pairs.count() == 600 * 599
    assert pairs.where("product_id = 0").select("confidence").distinct().collect() == [(2 / 3,)]
    found = recommended(bought, pairs, 3).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(2, 1, 1, 2 / 3), (2, 2, 2, 2 / 3), (2, 3, 3, 2 / 3)]


def test_map_axes(spark, small_dir):
    z = clustering.standardize_features(spark, small_dir).toPandas().set_index("member_number").sort_index()
    found = clustering.pca_map(spark, small_dir).toPandas().set_index("member_number").sort_index()
    spread = np.cov(found.T, bias=True)
    assert np.allclose(found.mean(), 0) and abs(spread[0, 1]) < 1e-9
    assert np.allclose(np.diag(spread), np.linalg.eigvalsh(np.cov(z.T, bias=True))[::-1][:2])


def test_later_purchases_change_no_forecast(spark, small_dir, tmp_path):
    as_of = datetime.datetime(2025, 2, 28, 23, 59, 59)
    whole = forecast.repurchase_forecast(spark, small_dir, as_of).toPandas().set_index("member_number").sort_index()
    lines = spark.read.parquet(f"{small_dir}/purchase_lines.parquet")
    lines.where(F.trim("purchase_date") < "2025-03-01").write.parquet(f"{tmp_path}/purchase_lines.parquet")
    early = forecast.repurchase_forecast(spark, str(tmp_path), as_of).toPandas().set_index("member_number").sort_index()
    assert np.allclose(whole["probability"], early["probability"]) and (whole["recency"] == early["recency"]).all()
    assert early["bought_again"].isna().all()


def test_sums_of_a_block_are_exact():
    steps = np.array([[2 ** 52 + 1, -(2 ** 52) - 3, 2 ** 40 + 7] * 3000, [-1, 2, 5] * 3000])
    upper, lower = _halves(steps).sum(axis=1).astype(np.int64).reshape(2, 2)
    assert ((upper << HALF_BITS) + lower).tolist() == steps.sum(axis=1).tolist()


def test_ties_go_to_the_first_centre():
    values = np.array([[0.0, 1.0, 2.0, 3.0]])
    nearest, least = _nearest(_distances(values, np.array([[0.0], [2.0], [2.0]])))
    assert nearest.tolist() == [0, 0, 1, 1] and least.tolist() == [0.0, 1.0, 0.0, 1.0]
