"""Exact quartile bins, member features and histograms on rows built here."""

import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlens.operators import features as feat
from basketlens.operators.quantiles import QuantileEdges
from basketlens.operators.reports import equal_width_histogram
from basketlens.sources import tables


def bins(spark, values, exact=True):
    df = spark.createDataFrame([(float(v) if v is not None else None,) for v in values], "v double")
    e = QuantileEdges.fit(df, ["v"], exact=exact)
    return e, [r[0] for r in df.select(e.bin("v")).collect()]


def test_bins_of_one_to_nine(spark):
    _, got = bins(spark, range(1, 10))
    assert got == [0, 0, 0, 1, 1, 2, 2, 3, 3]


def test_tied_edges_leave_bins_empty(spark):
    e, got = bins(spark, [1, 1, 1, 1, 1, 1, 2, 3, 4])
    assert e.edges["v"] == [1.0, 1.0, 2.0] and e.tied()
    assert got == [0, 0, 0, 0, 0, 0, 2, 3, 3]


def test_null_value_gets_null_bin(spark):
    _, got = bins(spark, [1, 2, 3, 4, None])
    assert got[-1] is None and got[:4] == [0, 1, 2, 3]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_edges_equal_numpy_linear_quantiles(spark, seed):
    rng = random.Random(seed)
    n = rng.randint(1, 400)
    vals = [round(rng.choice([rng.random() * 100, rng.randint(0, 5)]), 2) for _ in range(n)]
    e, _ = bins(spark, vals)
    want = np.quantile(np.array(vals), [0.25, 0.5, 0.75], method="linear")
    assert np.allclose(e.edges["v"], want, rtol=0, atol=1e-9)


def test_approximate_edges_are_member_values_near_the_rank(spark):
    vals = list(range(1000))
    e, _ = bins(spark, vals, exact=False)
    for edge, p in zip(e.edges["v"], [0.25, 0.5, 0.75]):
        assert edge in vals and abs(edge - p * 999) <= 1 + 0.001 * 1000


def _lines(spark, rows):
    return spark.createDataFrame(rows, tables.PURCHASE_LINES)


def _products(spark, rows):
    return spark.createDataFrame(rows, tables.PRODUCTS)


def test_features_count_copies_once_and_unknown_products(spark):
    from datetime import datetime as dt
    # Made-up lines: member 1 has a duplicate delivery and an unknown product;
    # member 2 bought only unknown products; member 3 has only unparseable dates;
    # a walk-in line (null member) holds the latest date.
    lines = _lines(spark, [
        (1, 1, "2024-01-01", 10, 2, dt(2024, 1, 2)),
        (1, 1, "2024-01-01", 10, 2, dt(2024, 2, 2)),
        (2, 1, "2024-01-03 23:00:00", 99, 1, dt(2024, 1, 4)),
        (3, 2, "2024-01-02", 99, 5, dt(2024, 1, 4)),
        (4, 3, "31/01/2024", 10, 1, dt(2024, 2, 1)),
        (5, None, "2024-01-05 01:00:00", 11, 1, dt(2024, 1, 6)),
        (6, 1, "2024-01-04", None, 3, dt(2024, 1, 6)),
    ])
    products = _products(spark, [(10, "tea", Decimal("1.50"), "Drinks"),
                                 (10, "tea big", Decimal("2.00"), "drinks"),
                                 (11, "soap", None, "Home")])
    got = {r["member_number"]: r for r in feat.customer_features(lines, products).collect()}
    assert set(got) == {1, 2, 3}
    # Member 1: line 1 joins two listings (2 rows), line 2 one unknown row, line 6 null id.
    assert got[1]["frequency"] == 3
    assert got[1]["monetary"] == Decimal("7.00")
    assert got[1]["category_diversity"] == 2
    assert got[1]["recency"] == 1
    assert got[2]["frequency"] == 1 and got[2]["monetary"] == Decimal("0.00")
    assert got[2]["category_diversity"] == 0 and got[2]["recency"] == 3
    assert got[3]["recency"] is None
    imputed = {r["member_number"]: r for r in feat.impute(feat.customer_features(lines, products))
               .collect()}
    assert imputed[3]["recency"] == 3


def test_histogram_bins_and_constant_column(spark):
    df = spark.createDataFrame([(0.0, 3.0), (5.0, 3.0), (10.0, 3.0)], "a double, c double")
    h = {(r["feature"], r["bin"]): r for r in equal_width_histogram(df, ["a", "c"], 2).collect()}
    assert h[("a", 1)]["members"] == 1 and h[("a", 2)]["members"] == 2
    assert h[("c", 1)]["lower"] == 2.5 and h[("c", 2)]["upper"] == 3.5
    assert h[("c", 1)]["members"] + h[("c", 2)]["members"] == 3


def test_catalogue_upsert_is_order_free_and_idempotent(spark):
    from datetime import datetime as dt
    from basketlens.operators.catalogue import upsert_catalogue
    products = _products(spark, [(1, "a", Decimal("1.00"), "X"), (1, "b", Decimal("2.00"), None),
                                 (2, "c", None, "Y")])
    revs = [(10, 1, None, Decimal("3.00"), None, dt(2024, 1, 1)),
            (11, 1, "new", None, None, dt(2024, 1, 2)),
            (12, 1, None, Decimal("4.00"), None, dt(2024, 1, 2)),
            (12, 1, None, Decimal("4.00"), None, dt(2024, 1, 2)),
            (13, 3, "fresh", None, "Z", dt(2024, 1, 3))]
    schema = tables.PRODUCT_REVISIONS
    one = upsert_catalogue(products, spark.createDataFrame(revs, schema))
    two = upsert_catalogue(products, spark.createDataFrame(list(reversed(revs)) + revs, schema))
    a = sorted(map(tuple, one.collect()))
    assert a == sorted(map(tuple, two.collect()))
    got = {r[0]: r for r in a}
    assert got[1][1:4] == ("new", Decimal("4.00"), None)
    assert got[2][1:4] == ("c", None, "Y") and got[2][4] is None
    assert got[3][1:4] == ("fresh", None, "Z")
    again = upsert_catalogue(one.drop("updated_at"), spark.createDataFrame(revs, schema))
    assert sorted(map(tuple, again.collect())) == a


def test_snapshot_amount_column_must_exist(spark):
    from basketlens.plans.snapshot import transaction_features
    lines = _lines(spark, [(1, 1, "2024-01-01", 1, 1, None)])
    with pytest.raises(ValueError, match="spend"):
        transaction_features(lines, amount_col="spend")
    assert F is not None
