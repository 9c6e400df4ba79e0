"""Date parsing, day arithmetic and segment rules on rows built here."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from basketlens.functions import rules
from basketlens.functions.dates import floor_days_between, purchase_time, purchase_time_strict


def test_purchase_time_accepts_only_iso_shapes(spark):
    cases = [("2024-01-05", "2024-01-05 00:00:00"), (" 2024-01-05 ", "2024-01-05 00:00:00"),
             ("2024-01-05 10:11:12", "2024-01-05 10:11:12"), ("2024-02-29", "2024-02-29 00:00:00"),
             ("2025-02-30", None), ("2023-02-29", None), ("05-01-2024", None), ("05/01/2024", None),
             ("2024-01-05T10:11:12", None), ("", None), ("NULL", None), ("unknown", None),
             ("2024-1-5", None), ("+2024-01-05", None), ("2024-01-05 24:00:00", None),
             ("2024-01-05 10:11:60", None), (None, None)]
    df = spark.createDataFrame(cases, "s string, want string")
    got = df.select("s", "want", purchase_time("s").cast("string").alias("got")).collect()
    for r in got:
        assert r["got"] == r["want"], r


def test_strict_parsing_names_the_bad_value(spark):
    df = spark.createDataFrame([("2024-01-05",), (None,), ("see receipt",)], "s string")
    with pytest.raises(Exception, match="see receipt"):
        df.select(purchase_time_strict("s")).collect()
    ok = spark.createDataFrame([("2024-01-05",), (None,)], "s string")
    assert ok.select(purchase_time_strict("s").isNull()).collect()[1][0]


def test_elapsed_days_are_floored_not_calendar_days(spark):
    df = spark.createDataFrame(
        [("2024-01-01 23:00:00", "2024-01-02 01:00:00", 0),
         ("2024-01-01 00:00:00", "2024-01-03 00:00:00", 2),
         ("2024-01-02 01:00:00", "2024-01-01 23:00:00", -1)], "a string, b string, want long")
    got = df.select(floor_days_between(F.col("a").cast("timestamp_ntz"),
                                       F.col("b").cast("timestamp_ntz")).alias("d"), "want")
    assert all(r["d"] == r["want"] for r in got.collect())


def test_score_rule_over_all_64_triples(spark):
    rows = list(product(range(1, 5), repeat=3))
    df = spark.createDataFrame(rows, "r int, f int, m int")
    seg = df.select("r", "f", "m", rules.score_segment("r", "f", "m").alias("s")).collect()
    counts = {}
    for r in seg:
        counts[r["s"]] = counts.get(r["s"], 0) + 1
    assert counts == {"VIP": 4, "Loyal Customers": 14, "At Risk/Lost": 1,
                      "New/Regular Customers": 45}
    lookup = {(r["r"], r["f"], r["m"]): r["s"] for r in seg}
    assert lookup[(2, 1, 1)] == "At Risk/Lost"
    assert lookup[(1, 1, 1)] == "New/Regular Customers"
    assert lookup[(4, 4, 4)] == "VIP" and lookup[(2, 3, 2)] == "Loyal Customers"


def test_score_rule_with_nulls_and_out_of_range(spark):
    df = spark.createDataFrame([(None, 4, 4), (3, None, 4), (9, 9, 4), (2, 0, -1)],
                               "r int, f int, m int")
    got = [r[0] for r in df.select(rules.score_segment("r", "f", "m")).collect()]
    assert got == ["New/Regular Customers", "New/Regular Customers", "VIP", "At Risk/Lost"]


def test_value_rule_boundaries(spark):
    df = spark.createDataFrame([(15.0, 20.0, 1200.0), (120.0, 5.0, 300.0), (250.0, 1.0, 50.0),
                                (45.0, 8.0, 600.0), (300.0, 15.0, 2000.0), (45.0, 10.0, 3000.0),
                                (270.0, 5.0, 1000.0), (271.0, 5.0, 1000.0), (None, 1.0, 1.0)],
                               "r double, f double, m double")
    got = [x[0] for x in df.select(rules.value_segment("r", "f", "m")).collect()]
    assert got == ["Loyal Customers", "New/Regular Customers", "New/Regular Customers",
                   "Loyal Customers", "New/Regular Customers", "VIP", "New/Regular Customers",
                   "At Risk/Lost", "New/Regular Customers"]
    with pytest.raises(ValueError):
        rules.value_segment("r", "f", "m", 0.5, 10, 2000)


def test_seven_label_examples(spark):
    df = spark.createDataFrame([(3, 3, 4), (2, 4, 1), (2, 2, 4), (4, 4, 4), (1, 4, 4), (2, 2, 2),
                                (3, 2, 3)], "r int, f int, m int")
    got = [x[0] for x in df.select(rules.seven_segment("r", "f", "m")).collect()]
    assert got == ["Loyal Customers", "Frequent Buyers", "Big Spenders", "Champions",
                   "Lost Customers", "At Risk", "Regular"]


def test_actions_per_segment(spark):
    df = spark.createDataFrame([("VIP",), ("At Risk/Lost",)], "s string")
    sizes = [x[0] for x in df.select(F.size(rules.segment_actions("s"))).collect()]
    assert sizes == [3, 4]
