"""How the stored member tables are built from purchase lines."""

import datetime

import pytest

from basketlens.operators import features


def _tables(spark, categories: int):
    products = [(i, "p", i + 0.5, f"c{i:03d}") for i in range(categories)] + [(0, "again", 1.0, "C"), (1, "none", None, None)]
    at = datetime.datetime(2024, 5, 1)
    lines = [(i, i % 7, f"2024-0{1 + i % 3}-05", i % (categories + 2), 1, at) for i in range(600)]
    lines += [(3, 99, "2024-01-01", 5, 9, at + datetime.timedelta(days=1)), (601, None, "no date", None, None, at)]
    return (spark.createDataFrame(lines, "line_id long, member_number long, purchase_date string, product_id long, items long, loaded_at timestamp_ntz"),
            spark.createDataFrame(products, "product_id long, product_name string, price double, category string")
            .withColumn("price", features.F.col("price").cast("decimal(10,2)")))


@pytest.mark.parametrize("categories", [0, 3, 60, 150, 300])
def test_categories_are_gathered_whole(spark, categories):
    lines, products = _tables(spark, categories)
    months = features.months_of_lines(lines, products)
    lists = features.member_months(features.measured_lines(lines, products))
    assert sorted(map(str, months.collect())) == sorted(map(str, lists.collect()))
    names = features.category_names(products)
    assert bool(names) == (categories <= 239)
    members = features.aggregates_from_months(months, names)
    assert sorted(map(str, members.collect())) == sorted(map(str, features.aggregate_members(features.measured_lines(lines, products)).collect()))


def test_no_lists_are_sorted_on_the_way(spark):
    lines, products = _tables(spark, 20)
    months = features.months_of_lines(lines, products)
    members = features.aggregates_from_months(months.localCheckpoint(), features.category_names(products))
    for table, lists in ((months, 2), (members, 0)):  # the catalogue's own lists, before and after its shuffle
        plan = table._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
        assert "SortAggregate" not in plan and plan.count("ObjectHashAggregate(") <= lists
