"""Batches of purchase lines as a stream delivers them."""

import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from basketlens.plans.lines import clean_lines
from basketlens.sources import tables
from basketlens.operators.store import read_if_stored
from basketlens.streaming import lines as stream
from basketlens.streaming.lines import LineIngest
from pyspark.errors import AnalysisException


def test_unreadable_table_is_not_taken_for_a_missing_one(spark, tmp_path):
    assert read_if_stored(spark, f"{tmp_path}/none") is None
    (tmp_path / "empty").mkdir()
    assert read_if_stored(spark, f"{tmp_path}/empty") is None
    pq.write_table(pa.table({"line_id": [1], "LINE_ID": [2]}), tmp_path / "clash.parquet")
    with pytest.raises(AnalysisException):
        read_if_stored(spark, f"{tmp_path}/clash.parquet")


PRODUCT = [(1, "Tea", "Drinks")]


def tea(spark):
    products = spark.createDataFrame(PRODUCT, "product_id long, product_name string, category string")
    return products.selectExpr("product_id", "product_name", "cast(2.50 as decimal(10,2)) as price", "category")


@pytest.mark.parametrize("size, ids_per_range, sum_up_every", [(1, 2, 2), (2, 1 << 22, 3), (3, 2, 16), (9, 2, 16)])
def test_copies_that_differ_from_the_first_line(spark, tmp_path, monkeypatch, size, ids_per_range, sum_up_every):
    """Made-up copies with another month, an unreadable date or other numbers change no table."""
    monkeypatch.setattr(stream, "LEDGER_RANGE", ids_per_range)
    monkeypatch.setattr(stream, "SUM_UP_EVERY", sum_up_every)
    rows = [(1, 7, "2024-01-05", 1), (2, 7, "no date", 1), (5, 8, "2024-02-01", 4), (1, 7, "2024-03-05", 1), (1, 9, "never", 5),
            (2, 7, "2024-01-09", 1), (5, 8, None, 4), (-3, 8, "2024-02-03", 1), (5, 8, "2024-02-01", 4)]
    rows = [(i, member, date, 1, items, datetime.datetime(2024, 4, day)) for day, (i, member, date, items) in enumerate(rows, 1)]
    sink = LineIngest(str(tmp_path), tea(spark))
    for epoch, start in enumerate(range(0, len(rows), size)):
        sink(spark.createDataFrame(rows[start:start + size], tables.PURCHASE_LINES), epoch)
    clean = sorted((r.line_id, r.purchase_month, r.items) for r in sink.clean(spark).collect())
    assert clean == [(-3, "2024-02", 1), (1, "2024-01", 1), (5, "2024-02", 4)]
    assert [r.line_id for r in spark.read.parquet(sink.quarantine_path).collect()] == [2]
    members = {r.member_number: (r.frequency, float(r.monetary)) for r in sink.members(spark).collect()}
    assert members == {7: (2, 5.0), 8: (2, 12.5)}
    assert {r.year_month: (r.lines, float(r.amount)) for r in sink.months(spark).collect()} == {"2024-01": (1, 2.5), "2024-02": (2, 12.5)}


def test_a_batch_reads_only_its_part_of_the_ledger(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stream, "LEDGER_RANGE", 10)
    sink = LineIngest(str(tmp_path), tea(spark))
    rows = [(i, 7, "2024-01-05", 1, 1, datetime.datetime(2024, 4, 1)) for i in range(100)]
    sink(spark.createDataFrame(rows, tables.PURCHASE_LINES), 0)
    later = clean_lines(spark.createDataFrame([*rows[41:43], (105, *rows[0][1:])], tables.PURCHASE_LINES))
    fresh = sink.new_lines(later, 1)
    assert [r.line_id for r in fresh.collect()] == [105]
    plan = fresh._jdf.queryExecution().executedPlan().toString()
    assert "IN (4,10)" in plan


def test_late_copies_and_repeated_batches_count_once(spark, tmp_path):
    def batch(*rows):
        return spark.createDataFrame([(i, 7, date, 1, items, datetime.datetime(2024, 3, day)) for i, date, items, day in rows],
                                     tables.PURCHASE_LINES)

    sink, cached = LineIngest(str(tmp_path), tea(spark)), spark.sparkContext._jsc.getPersistentRDDs().size()
    sink(batch((1, "2024-01-05", 1, 1), (2, "no date", 1, 1)), 0)
    second = batch((1, "2024-01-05", 1, 2), (2, "no date", 1, 2), (3, "2024-02-01", 4, 2))
    sink(second, 1)
    sink(second, 1)  # the batch runs again after a failure
    assert sorted(r.line_id for r in sink.clean(spark).collect()) == [1, 3]
    months = {r.year_month: (r.lines, float(r.amount)) for r in sink.months(spark).collect()}
    assert months == {"2024-01": (1, 2.5), "2024-02": (1, 10.0)}
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == cached
