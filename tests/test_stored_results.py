"""Results that jobs share are found again, and never outlive the files they were made from."""

import shutil

import duckdb
import pyarrow.parquet as pq
import pytest

from basketlens.operators.store import kept_table
from basketlens.plans import clustering, features, history, methods
from basketlens.plans.common import MemberStudy
from basketlens.sources import tables
from frames import diff


@pytest.fixture
def own_tables(small_dir, tmp_path):
    for name in ("purchase_lines", "products"):
        shutil.copy(f"{small_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_later_jobs_read_no_purchase_line(spark, own_tables, monkeypatch):
    first = features.customer_features(spark, own_tables)
    assert not [f for f in first.inputFiles() if "purchase_lines" in f]

    def fail(*_):
        raise AssertionError("purchase lines are read again")
    monkeypatch.setattr("basketlens.operators.features.measured_lines", fail)
    for job in (features.customer_features, features.member_months, methods.monthly_spend_trend, history.cohort_retention):
        again = job(spark, own_tables)
        assert again.count() > 0
        assert not [f for f in again.inputFiles() if "purchase_lines" in f]


def duck_query_of(data_dir, sql):
    con = duckdb.connect()
    for name in ("purchase_lines", "products"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).df()


def test_a_second_prediction_fits_nothing(spark, own_tables, small_dir, monkeypatch):
    shutil.copy(f"{small_dir}/value_uploads.parquet", f"{own_tables}/value_uploads.parquet")
    jobs = (clustering.predict_new_customers, clustering.predict_mixture, clustering.cluster_advice, clustering.cluster_recommendations)
    before = [sorted(map(str, job(spark, own_tables).collect())) for job in jobs]

    def fail(*_, **__):
        raise AssertionError("a model is fitted again")
    for name in ("kmeans_best_of", "fit_mixture", "Standardizer.fit"):
        monkeypatch.setattr(f"basketlens.plans.clustering.{name}", fail)
    assert len(before[0]) == len(before[1]) > 100 and len(before[2]) == 4
    assert before == [sorted(map(str, job(spark, own_tables).collect())) for job in jobs]


def test_a_failed_build_leaves_nothing_behind(spark, own_tables):
    inputs = [tables.table_path(own_tables, "products")]

    def broken():
        return spark.range(10).selectExpr("raise_error('broken on purpose') as x")
    with pytest.raises(Exception, match="broken on purpose"):
        kept_table(spark, "trial", inputs, broken)
    assert kept_table(spark, "trial", inputs, lambda: spark.range(3)).count() == 3
    assert kept_table(spark, "trial", inputs, broken).count() == 3


def test_months_add_up_to_the_features(spark, small_dir):
    st = MemberStudy(spark, small_dir)
    sums = (st.months.where("member_number is not null").groupBy("member_number")
            .agg({"frequency": "sum", "amount": "sum"}).toDF("member_number", "x", "y"))
    sums = {r[0]: {r[1], r[2]} for r in sums.collect()}
    assert sums == {r.member_number: {r.frequency, r.monetary} for r in st.features.collect()}


def test_history_does_not_depend_on_later_months(spark, small_dir):
    """Cutting off the last half year leaves the moves of all earlier months as they were."""
    months = MemberStudy(spark, small_dir).months
    whole = history.tier_moves(history.tiers_by_month(months))
    part = history.tier_moves(history.tiers_by_month(months.where("year_month < '2025-07'")))
    assert sorted(map(str, whole.where("year_month < '2025-07'").collect())) == sorted(map(str, part.collect()))
    entered = {(r.year_month, r.to_segment): r[2] for r in whole.groupBy("year_month", "to_segment").sum("members").collect()}
    left = {(r.year_month, r.from_segment): r[2] for r in whole.where("from_segment is not null").groupBy("year_month", "from_segment").sum("members").collect()}
    listed = sorted({month for month, _ in entered})
    following = dict(zip(listed, listed[1:]))
    assert {(following[m], t): n for (m, t), n in entered.items() if m in following} == left
