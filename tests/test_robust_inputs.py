"""Cases worked by hand: odd date text, missing columns, differing copies, equal points."""

import datetime

import numpy as np
import pytest
from basketlens.functions.dates import purchase_time
from basketlens.operators.clustering import kmeans_best_of
from basketlens.operators.lines import distinct_lines
from basketlens.sources import tables


def test_white_space_around_dates(spark):
    texts = ["2024-01-05\n", "\t2024-01-05", " 2024-01-05 10:00:00\r\n", "2024-01-05\nx", "2024-01-0\n5", "\n", None]
    found = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", purchase_time("t").alias("at")).collect()
    day = datetime.datetime(2024, 1, 5)
    assert [r.at for r in sorted(found)] == [day, day, day.replace(hour=10), None, None, None, None]


def test_missing_column_is_named(spark, tmp_path):
    spark.createDataFrame([(1, "a", 1, 2)], "row_id long, upload_name string, r int, f int").write.parquet(f"{tmp_path}/score_uploads.parquet")
    with pytest.raises(ValueError, match="m$"):
        tables.score_uploads(spark, str(tmp_path))


def test_earliest_copy_stays_whole(spark):
    rows = [(1, None, 5, 2), (1, 7, None, 3), (2, 8, 6, 9), (2, None, None, 10)]
    found = distinct_lines(spark.createDataFrame(rows, "line_id int, member_number int, items int, loaded_at int"))
    assert sorted(map(tuple, found.collect())) == [(1, None, 5, 2), (2, 8, 6, 9)]


def test_kmeans_ignores_row_layout(spark):
    rng = np.random.default_rng(2)
    rows = spark.createDataFrame([(i, rng.normal(size=3).tolist()) for i in range(400)], "member_number long, x array<double>")
    centres = [kmeans_best_of(rows.repartition(n), starts=2, features_col="x")[0].centres for n in (1, 3, 8)]
    assert np.array_equal(centres[0], centres[1]) and np.array_equal(centres[0], centres[2])
