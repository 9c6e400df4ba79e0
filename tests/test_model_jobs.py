"""Laws of the Ward jobs, approximate jobs, stored models and the comparison report."""

import numpy as np
import pytest
from basketlens.plans import clustering, scoring


def scaled(spark, data_dir):
    return clustering.standardize_features(spark, data_dir).toPandas().set_index("member_number").sort_index()


def spread_within(z, labels):
    return sum(((part - part.mean()) ** 2).to_numpy().sum() for _, part in z.groupby(labels))


def test_approximate_scores_stay_close(spark, small_dir):
    exact, near = (job(spark, small_dir).toPandas().set_index("member_number").sort_index() for job in (scoring.rfm_scores, scoring.approx_rfm_scores))
    assert near.index.equals(exact.index) and (near["rfm_score"] == exact["rfm_score"]).mean() > 0.95


def test_loaded_model_predicts_alike(spark, small_dir):
    found = clustering.model_roundtrip(spark, small_dir).toPandas()
    assert len(found) == len(scaled(spark, small_dir))
    assert (found["cluster_saved"] == found["cluster_loaded"]).all() and (found["rfm_score_saved"] == found["rfm_score_loaded"]).all()
