"""Clustering, agreement, silhouette and Ward operators against brute-force versions
on small made-up member vectors."""

import random
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from basketlens.operators import clustering
from basketlens.operators.clustering import Centroids, Mixture, fit_kmeans, fit_mixture, kmeans_best_of, spend_order
from basketlens.operators.scaling import Standardizer


def blobs(n, seed=7, dims=4):
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 6, size=(3, dims))
    lab = rng.integers(0, 3, size=n)
    return centres[lab] + rng.normal(0, 1, size=(n, dims)), lab


def test_standardizer_population_and_constant(spark):
    df = spark.createDataFrame([(1, 1.0, 3.0), (2, 2.0, 3.0), (3, 6.0, 3.0)], "k long, a double, c double")
    s = Standardizer.fit(df, ["a", "c"], ddof=0)
    rows = s.transform(df, ["k"]).orderBy("k").collect()
    a = np.array([1.0, 2.0, 6.0])
    assert np.allclose([r["z_a"] for r in rows], (a - a.mean()) / a.std())
    assert all(r["z_c"] == 0.0 for r in rows)


def _labelled(spark, x, labels):
    rows = [(i, [float(v) for v in x[i]], *[str(lab[i]) for lab in labels]) for i in range(len(x))]
    cols = ", ".join(f"m{j} string" for j in range(len(labels)))
    return spark.createDataFrame(rows, f"member_number long, features_array array<double>, {cols}")


def brute_silhouette(x, lab):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    out = []
    for i in range(len(x)):
        own = lab == lab[i]
        if own.sum() <= 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == k].mean() for k in set(lab) if k != lab[i])
        out.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(out))


def greedy_heights(x):
    """Ward heights by merging the closest pair of all, one pair at a time."""
    centres, sizes, heights = x.copy(), np.ones(len(x)), []
    while len(centres) > 1:
        squares = ((centres[:, None] - centres[None]) ** 2).sum(axis=2)
        far = np.sqrt(2 * squares * np.outer(sizes, sizes) / np.add.outer(sizes, sizes))
        np.fill_diagonal(far, np.inf)
        a, b = np.unravel_index(far.argmin(), far.shape)
        heights.append(far[a, b])
        centres[a] = (sizes[a] * centres[a] + sizes[b] * centres[b]) / (sizes[a] + sizes[b])
        sizes[a] += sizes[b]
        centres, sizes = np.delete(centres, b, axis=0), np.delete(sizes, b)
    return heights


def test_kmeans_restarts_and_nearest_mean(spark):
    x, _ = blobs(300, seed=5)
    df = spark.createDataFrame([(i, [float(v) for v in x[i]], float(i % 7)) for i in range(len(x))],
                               "member_number long, features_array array<double>, monetary double")
    model, costs = kmeans_best_of(df, k=4, starts=3)
    assert model.cost == min(costs) and len(costs) == 3
    raw = Centroids(list(range(4)), model.centres.tolist())
    cid, _ = raw.nearest(F.col("features_array"))
    mapping = spend_order(df.withColumn("raw", cid), "raw")
    cents = Centroids.from_kmeans(model, mapping)
    cl, _ = cents.nearest(F.col("features_array"))
    lab = np.array([r[0] for r in df.orderBy("member_number").select(cl).collect()])
    assert len(set(lab)) == 4
    means = np.array([x[lab == k].mean(0) for k in range(4)])
    d = ((x[:, None, :] - means[None, :, :]) ** 2).sum(-1)
    assert np.all(d[np.arange(len(x)), lab] <= d.min(axis=1) * (1 + 1e-9) + 1e-12)


def test_mixture_probabilities(spark):
    x, _ = blobs(200, seed=9)
    df = spark.createDataFrame([(i, [float(v) for v in x[i]]) for i in range(len(x))],
                               "member_number long, features_array array<double>")
    model = fit_mixture(df, k=3)
    out = model.label(df, "features_array", ["member_number"]).collect()
    assert len(out) == 200
    for r in out:
        p = np.array(r["probabilities"])
        assert abs(p.sum() - 1) < 1e-9 and r["cluster"] == int(np.argmax(p))


def lloyd(x, centres):
    """Plain k-means from the given centres, for comparison."""
    while True:
        nearest = ((x[:, None] - centres[None]) ** 2).sum(-1).argmin(1)
        means = np.array([x[nearest == c].mean(0) if (nearest == c).any() else centres[c] for c in range(len(centres))])
        if np.allclose(means, centres, atol=1e-12):
            return ((x - centres[nearest]) ** 2).sum()
        centres = means


def test_all_starts_share_their_passes(spark, monkeypatch):
    x, _ = blobs(400, seed=3)
    df = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "member_number long, features_array array<double>")
    passes = []
    monkeypatch.setattr("basketlens.operators.clustering._assign", lambda *a, real=clustering._assign: passes.append(len(a[2])) or real(*a))
    fits = fit_kmeans(df, [2, 3, 4] * 4)
    assert [len(f.centres) for f in fits] == [2, 3, 4] * 4
    assert passes[0] == 12 and len(passes) < sum(passes) / 3
    for fit in fits:
        assert fit.members.sum() == 400 and fit.members.min() > 0
        assert lloyd(x, fit.centres) == pytest.approx(fit.cost, rel=1e-6)
    assert len({round(f.cost, 6) for f in fits[:1] + fits[1:2] + fits[2:3]}) == 3


def test_fewer_distinct_members_than_clusters(spark):
    df = spark.createDataFrame([(i, [float(i % 2), 0.0]) for i in range(50)] + [(99, None)], "member_number long, features_array array<double>")
    fit, costs = kmeans_best_of(df, k=4, starts=3)
    assert len(fit.centres) == 2 and costs == [0.0] * 3
    assert kmeans_best_of(df.limit(0), k=4, starts=2)[1] == [0.0, 0.0]


@pytest.mark.parametrize("equal", [0, 3000])
def test_mixture_finds_planted_groups(spark, tmp_path, equal):
    """Also where most members are equal, which leaves their component without any spread."""
    rng = np.random.default_rng(8)
    planted = np.concatenate([rng.normal([0, 0], [0.3, 1.0], (500, 2)), rng.normal([6, 6], [1.0, 0.2], (300, 2)),
                              rng.normal([-6, 5], 0.5, (200, 2)), np.full((equal, 2), [9.0, -9.0])])
    truth = np.repeat([0, 1, 2, 3], [500, 300, 200, equal])
    planted = (planted - planted.mean(0)) / planted.std(0)
    df = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(planted)], "member_number long, features_array array<double>")
    fits = [fit_mixture(df.repartition(n), k=3 + (equal > 0)) for n in (1, 7)]
    assert fits[0] == fits[1]
    fits[0].save(spark, f"{tmp_path}/mixture")
    found = Mixture.load(spark, f"{tmp_path}/mixture").label(df, "features_array", ["member_number"]).orderBy("member_number").collect()
    pairs = {(t, r.cluster) for t, r in zip(truth, found)}
    assert len(pairs) == 3 + (equal > 0)


def test_nearest_centroid_ties_and_missing(spark):
    c = Centroids([0, 1], [[0.0, 0.0], [2.0, 0.0]])
    df = spark.createDataFrame([([1.0, 0.0],), ([2.0, 0.1],), ([None, 1.0],)], "v array<double>")
    cid, dist = c.nearest(F.col("v"))
    got = df.select(cid, dist).collect()
    assert got[0][0] == 0 and got[0][1] == 1.0
    assert got[1][0] == 1 and got[2][0] is None and got[2][1] is None
