"""Clustering of scaled member vectors, and stable cluster numbering.

A fit passes over the members a number of times.  Each pass is one Spark job in which tasks add
up what their members contribute and only sums reach the driver.  All starts of k-means advance
in the same passes.  Contributions are rounded to fixed-point numbers before they are added, so
the sums, and with them the fit, are the same however the members are spread over tasks.

Cluster numbers are arbitrary, so reports renumber them by ascending mean spend of their members
(ties by the smallest member number): cluster 0 is the lowest-spending group, k - 1 the highest,
whatever the seed.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.session import ship_package

#: Fixed-point steps of sums of values and of squares.  Scaled features have variance 1, which
#: keeps the sums far inside 64 bits.
VALUE_STEPS, SQUARE_STEPS = 2.0 ** 36, 2.0 ** 30
#: Rows whose contributions are worked out at once.
BLOCK_ROWS = 10_000
#: Bits of the lower half of a fixed-point number (see ``_halves``).
HALF_BITS = 26
#: Added to the variances of every mixture component, so that equal members can't make one collapse.
VARIANCE_FLOOR = 1e-6


def fixed_layout(vectors: DataFrame, features_col: str = "features", tasks: int = 32) -> DataFrame:
    """The features dealt out and sorted by their rows' content, so that a seeded fit doesn't
    depend on how the input happened to be split."""
    keys = [c for c in vectors.columns if c != features_col] or [vector_to_array(features_col)]
    return vectors.repartition(tasks, *keys).sortWithinPartitions(*keys).select(features_col)


def _points(vectors: DataFrame, dims: int, features_col: str, key_col: str) -> DataFrame:
    return vectors.select(F.xxhash64(key_col).alias("key"), *[F.element_at(features_col, i + 1).alias(f"x{i}") for i in range(dims)])


def _each_block(points: DataFrame, schema: str, work: Callable[[np.ndarray, np.ndarray], list[tuple]]) -> DataFrame:
    """The rows that ``work(keys, values)`` gives for every block of points; ``values`` has a row per feature."""
    names = [column.split()[0] for column in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(first, BLOCK_ROWS)
                values = np.stack([column.to_numpy(zero_copy_only=False) for column in block.columns[1:]])
                rows = work(block["key"].to_numpy(), values)
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows, strict=True)], names)
    return points.mapInArrow(run, schema)


def _distances(values: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, centres by points; each depends on its point alone, to the last bit."""
    found = np.zeros((len(centres), values.shape[1]))
    for i in range(len(values)):
        found += (values[i] - centres[:, i, None]) ** 2
    return found


def _nearest(distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of every point (ties: the first) and the squared distance to it."""
    least, nearest = distances[0].copy(), np.zeros(distances.shape[1], np.int64)
    for centre in range(1, len(distances)):
        nearest[distances[centre] < least] = centre
        np.minimum(least, distances[centre], out=least)
    return nearest, least


def _halves(steps: np.ndarray) -> np.ndarray:
    """Upper and lower halves of whole numbers: floating-point sums of a block of them are exact."""
    return np.concatenate([steps >> HALF_BITS, steps & (1 << HALF_BITS) - 1]).astype(float)


def _uniform(keys: np.ndarray, salt: int) -> np.ndarray:
    """A number in (0, 1] for every key, the same in every run."""
    mixed = keys.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15 * (salt + 1) % (1 << 64))
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((mixed ^ (mixed >> np.uint64(31))) >> np.uint64(11)).astype(float) / 2.0 ** 53 + 2.0 ** -54


def seed_centres(points: DataFrame, dims: int, wanted: list[int], seed: int) -> list[np.ndarray]:
    """k-means++ centres for several starts, ``wanted[i]`` for start ``i``: one pass per centre.

    A member is drawn with a chance in proportion to its squared distance from the centres so
    far.  Fewer centres come out where there are fewer distinct members.  The n-th start with
    some number of clusters draws the same members, whatever else is wanted.
    """
    salts = [seed + wanted[:i].count(k) for i, k in enumerate(wanted)]
    centres = [np.zeros((0, dims)) for _ in wanted]
    for turn in range(max(wanted)):
        open_starts = [i for i, k in enumerate(wanted) if len(centres[i]) == turn < k]

        def draw(keys: np.ndarray, values: np.ndarray) -> list[tuple]:
            rows = []
            for start in open_starts:
                weight = _distances(values, centres[start]).min(axis=0) if turn else np.ones(len(keys))
                race = np.full(len(keys), np.inf)
                np.divide(-np.log(_uniform(keys, salts[start] * 1000 + turn)), weight, out=race, where=weight > 0)
                least = race.min()
                if np.isfinite(least):
                    rows.append((start, float(least), *min(values[:, race == least].T.tolist())))
            return rows
        names = [f"x{i}" for i in range(dims)]
        found = _each_block(points, "start long, race double, " + ", ".join(f"{x} double" for x in names), draw)
        for row in found.groupBy("start").agg(F.min(F.struct("race", *names)).alias("drawn")).collect():
            centres[row["start"]] = np.vstack([centres[row["start"]], list(row["drawn"])[1:]])
    return centres


def _assign(points: DataFrame, dims: int, sets: dict[int, np.ndarray]) -> dict[int, tuple[np.ndarray, np.ndarray, float]]:
    """For every set of centres: members per centre, their mean and the total squared distance."""
    def add_up(_: np.ndarray, values: np.ndarray) -> list[tuple]:
        steps, rows = _halves(np.rint(values * VALUE_STEPS).astype(np.int64)), []
        for number, centres in sets.items():
            nearest, least = _nearest(_distances(values, centres))
            squares = _halves(np.rint(least * SQUARE_STEPS).astype(np.int64)[None])
            own = (nearest == np.arange(len(centres))[:, None]).astype(float)
            upper, lower = (np.concatenate([own @ squares[half, None].T, own @ steps[half * dims:(half + 1) * dims].T], axis=1).astype(np.int64)
                            for half in (0, 1))
            for cluster, members in enumerate(own.sum(axis=1).astype(np.int64).tolist()):
                if members:
                    rows.append((number, cluster, members, *((upper[cluster] << HALF_BITS) + lower[cluster]).tolist()))
        return rows
    names = ["members", "squares", *[f"x{i}" for i in range(dims)]]
    sums = (_each_block(points, "number long, cluster long, " + ", ".join(f"{n} long" for n in names), add_up)
            .groupBy("number", "cluster").agg(*[F.sum(F.col(n).cast("decimal(38,0)")).alias(n) for n in names]).collect())
    found = {number: (np.zeros(len(centres)), centres.copy(), 0.0) for number, centres in sets.items()}
    costs = dict.fromkeys(sets, 0)
    for row in sums:
        members, means, _ = found[row["number"]]
        members[row["cluster"]] = int(row["members"])
        means[row["cluster"]] = [int(row[n]) / int(row["members"]) / VALUE_STEPS for n in names[2:]]
        costs[row["number"]] += int(row["squares"])
    return {number: (members, means, costs[number] / SQUARE_STEPS) for number, (members, means, _) in found.items()}


@dataclass
class KMeansFit:
    """Centres of one start, the members of each and the total squared distance to them."""

    centres: np.ndarray
    members: np.ndarray
    cost: float


def fit_kmeans(vectors: DataFrame, wanted: list[int], seed: int = 42, max_iter: int = 300,
               features_col: str = "features_array", key_col: str = "member_number") -> list[KMeansFit]:
    """One k-means fit per entry of ``wanted``, its number of clusters; all share their passes.

    Starts are seeded by k-means++ and advance until no centre moves, or ``max_iter`` times.
    Null vectors are left out; without any vectors the fits have no centres.
    """
    ship_package(vectors.sparkSession)
    vectors = vectors.where(F.col(features_col).isNotNull())
    first = vectors.select(features_col).first()
    if first is None:
        return [KMeansFit(np.zeros((0, 0)), np.zeros(0), 0.0) for _ in wanted]
    dims = len(first[0])
    points = _points(vectors, dims, features_col, key_col).persist()
    try:
        moving = dict(enumerate(seed_centres(points, dims, wanted, seed)))
        fits: dict[int, KMeansFit] = {}
        for turn in range(max_iter + 1):
            for number, (members, means, cost) in _assign(points, dims, moving).items():
                if turn == max_iter or np.array_equal(means, moving[number]):
                    fits[number] = KMeansFit(moving.pop(number), members, cost)
                else:
                    moving[number] = means
            if not moving:
                break
        return [fits[i] for i in range(len(wanted))]
    finally:
        points.unpersist()


def kmeans_best_of(vectors: DataFrame, k: int = 4, starts: int = 10, seed: int = 42, max_iter: int = 300,
                   features_col: str = "features_array", key_col: str = "member_number") -> tuple[KMeansFit, list[float]]:
    """The start with the lowest cost, and the costs of all ``starts``."""
    fits = fit_kmeans(vectors, [k] * starts, seed, max_iter, features_col, key_col)
    return min(fits, key=lambda fit: fit.cost), [fit.cost for fit in fits]


@dataclass
class Mixture:
    """A Gaussian mixture with full covariances."""

    weights: list[float]
    means: list[list[float]]
    covariances: list[list[list[float]]]

    def save(self, spark: SparkSession, path: str) -> None:
        (spark.createDataFrame([(json.dumps([self.weights, self.means, self.covariances]),)], "params string")
         .coalesce(1).write.mode("overwrite").parquet(path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Mixture":
        return cls(*json.loads(spark.read.parquet(path).first()["params"]))

    def log_densities(self, vec: Column) -> list[Column]:
        """Log of weight times density of each component, as column expressions."""
        found = []
        for weight, mean, covariance in zip(self.weights, self.means, self.covariances, strict=True):
            precision, dims = np.linalg.inv(covariance), len(mean)
            away = [F.element_at(vec, i + 1) - F.lit(float(m)) for i, m in enumerate(mean)]
            square = sum(away[i] * away[j] * float(precision[i][j] * (1 if i == j else 2)) for i in range(dims) for j in range(i, dims))
            constant = math.log(weight) - 0.5 * (dims * math.log(2 * math.pi) + np.linalg.slogdet(covariance)[1])
            found.append(F.lit(float(constant)) - 0.5 * square)
        return found

    def label(self, df: DataFrame, features_col: str, keep: list[str]) -> DataFrame:
        """``keep``, the most probable component (ties to the lowest) and all probabilities;
        nulls for rows whose vector is null."""
        rows = df.withColumn("_logs", F.when(F.col(features_col).isNotNull(), F.array(*self.log_densities(F.col(features_col)))))
        rows = rows.withColumn("_shares", F.transform("_logs", lambda log: F.exp(log - F.array_max("_logs"))))
        total = F.aggregate("_shares", F.lit(0.0), lambda a, b: a + b)
        rows = rows.withColumn("probabilities", F.transform("_shares", lambda share: share / total))
        best = F.array_position("probabilities", F.array_max("probabilities")) - 1
        return rows.select(*keep, best.cast("int").alias("cluster"), "probabilities")


def fit_mixture(vectors: DataFrame, k: int = 4, seed: int = 42, max_iter: int = 100, least_gain: float = 1e-3,
                features_col: str = "features_array", key_col: str = "member_number") -> Mixture:
    """A mixture by expectation-maximisation, started from k-means.

    Ends when an iteration raises the log-likelihood per member by less than ``least_gain``.
    Variances are kept above ``VARIANCE_FLOOR``, also where many members are equal.
    """
    start, _ = kmeans_best_of(vectors, k, seed=seed, features_col=features_col, key_col=key_col)
    used = start.members > 0
    means, weights = start.centres[used], start.members[used] / max(1, start.members.sum())
    dims = means.shape[1]
    covariances = np.array([np.eye(dims)] * len(means)) * max(start.cost / max(1, start.members.sum()) / max(1, dims), VARIANCE_FLOOR)
    if not len(means):
        return Mixture([], [], [])
    pairs = [(i, j) for i in range(dims) for j in range(i, dims)]
    names = ["share", "likelihood", *[f"x{i}" for i in range(dims)], *[f"x{i}x{j}" for i, j in pairs]]
    points = _points(vectors.where(F.col(features_col).isNotNull()), dims, features_col, key_col).persist()
    try:
        before = -math.inf
        for _ in range(max_iter):
            precisions = np.linalg.inv(covariances)
            constants = np.log(weights) - 0.5 * (dims * math.log(2 * math.pi) + np.linalg.slogdet(covariances)[1])

            def add_up(_: np.ndarray, values: np.ndarray) -> list[tuple]:
                logs = np.empty((len(means), values.shape[1]))
                for c in range(len(means)):
                    away = values - means[c][:, None]
                    logs[c] = constants[c] - 0.5 * sum(away[i] * away[j] * precisions[c, i, j] * (1 if i == j else 2) for i, j in pairs)
                top = logs.max(axis=0)
                shares = np.exp(logs - top)
                total = sum(shares)
                shares, likelihood = shares / total, np.log(total) + top
                rows = []
                for c in range(len(means)):
                    own = shares[c]
                    parts = [own, likelihood if c == 0 else np.zeros(len(own)), *(own * values[i] for i in range(dims)),
                             *(own * values[i] * values[j] for i, j in pairs)]
                    rows.append((c, *(int(np.rint(part * SQUARE_STEPS).astype(np.int64).sum()) for part in parts)))
                return rows
            sums = (_each_block(points, "component long, " + ", ".join(f"{n} long" for n in names), add_up).groupBy("component")
                    .agg(*[F.sum(F.col(n).cast("decimal(38,0)")).alias(n) for n in names]).orderBy("component").collect())
            totals = np.array([[int(row[n]) / SQUARE_STEPS for n in names] for row in sums])
            share = np.maximum(totals[:, 0], 1e-9)
            weights, means = share / share.sum(), totals[:, 2:2 + dims] / share[:, None]
            for at, (i, j) in enumerate(pairs, 2 + dims):
                covariances[:, i, j] = covariances[:, j, i] = totals[:, at] / share - means[:, i] * means[:, j]
            spreads, axes = np.linalg.eigh(covariances)
            covariances = (axes * np.maximum(spreads, VARIANCE_FLOOR)[:, None, :]) @ axes.transpose(0, 2, 1)
            now = totals[:, 1].sum() / share.sum()
            if now - before < least_gain:
                break
            before = now
        return Mixture(weights.tolist(), means.tolist(), covariances.tolist())
    finally:
        points.unpersist()


def spend_order(assigned: DataFrame, cluster_col: str, spend_col: str = "monetary",
                key_col: str = "member_number") -> dict[int, int]:
    """{raw cluster: number} ordering clusters by mean spend, ties by smallest key."""
    rows = (assigned.groupBy(cluster_col)
            .agg(F.avg(F.col(spend_col).cast("double")).alias("m"), F.min(key_col).alias("k"))
            .collect())
    ordered = sorted(rows, key=lambda r: (r["m"], r["k"]))
    return {int(r[cluster_col]): i for i, r in enumerate(ordered)}


def renumber(col: Column, mapping: dict[int, int]) -> Column:
    pairs = []
    for raw, new in sorted(mapping.items()):
        pairs += [F.lit(raw), F.lit(new)]
    return F.create_map(*pairs)[col].cast("int") if pairs else F.lit(None).cast("int")


@dataclass
class Centroids:
    """Stored centres; labels rows by the nearest centre (Euclidean, ties to lowest id)."""

    ids: list[int]
    centers: list[list[float]]

    def nearest(self, vec: Column) -> tuple[Column, Column]:
        """(id, distance) columns for an array<double> column; null if any value is null."""
        cands = []
        for cid, c in zip(self.ids, self.centers):
            sq = None
            for j, cj in enumerate(c):
                term = (F.element_at(vec, j + 1) - F.lit(float(cj))) ** 2
                sq = term if sq is None else sq + term
            cands.append(F.struct(sq.alias("d2"), F.lit(int(cid)).alias("id")))
        best = F.least(*cands) if len(cands) > 1 else cands[0]
        valid = F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x))
        return (F.when(valid, best["id"]).cast("int"),
                F.when(valid, F.sqrt(best["d2"])))

    @classmethod
    def from_kmeans(cls, fit: KMeansFit, mapping: dict[int, int]) -> "Centroids":
        """Centres numbered by ``mapping``; clusters without members come last."""
        spare = iter(range(len(mapping), len(fit.centres)))
        return cls([mapping[i] if i in mapping else next(spare) for i in range(len(fit.centres))], fit.centres.tolist())
