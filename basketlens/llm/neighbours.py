"""Exact nearest neighbours by cosine, as a join of matrix blocks.

Queries and candidates are dealt into blocks, and a task multiplies one pair of blocks.
Vectors are first rounded to signed bytes, whose products are exact and fast.  The rounding
error of each vector is known, so it is known which candidates can't be among the nearest;
only the others are compared again in double precision.  Heaps merge the blocks' results.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators.staging import materialize
from basketlens.session import ship_package

#: Vectors in a block, and in a tile of the products that are held at once.
QUERY_BLOCK, CANDIDATE_BLOCK, TILE = 4096, 16384, 1024
#: Results that one task merges, about.
MERGE_ROWS = 1_000_000


class Rounded:
    """Unit vectors as signed bytes times a scale, and the length of what rounding took off."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        largest = np.abs(vectors).max(axis=1, keepdims=True)
        scaled = vectors / largest  # keeps squares of tiny and huge numbers finite
        self.norms = np.sqrt(np.einsum("ij,ij->i", scaled, scaled)) * largest[:, 0]
        unit = scaled / np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]
        self.scale = np.abs(unit).max(axis=1) / 127
        whole = np.rint(unit / self.scale[:, None])
        self.error = np.linalg.norm(unit - whole * self.scale[:, None], axis=1) + 1e-12
        # Sums of byte products stay exact in single precision up to 1,040 dimensions.
        self.whole = whole.astype(np.float32 if vectors.shape[1] <= 1040 else np.float64)


def _cosines(queries: Rounded, candidates: Rounded, q: np.ndarray, c: np.ndarray) -> np.ndarray:
    scores = np.empty(len(q))
    for at in range(0, len(q), 1 << 16):
        i, j = q[at:at + (1 << 16)], c[at:at + (1 << 16)]
        scores[at:at + (1 << 16)] = np.einsum("ij,ij->i", queries.vectors[i] / queries.norms[i, None],
                                              candidates.vectors[j] / candidates.norms[j, None])
    return scores


def block_neighbours(queries: pd.DataFrame, candidates: pd.DataFrame, count: int) -> pd.DataFrame:
    """The ``count`` nearest of a block of candidates for each of a block of queries."""
    left, right = (Rounded(np.stack(side["vector"].to_numpy()).astype(np.float64)) for side in (queries, candidates))
    rows, ids = candidates["row"].to_numpy(), candidates["id"].to_numpy()
    own, found = queries["row"].to_numpy(), []
    for a in range(0, len(own), TILE):
        part, best = slice(a, a + TILE), np.full((len(own[a:a + TILE]), count), -np.inf)
        heap = pd.DataFrame({"q": [], "id": [], "score": []})
        for b in range(0, len(rows), 4 * TILE):
            tile = slice(b, b + 4 * TILE)
            near = left.whole[part] @ right.whole[tile].T * left.scale[part, None] * right.scale[None, tile]
            slack = left.error[part, None] + (1 + left.error[part, None]) * right.error[None, tile]
            near[own[part, None] == rows[None, tile]] = -np.inf
            # The count-th best sure score so far: what can't reach it is out.
            best = -np.partition(-np.concatenate([best, near - slack], axis=1), count - 1, axis=1)[:, :count]
            q, c = np.nonzero((near + slack >= best.min(axis=1)[:, None]) & (near > -np.inf))
            more = pd.DataFrame({"q": q, "id": ids[tile][c], "score": _cosines(left, right, q + a, c + b)})
            heap = pd.concat([heap, more]).sort_values(["q", "score", "id"], ascending=[True, False, True])
            heap = heap.groupby("q", sort=False).head(count)
        found.append(heap.assign(query=own[heap["q"].astype(int) + a], query_id=queries["id"].to_numpy()[heap["q"].astype(int) + a]))
    return pd.concat(found)[["query", "query_id", "id", "score"]]


def _merge(results: pd.DataFrame, count: int) -> pd.DataFrame:
    heaps: dict[int, list] = {}
    for query, query_id, other, score in results[["query", "query_id", "id", "score"]].itertuples(index=False):
        heap, entry = heaps.setdefault(query, []), (score, -other, query_id)
        heapq.heappush(heap, entry) if len(heap) < count else heapq.heappushpop(heap, entry)
    rows = [(query_id, rank, -other, score) for heap in heaps.values()
            for rank, (score, other, query_id) in enumerate(sorted(heap, reverse=True), 1)]
    return pd.DataFrame(rows, columns=["query_id", "rank", "id", "score"])


def nearest_neighbours(vectors: DataFrame, is_query: str, id_column: str = "vec_id", vector_column: str = "embedding",
                       count: int = 5) -> DataFrame:
    """``query_id, rank, id, score``: the ``count`` rows nearest by cosine to each row where
    the condition ``is_query`` holds, nearest first, ties to the smaller id.

    A row isn't its own neighbour, but rows that repeat it are.  Rows with a null id or
    vector, a vector of zeros or one with null or non-finite components take no part; vectors
    are compared with those of the same length.  Fewer candidates give fewer rows, an empty
    table none.  Other columns may serve in ``is_query`` only.
    """
    ship_package(vectors.sparkSession)
    vector = F.col(vector_column).cast("array<double>")
    sound = (F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0))
    rows = vectors.where(F.col(id_column).isNotNull() & sound).select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("long").alias("id"), F.expr(is_query).alias("asks"),
        F.col(vector_column).alias("vector"), F.size(vector_column).alias("size"))
    rows = materialize(rows, "vectors")
    n, n_queries = rows.agg(F.count("*"), F.count(F.when(F.col("asks"), 1))).first()
    blocks, query_blocks = max(1, math.ceil(n / CANDIDATE_BLOCK)), max(1, math.ceil(n_queries / QUERY_BLOCK))

    def dealt(side: DataFrame, asks: bool, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return side.select("row", "id", "vector", "size", F.lit(asks).alias("asks"), F.pmod(F.xxhash64("row"), F.lit(own_blocks)).alias(own),
                           F.explode(F.expr(f"sequence(0L, {other_blocks - 1}L)")).alias(other))

    queries = dealt(rows.where("asks"), True, "query_block", query_blocks, "block", blocks)
    candidates = dealt(rows, False, "block", blocks, "query_block", query_blocks)

    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        left, right = pair[pair["asks"]], pair[~pair["asks"]]
        if left.empty or right.empty:
            return pd.DataFrame({"query": [], "query_id": [], "id": [], "score": []})
        return block_neighbours(left, right, count)

    partial = queries.unionByName(candidates).groupBy("size", "query_block", "block").applyInPandas(
        compare, "query long, query_id long, id long, score double")
    merges = max(query_blocks, math.ceil(n_queries * blocks * count / MERGE_ROWS))
    return (partial.groupBy(F.pmod(F.xxhash64("query"), F.lit(merges)).alias("merge"))
            .applyInPandas(lambda pdf: _merge(pdf, count), "query_id long, rank int, id long, score double"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    found = nearest_neighbours(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id % 50 = 0")
    return found.withColumnRenamed("id", "vec_id").select("query_id", "rank", "vec_id", "score")
