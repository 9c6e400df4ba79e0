"""Near-duplicate documents by b-bit MinHash, with every link confirmed on full sets.

A document is the set of its shingles.  Documents with equal sets are joined first and go on
as one.  Of each set's minima under many hash functions, whole ones form the bands that bring
candidates together, and four bits of each are kept, packed in bit planes: the number of equal
places, corrected for chance, estimates the similarity of a pair.  Pairs that may reach the
threshold are compared shingle by shingle.

Within a band's bucket all documents are first compared with one of them, not with each
other.  Buckets whose documents then belong together are done; what is left apart in the others
is compared in full, block by block within tasks, so a large group never becomes a table of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import words
from basketlens.llm.components import components
from basketlens.operators.staging import materialize
from basketlens.session import ship_package

SHINGLE_WORDS = 5
#: 32 bands of 4 minima miss a pair at similarity 0.75 about once in 200,000.
BANDS, BAND_ROWS, BITS = 32, 4, 4
HASHES = BANDS * BAND_ROWS
#: Five deviations of the estimate below a similarity of 0.75.
MARGIN = 0.2
_RANDOM = np.random.default_rng(19)
_FACTORS = _RANDOM.integers(0, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RANDOM.integers(0, 1 << 63, HASHES, dtype=np.uint64)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; texts under five words have one in all."""
    for first, last, slab in words.slabs(texts, fold_case=True):
        windows, _ = slab.windows(SHINGLE_WORDS)
        for start, end in zip(slab.offsets[:-1].tolist(), slab.offsets[1:].tolist(), strict=True):
            if end - start >= SHINGLE_WORDS:
                yield np.unique(windows[start:end - SHINGLE_WORDS + 1])
            else:
                yield words.join_windows(slab.hashes[start:end], end - start)[:1] + np.uint64(end - start)


def minima(shingles: np.ndarray) -> np.ndarray:
    lowest = np.full(HASHES, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 512):
        lowest = np.minimum(lowest, (shingles[at:at + 512, None] * _FACTORS + _SHIFTS).min(axis=0))
    return lowest


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, two order-free sums that tell sets apart, band keys and bit planes."""
    weights = words.mix(np.arange(1, BAND_ROWS + 1, dtype=np.uint64))
    for whole in batches:
        for at in range(0, whole.num_rows, 2000):
            batch = whole.slice(at, 2000)
            sizes, sums, lowest = [], [], []
            for shingles in shingle_sets(batch["text"]):
                sizes.append(len(shingles))
                sums.append((shingles.sum(dtype=np.uint64), words.mix(shingles ^ np.uint64(77)).sum(dtype=np.uint64)))
                lowest.append(minima(shingles))
            minima_of = words.mix(np.array(lowest, np.uint64).reshape(-1, HASHES))
            bands = words.mix((minima_of.reshape(-1, BANDS, BAND_ROWS) * weights).sum(axis=2) + np.arange(BANDS, dtype=np.uint64))
            planes = [np.packbits((minima_of >> np.uint64(bit) & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64) for bit in range(BITS)]
            lists = [pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))
                     for rows in (bands.view(np.int64), np.concatenate(planes, axis=1))]
            keys = np.array(sums, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys[:, 0].copy()), pa.array(keys[:, 1].copy()), *lists],
                                             ["doc_id", "n_shingles", "key1", "key2", "bands", "planes"])


def estimated_similarity(left: Column, right: Column) -> Column:
    """Jaccard similarity from two documents' bit planes: the share of equal places, less
    what differing minima share by chance."""
    width = HASHES // 64
    unequal = None
    for place in range(width):
        differ = None
        for bit in range(BITS):
            one = left[bit * width + place].bitwiseXOR(right[bit * width + place])
            differ = one if differ is None else differ.bitwiseOR(one)
        unequal = F.bit_count(differ) if unequal is None else unequal + F.bit_count(differ)
    chance = 2.0**-BITS
    return ((1 - unequal / HASHES) - chance) / (1 - chance)


def similarity(left: np.ndarray, right: np.ndarray) -> float:
    """Exact Jaccard similarity of two sorted sets."""
    if len(left) > len(right):
        left, right = right, left
    shared = int((right[np.minimum(np.searchsorted(right, left), len(right) - 1)] == left).sum())
    return shared / (len(left) + len(right) - shared)


def stored_sets(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc_id, shingles`` (sorted 64-bit hashes as bytes) of the documents in ``ids``."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([s.tobytes() for s in shingle_sets(batch["text"])], pa.binary())],
                                                 ["doc_id", "shingles"])
    return materialize(texts.join(ids, "doc_id", "left_semi").mapInArrow(build, "doc_id long, shingles binary"), "shingle-sets")


def confirmed(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``a, b`` whose full sets reach the threshold."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passed = [similarity(np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(), np.uint64)) >= threshold
                      for left, right in zip(batch["left"], batch["right"], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(passed, pa.bool_()))
    both = (pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right")), "b")
            .join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left")), "a"))
    return both.select("a", "b", "left", "right").mapInArrow(compare, "a long, b long")


#: Documents of a bucket that one task holds against as many others.
BLOCK = 1000


def link_groups(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links that join groups still apart, from most to least alike by estimate.

    ``rows`` has ``rep, root, planes, shingles``.  A pair is compared only while its groups are
    apart, so at most one link per group comes out, and no pair that could join two is left out.
    """
    planes = np.stack(rows["planes"].to_numpy()).reshape(len(rows), BITS, -1).view(np.uint64)
    roots, sets = rows["root"].tolist(), [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
    reps, sizes = rows["rep"].tolist(), np.array([len(s) for s in sets])
    lead = {root: root for root in roots}

    def top(root: int) -> int:
        while lead[root] != root:
            lead[root] = root = lead[lead[root]]
        return root

    near, codes = [], np.unique(roots, return_inverse=True)[1]
    for i in range(len(rows) - 1):
        differ = np.bitwise_or.reduce(planes[i + 1:] ^ planes[i], axis=1)
        unequal = np.bitwise_count(differ).sum(axis=1)
        fits = np.minimum(sizes[i + 1:], sizes[i]) >= threshold * np.maximum(sizes[i + 1:], sizes[i])
        others = np.flatnonzero((unequal <= _most_unequal(threshold)) & (codes[i + 1:] != codes[i]) & fits)
        near.append(np.column_stack([unequal[others].astype(np.int64), np.full(len(others), i), others + i + 1]))
    pairs, links = np.concatenate([np.zeros((0, 3), int), *near]), []
    for _, i, j in pairs[np.argsort(pairs[:, 0], kind="stable")].tolist():
        a, b = top(roots[i]), top(roots[j])
        if a != b and similarity(sets[i], sets[j]) >= threshold:
            lead[max(a, b)] = min(a, b)
            links.append((reps[i], reps[j]))
    return pd.DataFrame(links, columns=["a", "b"])


def _most_unequal(threshold: float) -> float:
    """Places that may differ before the estimate falls under the threshold less the margin."""
    chance = 2.0**-BITS
    return HASHES * (1 - chance - (threshold - MARGIN) * (1 - chance))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = 0.75) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row: the smallest id it reaches by links.

    Documents are linked if their sets of five-word shingles (A-Z in any case) have a Jaccard
    similarity of ``threshold`` or more.  Texts under five words are one shingle as a whole; null
    and empty texts and rows without an id are linked with nothing.  Rows that share an id count
    as one document.  Ids are whole numbers; an empty table gives no rows; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    sketches = materialize(texts.mapInArrow(_sketch, "doc_id long, n_shingles long, key1 long, key2 long, bands array<long>, planes array<long>"), "sketches")
    same_set = ["n_shingles", "key1", "key2"]
    sets = materialize(sketches.where("n_shingles > 0 and doc_id is not null").groupBy(*same_set).agg(
        F.min("doc_id").alias("rep"), F.first("bands").alias("bands"), F.first("planes").alias("planes")), "distinct-sets")
    planes = sets.select("rep", "n_shingles", "planes")

    banded = sets.select("rep", F.explode("bands").alias("bucket"))
    hubs = banded.groupBy("bucket").agg(F.min("rep").alias("hub"), F.count("*").alias("members")).where("members > 1")
    members = materialize(banded.join(hubs, "bucket").where("rep != hub"), "band-members")
    pairs = (members.select(F.col("hub").alias("a"), F.col("rep").alias("b")).distinct()
             .join(planes.select(F.col("rep").alias("b"), F.col("n_shingles").alias("n_b"), F.col("planes").alias("right")), "b")
             .join(planes.select(F.col("rep").alias("a"), F.col("n_shingles").alias("n_a"), F.col("planes").alias("left")), "a")
             .where(F.least("n_a", "n_b") >= threshold * F.greatest("n_a", "n_b"))
             .where(estimated_similarity(F.col("left"), F.col("right")) >= threshold - MARGIN))
    pairs = materialize(pairs.select("a", "b"), "candidate-pairs")
    held = stored_sets(texts, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    links = materialize(confirmed(pairs, held, threshold), "confirmed-links")
    more = _links_left(members, components(links), planes, texts, threshold)
    roots = components(links.unionByName(more))

    reps = sets.select(*same_set, "rep").join(roots.withColumnRenamed("node", "rep"), "rep", "left")
    return (sketches.select("doc_id", *same_set).join(reps, same_set, "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "rep", "doc_id")).alias("component_id")))


def _links_left(members: DataFrame, roots: DataFrame, planes: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Links between documents that share a bucket, but not yet a component, and weren't its hub."""
    placed = members.join(roots.withColumnRenamed("node", "rep"), "rep", "left").select("bucket", "rep", F.coalesce("root", "rep").alias("root"))
    groups = placed.groupBy("bucket").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("size"),
        F.sum(F.xxhash64("rep").cast("decimal(38,0)")).alias("content"), F.sum(F.xxhash64("rep", F.lit(1)).cast("decimal(38,0)")).alias("content2"))
    # Buckets of the same documents need to be looked at once.
    groups = groups.where("low != high").groupBy("size", "content", "content2").agg(F.min("bucket").alias("bucket"))
    blocks = F.ceil(F.col("size") / BLOCK)
    apart = (placed.join(groups.select("bucket", blocks.alias("blocks")), "bucket")
             .withColumn("own", F.pmod(F.xxhash64("rep"), F.col("blocks")))
             .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1L)")))
             .select("rep", "root", "bucket", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second")))
    apart = materialize(apart, "documents-apart")
    held = stored_sets(texts, apart.select(F.col("rep").alias("doc_id")).distinct())
    full = apart.join(planes.select("rep", "planes"), "rep").join(held.withColumnRenamed("doc_id", "rep"), "rep")
    return materialize(full.groupBy("bucket", "first", "second").applyInPandas(lambda rows: link_groups(rows, threshold), "a long, b long"), "later-links")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document; the one with the group's id is kept."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
