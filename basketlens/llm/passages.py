"""Removing passages that an earlier document already has, by level-wise doubling.

A window of words can only be repeated if the shorter windows inside it are.  The first level
looks at windows of half the wanted length, and of those only at the one with the smallest
hash in every wanted window.  Windows whose choice occurs in several documents alone are
extended to the full length and compared again.  Longer repeats consist of repeated windows
of that length, so no further level can remove another word.

Hashes are exchanged in packed blocks, dealt by their value.  A task first settles what it can
among its own documents and sends each hash on once, so a passage that very many documents
share stays small.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import words
from basketlens.session import ship_package

WINDOW = 13
#: Characters of text whose hashes are dealt to one block.
BLOCK_CHARS = 24_000_000
_PACKED = "block int, settled boolean, docs binary, owners binary, hashes binary"


def chosen_halves(slab: words.Words, window: int) -> np.ndarray:
    """For the window at each word: the smallest hash of the half-length windows in it."""
    half = (window + 1) // 2
    lowest, have, want = words.join_windows(slab.hashes, half), 1, window - half + 1
    while have < want:
        step = min(have, want - have)
        ahead = np.full_like(lowest, np.iinfo(np.uint64).max)
        ahead[:max(0, len(lowest) - step)] = lowest[step:]
        lowest, have = np.minimum(lowest, ahead), have + step
    return lowest


def _pack(block: int, settled: bool, docs: np.ndarray, hashes: np.ndarray) -> tuple:
    ids, owners = np.unique(docs, return_inverse=True)
    return block, settled, ids.tobytes(), owners.astype(np.uint16).tobytes(), hashes.tobytes()


def _deal(docs: np.ndarray, hashes: np.ndarray, blocks: int, every: bool) -> Iterator[tuple]:
    """Settle hashes among these documents; send on one holder of each, packed by block.

    With ``every`` all holders of a shared hash are wanted, else all but the smallest.
    """
    order = np.lexsort((docs, hashes))
    docs, hashes = docs[order], hashes[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (docs[1:] != docs[:-1]))[:len(docs)]
    docs, hashes = docs[new], hashes[new]
    first = np.append(True, hashes[1:] != hashes[:-1])[:len(docs)]
    settled = ~first
    if every:
        settled[:-1] |= ~first[1:]
    block_of = (hashes >> np.uint64(32)) % np.uint64(blocks)
    for block in np.unique(block_of).tolist():
        here = block_of == block
        for rows, done in ((here & first, False), (here & settled, True)):
            if rows.any():
                yield _pack(block, done, docs[rows], hashes[rows])


def _shared(parts: pd.DataFrame, every: bool, groups: int) -> pd.DataFrame:
    """The hashes of one block that documents share, packed by group of documents."""
    docs, hashes, settled = [], [], []
    for part in parts.itertuples():
        own = np.frombuffer(part.hashes, np.uint64)
        docs.append(np.frombuffer(part.docs, np.int64)[np.frombuffer(part.owners, np.uint16)])
        hashes.append(own)
        settled.append(np.full(len(own), part.settled))
    docs, hashes, settled = map(np.concatenate, (docs, hashes, settled))
    order = np.lexsort((docs, hashes))
    docs, hashes, settled = docs[order], hashes[order], settled[order]
    starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    sizes = np.diff(np.append(starts, len(hashes)))
    several = np.repeat(docs[starts] != np.maximum.reduceat(docs, starts), sizes)
    wanted = settled | (several if every else docs != np.repeat(docs[starts], sizes))
    docs, hashes = docs[wanted], hashes[wanted]
    group = (words.mix(docs.view(np.uint64)) % np.uint64(groups)).astype(np.int64)
    order = np.lexsort((hashes, docs, group))  # runs of one document compress well
    docs, hashes, group = docs[order], hashes[order], group[order]
    filled, starts = np.unique(group, return_index=True)
    return pd.DataFrame({"part": filled, "docs": _pieces(docs, starts), "hashes": _pieces(hashes, starts)})


def _pieces(values: np.ndarray, starts: np.ndarray) -> list[bytes]:
    return [piece.tobytes() for piece in np.split(values, starts[1:])] if len(starts) else []


def _by_document(parts: pd.DataFrame) -> pd.DataFrame:
    """``doc_id, known``: all sorted hashes of each document of a group."""
    docs, hashes = np.frombuffer(b"".join(parts["docs"]), np.int64), np.frombuffer(b"".join(parts["hashes"]), np.uint64)
    order = np.lexsort((hashes, docs))
    found, starts = np.unique(docs[order], return_index=True)
    return pd.DataFrame({"doc_id": found, "known": _pieces(hashes[order], starts)})


def _known(batch: pa.RecordBatch, place: int) -> np.ndarray:
    """The hashes that earlier steps found for a document, sorted."""
    return np.frombuffer(batch["known"][place].as_py() or b"", np.uint64)


def _holds(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(hashes), bool)
    return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes


def _level(rows: DataFrame, blocks: int, window: int, extend: bool) -> DataFrame:
    """``doc_id, known``: of the first level, or of the extended one, the shared hashes."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 10_000):
                batch = whole.slice(at, 10_000)
                ids, docs, hashes = batch["doc_id"].to_numpy(), [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
                for first, last, slab in words.slabs(batch["text"]):
                    owner = np.repeat(ids[first:last], np.diff(slab.offsets))
                    halves, fits = chosen_halves(slab, window), words.fits(slab.offsets, window)
                    if extend:
                        for place, (start, end) in enumerate(zip(slab.offsets[:-1], slab.offsets[1:], strict=True), first):
                            fits[start:end] &= _holds(_known(batch, place), halves[start:end])
                        values = words.join_windows(slab.hashes, window)
                    else:
                        values = halves
                        fits[1:] &= (halves[1:] != halves[:-1]) | ~fits[:-1] | (owner[1:] != owner[:-1])
                    docs.append(owner[fits])
                    hashes.append(values[fits])
                packed = list(_deal(np.concatenate(docs), np.concatenate(hashes), blocks, not extend))
                if packed:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column, kind) for column, kind in zip(zip(*packed, strict=True), (pa.int32(), pa.bool_(), *[pa.binary()] * 3), strict=True)],
                        ["block", "settled", "docs", "owners", "hashes"])

    shared = rows.mapInArrow(emit, _PACKED).groupBy("block").applyInPandas(
        lambda parts: _shared(parts, not extend, blocks), "part long, docs binary, hashes binary")
    return shared.groupBy("part").applyInPandas(_by_document, "doc_id long, known binary")


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, spans, kept_text`` for every document.

    A word goes if it lies in ``window`` consecutive words that also stand in a document with
    a smaller id; this is judged on the input, not on what is left.  ``spans`` are the words
    removed, as ``start, end`` (from 0, end excluded), and ``kept_text`` the others, joined by
    single spaces.  Null and empty texts have no words.  Rows that share an id don't count as
    earlier than each other; rows without an id lose nothing and take nothing from others; an
    empty table gives no rows; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    named = texts.where("doc_id is not null and text is not null")
    blocks = max(1, math.ceil((named.agg(F.sum(F.length("text"))).first()[0] or 0) / BLOCK_CHARS))
    # Whole copies of an earlier text need no comparison: all their windows are repeated.
    copies = named.select("doc_id", F.sha2("text", 256).alias("content"))
    # Each row is judged by its own text, since rows can share an id.
    copies = (copies.join(copies.groupBy("content").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1"), "content")
              .where("doc_id > first").groupBy("doc_id").agg(F.collect_set(F.xxhash64("content")).alias("copied")))
    is_copy = F.coalesce(F.array_contains("copied", F.xxhash64(F.sha2("text", 256))), F.lit(False))
    halves = _level(named, blocks, window, extend=False)
    windows = _level(named.join(halves, "doc_id").join(copies, "doc_id", "left").where(~is_copy).drop("copied"), blocks, window, extend=True)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                counts, spans, kept = [], [], []
                for first, last, slab in words.slabs(batch["text"]):
                    values, fits, data = words.join_windows(slab.hashes, window), words.fits(slab.offsets, window), slab.data.tobytes()
                    for place, (start, end) in enumerate(zip(slab.offsets[:-1].tolist(), slab.offsets[1:].tolist(), strict=True), first):
                        gone = fits[start:end] & (True if batch["is_copy"][place].as_py() else _holds(_known(batch, place), values[start:end]))
                        steps = np.zeros(end - start + 1, np.int64)
                        hits = np.flatnonzero(gone)
                        np.add.at(steps, hits, 1)
                        np.add.at(steps, hits + window, -1)
                        gone = np.cumsum(steps[:-1]) > 0
                        edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
                        counts.append(end - start)
                        spans.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
                        stay = np.flatnonzero(~gone) + start
                        kept.append(b" ".join([data[a:b] for a, b in zip(slab.starts[stay].tolist(), slab.ends[stay].tolist(), strict=True)]).decode())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.string())],
                    ["doc_id", "n_words", "spans", "kept_text"])

    return (texts.join(windows, "doc_id", "left").join(copies, "doc_id", "left")
            .withColumn("is_copy", is_copy).drop("copied")
            .mapInArrow(remove, "doc_id long, n_words long, spans array<struct<start:long,end:long>>, kept_text string"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 13-word passages of earlier ones, as counts and a digest."""
    done = remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return done.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"))
