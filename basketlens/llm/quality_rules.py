"""Quality rules: limits on a few counts, then boosted trees over document statistics.

One pass over the whole texts gives the statistics of all documents.  Trees fitted to a
bounded sample of labelled documents then judge everyone else from the statistics alone.
The verdict never improves when a document holds more symbols, repeated lines or repeated words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import words
from basketlens.llm.boosting import Trees, fit_trees
from basketlens.operators.staging import materialize
from basketlens.session import ship_package

#: Labelled documents that the trees are fitted to, at most.
SAMPLE_ROWS = 20_000
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words", "n_capitals", "n_marks"]
#: Features as shares, and which way each may move the verdict.
FEATURES = {"words": 0, "word_length": 0, "symbols": -1, "dup_lines": -1, "repeat_words": -1, "line_words": 0,
            "distinct_words": 0, "capitals": 0, "marks": 0}
_SYMBOLS, _MARKS = b"#*$%&|<>", b"!?;:_=~^{}[]"


def _groups(documents: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash: whether its document has it again, and whether it is the first of its like."""
    keys = words.mix(hashes ^ words.mix(documents.astype(np.uint64) + np.uint64(1)))
    _, first, which, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    is_first = np.zeros(len(keys), bool)
    is_first[first] = True
    return counts[which] > 1, is_first


def _per_text(slab: words.Words, table: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(table[slab.data])])[slab.bounds])


def slab_counts(slab: words.Words) -> np.ndarray:
    """The ``COUNTS`` of each document of a slab, one column each."""
    sizes = np.diff(slab.offsets)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    byte = np.arange(256)
    starts_char = np.concatenate([[0], np.cumsum((byte & 0xC0 != 0x80)[slab.data])])
    chars = slab.per_document(starts_char[slab.ends] - starts_char[slab.starts])

    breaks = np.flatnonzero(slab.data == 10)
    line_starts = np.unique(np.concatenate([slab.bounds[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < len(slab.data)]
    line_ends = np.append(line_starts[1:], len(slab.data))[:len(line_starts)]
    line_ends = line_ends - (slab.data[line_ends - 1] == 10)
    filled = np.searchsorted(slab.starts, line_ends) > np.searchsorted(slab.starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_owner = np.searchsorted(slab.bounds, line_starts, "right") - 1
    _, new_line = _groups(line_owner, slab.spans(line_starts, line_ends))
    lines = np.bincount(line_owner, minlength=len(sizes))

    windows, inside = slab.windows(3)
    repeated = np.zeros(len(windows), bool)
    repeated[inside] = _groups(owner[inside], windows[inside])[0]
    covered = repeated.copy()
    covered[1:] |= repeated[:-1]
    covered[2:] |= repeated[:-2]
    _, new_word = _groups(owner, slab.hashes)
    return np.stack([sizes, chars, _per_text(slab, np.isin(byte, list(_SYMBOLS))),
                     lines - np.bincount(line_owner[new_line], minlength=len(sizes)), slab.per_document(covered), lines,
                     slab.per_document(new_word), _per_text(slab, (byte > 64) & (byte < 91)), _per_text(slab, np.isin(byte, list(_MARKS)))], axis=1)


def document_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and the ``COUNTS`` of every whole text; null and empty texts count 0 throughout."""
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.concatenate([np.zeros((0, len(COUNTS)), np.int64), *(slab_counts(s) for _, _, s in words.slabs(batch["text"]))])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, counts.astype(np.int64).T)], ["doc_id", *COUNTS])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(count, ", ".join([f"doc_id {kind}", *(f"{name} long" for name in COUNTS)]))


def features(counts: np.ndarray) -> np.ndarray:
    """``FEATURES`` from rows of ``COUNTS``."""
    n, chars, symbols, dup_lines, repeats, lines, distinct, capitals, marks = np.maximum(counts, 0).astype(float).T
    some, some_chars, some_lines = np.maximum(n, 1), np.maximum(chars, 1), np.maximum(lines, 1)
    return np.stack([n, chars / some, symbols / some_chars, dup_lines / some_lines, repeats / some, n / some_lines,
                     distinct / some, capitals / some_chars, marks / some_chars], axis=1)


def fit_quality_trees(statistics: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Trees:
    """Trees for ``labels`` (``doc_id, good`` as 0 or 1), fitted to at most ``sample_rows`` documents."""
    sample = (labels.dropna().groupBy("doc_id").agg(F.min("good").cast("double").alias("good"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    rows = statistics.dropDuplicates(["doc_id"]).join(F.broadcast(sample), "doc_id").orderBy("doc_id").select(*COUNTS, "good").toPandas()
    return fit_trees(features(rows[COUNTS].to_numpy()), rows["good"].to_numpy(), np.array(list(FEATURES.values())))


def judge_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  least_words: int = 50, most_repeated: float = 0.5, least_chance: float = 0.5) -> DataFrame:
    """``doc_id``, the ``COUNTS``, ``base_failed``, ``good_chance`` and ``kept`` of every document.

    ``labels`` has ``doc_id, good``.  A text fails the base rules with under ``least_words``
    words or over ``most_repeated`` of them in repeated three-word windows; others are kept if
    the trees give them ``least_chance``.  Null and empty texts fail.  Without any labels the
    base rules decide alone.  Repeated rows are judged each; other columns are ignored.
    """
    statistics = materialize(document_statistics(docs, id_column, text_column), "document-statistics")
    trees = fit_quality_trees(statistics, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.stack([batch[name].to_numpy() for name in COUNTS], axis=1)
            chance = 1 / (1 + np.exp(-trees.log_odds(features(counts))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chance)], [*batch.schema.names, "good_chance"])

    kinds = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in statistics.schema)
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return (statistics.mapInArrow(score, f"{kinds}, good_chance double").withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("good_chance") >= least_chance)))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict for every document, learnt from the quality labels."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.col("quality").alias("good"))
    return judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet"), labels)
