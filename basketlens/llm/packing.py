"""Packing documents into training sequences along a space-filling curve.

Each document becomes token ids and a vector: the mean of random directions, one per token
id.  The vectors, scaled by the corpus-wide mean and deviation, get a key on a Hilbert
curve, so documents with similar words lie close together when sorted by it.  Sequences are
then cut from the sorted ids at every ``length`` tokens: only the very last one can need
padding, and neighbours on the curve share sequences.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.ordering import running_total
from basketlens.llm.tokens import WordTokenizer
from basketlens.session import scratch_path, ship_package

#: Dimensions the documents are projected to, and bits of each in the curve's key.
DIMENSIONS, BITS = 3, 16


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``cells`` (integers below ``2 ** bits``).

    Every level of the curve is turned and mirrored against the one above it.  Undoing that
    from the coarsest level down leaves a Gray code, whose rank is the key.
    """
    axes = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in range(len(axes)):
            upper = (axes[axis] >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (axes[0] ^ axes[axis]) & low)
            axes[0] ^= np.where(upper, low, swap)
            axes[axis] ^= swap
    gray = np.zeros(axes.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            gray = gray << 1 | (axis >> bit & 1)
    shift = 1
    while shift < bits * len(axes):
        gray ^= gray >> shift
        shift *= 2
    return gray


def tokenize(docs: DataFrame, id_column: str, text_column: str, vocabulary: str, end_id: int) -> DataFrame:
    """``row, doc_id, tokens, ids, x0..``: ids with ``end_id`` at the end, as little-endian
    unsigned 32-bit numbers, and the projected vector.  A null text counts as empty."""
    ship_package(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(vocabulary)
        directions = np.random.default_rng(7).standard_normal(
            (max(tokenizer.tokenizer.get_vocab_size(), end_id + 1), DIMENSIONS)).astype(np.float32)
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                ids, offsets = tokenizer.ids(batch["text"])
                counts = np.diff(offsets)
                ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
                offsets = offsets + np.arange(len(offsets))
                vectors = np.stack([np.add.reduceat(side[ids], offsets[:-1]) for side in directions.T]) / (counts + 1)
                packed = pa.Array.from_buffers(pa.large_binary(), len(counts),
                                               [None, pa.py_buffer(offsets * 4), pa.py_buffer(ids)]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch["row"], batch["doc_id"], pa.array(counts + 1), packed,
                     *(pa.array(side.astype(np.float64)) for side in vectors)],
                    ["row", "doc_id", "tokens", "ids", *(f"x{i}" for i in range(DIMENSIONS))])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("doc_id"),
                       F.col(text_column).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    axes = ", ".join(f"x{i} double" for i in range(DIMENSIONS))
    return rows.mapInArrow(encode, f"row long, doc_id {kind}, tokens long, ids binary, {axes}")


def with_curve_key(rows: DataFrame) -> DataFrame:
    """``row, tokens, curve_key`` from the projected vectors; the grid spans four deviations
    of all documents to either side of their mean, and outliers lie on its border."""
    axes = [f"x{i}" for i in range(DIMENSIONS)]
    stats = rows.agg(*(f(axis) for axis in axes for f in (F.avg, F.stddev_pop))).first()
    middle = np.array([value or 0.0 for value in stats[0::2]])
    spread = np.array([value or 1.0 for value in stats[1::2]])

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.stack([batch[axis].to_numpy(zero_copy_only=False) for axis in axes], axis=1)
            cells = np.clip(((found - middle) / spread / 8 + 0.5) * 2**BITS, 0, 2**BITS - 1)
            yield pa.RecordBatch.from_arrays([batch["row"], batch["tokens"], pa.array(hilbert_keys(cells))],
                                             ["row", "tokens", "curve_key"])

    return rows.select("row", "tokens", *axes).mapInArrow(key, "row long, tokens long, curve_key long")


def pack_along_curve(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text",
                     end_id: int = 2, length: int = 4096) -> DataFrame:
    """Pieces of documents with their places in sequences of at most ``length`` tokens.

    Returns ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``: the piece holds
    the ``length`` ids of its document from ``start`` on (``ids``, little-endian unsigned
    32-bit) and lies at ``offset`` in its sequence.  Every id is in exactly one piece;
    sequences are full but for the last.  Null and empty texts hold only ``end_id``; repeated
    rows and ids are packed as often as they occur; an empty table gives no pieces.  Other
    columns are ignored.
    """
    path = scratch_path(docs.sparkSession, "token-ids")
    tokenize(docs, id_column, text_column, vocabulary, end_id).write.option("compression", "zstd").parquet(path)
    stored = docs.sparkSession.read.parquet(path)
    placed = running_total(with_curve_key(stored), ["curve_key", "row"], "tokens", "place").select("row", "place")
    start = f"greatest(0L, sequence * {length} - place)"
    end = f"least(tokens, (sequence + 1) * {length} - place)"
    cut = F.expr(f"""
        transform(sequence(place div {length}, (place + tokens - 1) div {length}), sequence -> struct(
            {start} as start, {end} - {start} as length,
            substring(ids, cast({start} * 4 + 1 as int), cast(({end} - {start}) * 4 as int)) as ids,
            sequence as sequence_id, place + {start} - sequence * {length} as offset))""")
    return (stored.select("row", "doc_id", "tokens", "ids").join(placed, "row")
            .select("doc_id", F.col("tokens").alias("doc_tokens"), F.inline(cut))
            .select("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"))


def packed_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, with a checksum of each piece."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_along_curve(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
