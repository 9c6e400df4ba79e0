"""Phrases whose words belong together, from counts of every word sequence of a corpus.

The counts come from a suffix tree of the corpus that is cut off below a few words and built
in independent parts.  Word prefixes are grouped so that the suffixes which start with them
fit into the memory of one task; a prefix with more suffixes than that is extended by one word
until its parts fit.  Each task sorts the suffixes of its group, which puts the leaves of every
subtree side by side, and adds up the leaves below each node.

Words are 64-bit hashes that include the language.  Equal suffixes are merged before they are
sent, so a passage that many documents share costs one row per task.  No phrase is more frequent
than any two neighbouring words in it, so suffixes end before the first rare pair of words.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.llm import words
from basketlens.operators.staging import materialize
from basketlens.session import ship_package

MAX_WORDS = 5
#: Suffixes whose subtrees one task builds.
GROUP_SUFFIXES = 2_000_000
#: Words of text whose suffixes are merged before they are sent.
CHUNK_WORDS = 1_000_000
#: Slots of the table that tells rare words from others.  Words that share a slot with a frequent
#: one are counted needlessly, but rightly.
SLOTS = 1 << 22
#: The same for pairs of words: words of text for each slot, and powers of two between which the
#: table grows.  Its largest size takes 32 MB.
WORDS_PER_PAIR_SLOT = 8
PAIR_SLOT_BITS = (20, 28)
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
SEPARATORS = words.WHITE_SPACE + b".,;:!?"
_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[words.Words, np.ndarray, np.ndarray, np.ndarray]]:
    """Words of a batch of ``lang, text``: the slab, their keys, their languages (as places in
    the batch) and which of them open a piece."""
    langs = batch["lang"].to_pylist()
    salts = {lang: int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little") for lang in set(langs)}
    salt_of = np.array([salts[lang] for lang in langs], np.uint64)
    ends_piece = np.zeros(256, bool)
    ends_piece[list(PIECE_ENDS)] = True
    for first, last, slab in words.slabs(batch["text"], SEPARATORS, fold_case=True):
        doc = np.repeat(np.arange(first, last), np.diff(slab.offsets))
        pieces = np.cumsum(ends_piece[slab.data])[slab.starts]
        opens = np.append(True, (doc[1:] != doc[:-1]) | (pieces[1:] != pieces[:-1]))[:len(doc)]
        yield slab, words.mix(slab.hashes ^ salt_of[doc]), doc, opens


def word_counts(texts: DataFrame) -> DataFrame:
    """``key, lang, word, n`` for every word of ``lang, text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slab, keys, doc, _ in _runs(batch):
                found, at, counts = np.unique(keys, return_index=True, return_counts=True)
                data = slab.data.tobytes()
                texts_of = [data[a:b] for a, b in zip(slab.starts[at].tolist(), slab.ends[at].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), batch["lang"].take(pa.array(doc[at])),
                                                  pa.array(texts_of, pa.binary()).cast(pa.string()), pa.array(counts)], ["key", "lang", "word", "n"])
    return (texts.mapInArrow(count, "key long, lang string, word string, n long")
            .groupBy("key", "lang", "word").agg(F.sum("n").alias("n")))


def prefix_keys(keys: np.ndarray) -> list[np.ndarray]:
    """Keys of the first 1 to ``MAX_WORDS`` words at every position.  Those that reach beyond
    their piece are meaningless."""
    found = [keys]
    for depth in range(1, MAX_WORDS):
        ahead = np.zeros_like(keys)
        ahead[:max(0, len(keys) - depth)] = keys[depth:]
        found.append(words.mix(found[-1] * _MULTIPLIER + ahead))
    return found


def _pair_keys(keys: np.ndarray) -> np.ndarray:
    """Keys of each word with the next one."""
    return words.mix(keys[:-1] * _MULTIPLIER + keys[1:])


@dataclass
class FrequentPairs:
    """Which slots hold pairs of words that may be frequent, one bit for each."""

    bits: np.ndarray
    slots: int

    def hold(self, pair_keys: np.ndarray) -> np.ndarray:
        slots = pair_keys & np.uint64(self.slots - 1)
        return (self.bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _chunks(batches: Iterator[pa.RecordBatch], frequent: np.ndarray, pairs: FrequentPairs | None,
            least_words: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Frequent words of many texts beside other frequent words: keys, languages and how many words
    follow up to the next rare word, rare pair or end of the piece, the word itself included."""
    held, size = [], 0
    for batch in batches:
        langs = np.array(batch["lang"].to_pylist(), object)
        for _, keys, doc, opens in _runs(batch):
            at = np.flatnonzero(frequent[keys & np.uint64(SLOTS - 1)])
            goes_on = np.zeros(len(at) + 1, bool)
            goes_on[1:-1] = (np.diff(at) == 1) & ~opens[at[1:]]
            if pairs is not None:
                goes_on[1:-1] &= pairs.hold(_pair_keys(keys[at]))
            beside = goes_on[1:] | goes_on[:-1]
            at, ends = at[beside], np.flatnonzero(~goes_on[1:][beside]) + 1
            room = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(at))
            held.append((keys[at], langs[doc[at]], np.minimum(room, MAX_WORDS)))
            size += len(at)
            if size >= least_words:
                yield tuple(map(np.concatenate, zip(*held, strict=True)))
                held, size = [], 0
    if size:
        yield tuple(map(np.concatenate, zip(*held, strict=True)))


def frequent_pairs(texts: DataFrame, frequent: np.ndarray, total: int, least: int) -> FrequentPairs:
    """The pairs of neighbouring words that occur ``least`` times, and those that share their slots."""
    low, high = PAIR_SLOT_BITS
    slots = 1 << min(max((total // WORDS_PER_PAIR_SLOT).bit_length(), low), high)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, _, room in _chunks(batches, frequent, None, CHUNK_WORDS):
            found, counts = np.unique(_pair_keys(keys)[room[:-1] > 1] & np.uint64(slots - 1), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(counts)], ["slot", "n"])
    held = (texts.mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least).select("slot").toArrow()["slot"].to_numpy())
    marks = np.zeros(slots, bool)
    marks[held] = True
    return FrequentPairs(np.packbits(marks, bitorder="little"), slots)


def _split_depth(prefixes: list[np.ndarray], room: np.ndarray, heavy: list[np.ndarray]) -> np.ndarray:
    """Words of the prefix that decides where each suffix goes; 0 for suffixes that end within
    a heavy prefix, whose nodes are all counted already."""
    depth = np.ones(len(room), np.int64)
    for known, level in enumerate(heavy, 1):
        depth[(depth == known) & np.isin(prefixes[known - 1], level)] += 1
    depth[(depth > room) | (room < 2)] = 0
    return depth


def _planes(values: np.ndarray) -> bytes:
    """All lowest bytes of the values, then all second ones and so on: small numbers compress well this way."""
    return np.ascontiguousarray(values.reshape(-1, 1).view(np.uint8).T).tobytes()


def _values(planes: bytes) -> np.ndarray:
    """The 32-bit numbers that ``_planes`` packed."""
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view(np.uint32).ravel()


def _phrases(matrix: np.ndarray, length: int) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(matrix) + 1) * length, pa.int32()), pa.array(np.ascontiguousarray(matrix).view(np.int64).ravel()))


def extended_prefixes(texts: DataFrame, frequent: np.ndarray, pairs: FrequentPairs, heavy: list[np.ndarray]) -> DataFrame:
    """``prefix, lang, phrase, f``: the heavy prefixes of the last level with each next word."""
    length = len(heavy) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, langs, room in _chunks(batches, frequent, pairs, CHUNK_WORDS):
            prefixes = prefix_keys(keys)
            extended = np.flatnonzero(np.isin(prefixes[length - 2], heavy[-1]) & (room >= length))
            found, at, counts = np.unique(prefixes[length - 1][extended], return_index=True, return_counts=True)
            at = extended[at]
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(langs[at], pa.string()),
                                              _phrases(keys[at[:, None] + np.arange(length)], length), pa.array(counts)], ["prefix", "lang", "phrase", "f"])
    return (texts.mapInArrow(count, "prefix long, lang string, phrase array<long>, f long")
            .groupBy("prefix", "lang", "phrase").agg(F.sum("f").alias("f")))


def dealt_suffixes(texts: DataFrame, frequent: np.ndarray, pairs: FrequentPairs, heavy: list[np.ndarray], groups: int) -> DataFrame:
    """Distinct suffixes of each chunk of text with their counts, packed by group of prefixes."""
    names = ["tree", "lang", "vocabulary", "suffixes", "depths", "counts"]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, langs, room in _chunks(batches, frequent, pairs, CHUNK_WORDS):
            prefixes = prefix_keys(keys)
            depth = _split_depth(prefixes, room, heavy)
            sent = np.flatnonzero(depth)
            whole = np.choose(room[sent] - 1, [p[sent] for p in prefixes]) + room[sent].astype(np.uint64)
            _, at, counts = np.unique(whole, return_index=True, return_counts=True)
            at = sent[at]
            tree = (np.choose(depth[at] - 1, [p[at] for p in prefixes]) >> np.uint64(20)) % np.uint64(groups)
            lang_names, lang = np.unique(langs[at].astype(str), return_inverse=True)
            order = np.lexsort((keys[at], lang, tree))
            at, counts, tree, lang = at[order], counts[order], tree[order], lang[order]
            vocabulary, codes = np.unique(keys, return_inverse=True)
            codes = np.append(codes, np.zeros(MAX_WORDS, np.int64))
            places = np.arange(MAX_WORDS)
            cuts = np.flatnonzero((np.diff(tree) != 0) | (np.diff(lang) != 0)) + 1
            rows = []
            for start, end in zip(np.append(0, cuts), np.append(cuts, len(at)), strict=True):
                if start == end:
                    continue
                own = at[start:end]
                matrix = np.where(places < room[own, None], codes[own[:, None] + places] + 1, 0)
                used, local = np.unique(matrix, return_inverse=True)
                if used[0]:
                    used, local = np.append(0, used), local + 1
                rows.append((int(tree[start]), str(lang_names[lang[start]]), vocabulary[used[1:] - 1].tobytes(),
                             _planes(np.ascontiguousarray(local.reshape(matrix.shape).T.astype(np.uint32))),
                             depth[own].astype(np.uint8).tobytes(), _planes(counts[start:end].astype(np.uint32))))
            kinds = [pa.int64(), pa.string(), *[pa.binary()] * 4]
            for first in range(0, len(rows), 1000):
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows[first:first + 1000], strict=True), kinds, strict=True)], names)
    return texts.mapInArrow(deal, "tree long, lang string, vocabulary binary, suffixes binary, depths binary, counts binary")


def subtree_counts(packed: pa.Table, least: int) -> pa.Table:
    """``lang, phrase, f``: the nodes of one group's subtrees with at least ``least`` leaves."""
    parts = packed.to_pylist()
    vocabularies = [np.frombuffer(p["vocabulary"], np.uint64) for p in parts]
    vocabulary, ranks = np.unique(np.concatenate(vocabularies), return_inverse=True)
    ranks = np.split(ranks.astype(np.uint32) + np.uint32(1), np.cumsum([len(v) for v in vocabularies])[:-1])
    suffixes = np.concatenate([np.append(np.uint32(0), rank)[_values(p["suffixes"]).reshape(MAX_WORDS, -1)]
                               for p, rank in zip(parts, ranks, strict=True)], axis=1)
    depths = np.concatenate([np.frombuffer(p["depths"], np.uint8) for p in parts])
    counts = np.concatenate([_values(p["counts"]) for p in parts]).astype(np.int64)
    lang = np.repeat(np.arange(len(parts)), [len(p["depths"]) for p in parts])
    order = np.lexsort(suffixes[::-1])
    suffixes, depths, counts, lang = suffixes[:, order], depths[order], counts[order], lang[order]
    opens = np.append(True, suffixes[0, 1:] != suffixes[0, :-1])
    tables = []
    for length in range(2, MAX_WORDS + 1):
        opens[1:] |= suffixes[length - 1, 1:] != suffixes[length - 1, :-1]
        nodes = np.flatnonzero(opens)
        leaves = np.add.reduceat(counts, nodes)
        kept = (leaves >= least) & (suffixes[length - 1, nodes] > 0) & (depths[nodes] <= length)
        nodes = nodes[kept]
        tables.append(pa.table({"lang": pa.array([parts[i]["lang"] for i in lang[nodes]], pa.string()),
                                "phrase": _phrases(vocabulary[suffixes[:length, nodes].T - 1], length), "f": leaves[kept]}))
    return pa.concat_tables(tables)


def phrase_counts(texts: DataFrame, counts: DataFrame, least: int) -> DataFrame:
    """``lang, phrase, f`` of every phrase of 2 to ``MAX_WORDS`` words with ``f >= least``.

    ``texts`` has ``lang, text``; ``counts`` are its ``word_counts``; phrases are arrays of keys.
    """
    total = counts.agg(F.sum("n")).first()[0] or 0
    slots = counts.where(F.col("n") >= least).select(F.col("key").bitwiseAND(SLOTS - 1).cast("int").alias("slot")).distinct().toArrow()
    frequent = np.zeros(SLOTS, bool)
    frequent[slots["slot"].to_numpy()] = True
    pairs = frequent_pairs(texts, frequent, total, least)
    # Few prefixes are heavy: at most total / GROUP_SUFFIXES for each length.
    level, heavy, found = counts.select(F.col("key").alias("prefix"), F.col("n").alias("f")), [], []
    while len(heavy) < MAX_WORDS - 1:
        keys = level.where(F.col("f") > max(least, GROUP_SUFFIXES)).select("prefix").toArrow()["prefix"].to_numpy()
        if not len(keys):
            break
        if heavy:
            found.append(level.where(F.col("f") > max(least, GROUP_SUFFIXES)).select("lang", "phrase", "f"))
        heavy.append(np.sort(keys.view(np.uint64)))
        if len(heavy) < MAX_WORDS - 1:
            level = materialize(extended_prefixes(texts, frequent, pairs, heavy), "extended-prefixes")
    groups = max(1, math.ceil(2 * total / GROUP_SUFFIXES))

    def build(packed: pa.Table) -> pa.Table:
        return subtree_counts(packed, least)
    nodes = dealt_suffixes(texts, frequent, pairs, heavy, groups).groupBy("tree").applyInArrow(build, "lang string, phrase array<long>, f long")
    for extended in found:
        nodes = nodes.unionByName(extended)
    return nodes


def _digits(column: str) -> Column:
    return F.col(column).cast("decimal(17,0)")


def mine_collocations(docs: DataFrame, lang_column: str = "lang", text_column: str = "text", least: int = 100,
                      absorbed_percent: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are lower-cased (A-Z), split into pieces at punctuation and line breaks and into words
    at blanks; phrases lie within a piece.  A phrase of 2 to ``MAX_WORDS`` words that occurs
    ``a >= least`` times is cut where ``1000 * a * n / (l * r)``, rounded down, is lowest: ``l``
    and ``r`` count the two parts and ``n`` all words of the language.  Ties go to the shorter
    first part.  A phrase inside a longer one that has at least ``absorbed_percent`` of its
    occurrences is left out.  Order: score, ``a``, then the phrase by its bytes.

    Languages are kept apart; a missing one is ``und``.  Null and empty texts have no words;
    repeated rows count each time; other columns are ignored; an empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"), F.col(text_column).alias("text")).where("text is not null")
    counts = materialize(word_counts(texts), "word-counts")
    phrases = materialize(phrase_counts(texts, counts, least), "phrase-counts")
    known = phrases.select("phrase", "f").unionByName(counts.where(F.col("n") >= least).select(F.array("key").alias("phrase"), F.col("n").alias("f")))

    # Of all longer phrases around one, some phrase with a single word more is as frequent as any.
    shorter = F.array(F.expr("slice(phrase, 1, size(phrase) - 1)"), F.expr("slice(phrase, 2, size(phrase) - 1)"))
    around = phrases.where(F.size("phrase") > 2).select(F.explode(shorter).alias("phrase"), "f").groupBy("phrase").agg(F.max("f").alias("longer"))
    open_phrases = (phrases.join(around, "phrase", "left")
                    .where(F.col("longer").isNull() | (100 * F.col("longer") < absorbed_percent * F.col("f")))
                    .select("lang", "phrase", F.col("f").alias("a"))
                    .join(counts.groupBy("lang").agg(F.sum("n").alias("n")), "lang"))
    cuts = (open_phrases.select("*", F.explode(F.expr("sequence(1, size(phrase) - 1)")).alias("k"))
            .withColumn("first", F.expr("slice(phrase, 1, k)")).withColumn("rest", F.expr("slice(phrase, k + 1, size(phrase) - k)"))
            .join(known.select(F.col("phrase").alias("first"), F.col("f").alias("l")), "first")
            .join(known.select(F.col("phrase").alias("rest"), F.col("f").alias("r")), "rest")
            .withColumn("above", 1000 * _digits("a") * _digits("n")).withColumn("below", _digits("l") * _digits("r"))
            .withColumn("score", F.expr("above div below")))
    scored = (cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "n", "cut.score", "cut.l", "cut.r"))

    # Words are looked up for the leading phrases alone, found in shares of each language first.
    order = [F.desc("score"), F.desc("a")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    leading = (scored.withColumn("place", F.rank().over(Window.partitionBy("lang", share).orderBy(*order))).where(F.col("place") <= top)
               .withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("place") <= top))
    spelt = (leading.select("*", F.posexplode("phrase").alias("at", "key")).join(counts.select("key", "word"), "key")
             .groupBy("lang", "phrase", "a", "l", "r", "n", "score")
             .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("text")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "text"))
    return (spelt.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", F.col("text").alias("phrase"), "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of the documents' languages whose words belong together most."""
    return mine_collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
