"""Finding licence notices in texts: an exact set-similarity join with notice templates.

A notice is a window of a quarter more words than its template, line breaks or not, that holds
the words which name the licence, none that name another one, and at least a given share of
the template's distinct words; short templates also want their words in order.

To find all of them, a text is cut into overlapping blocks of two windows, so that every window
lies whole in one.  Words are ordered by how often the corpus uses them.  A block with a notice
must hold one of the template's rarest few (the prefix filter), so all others are passed over
unseen; blocks with too few words, or too few after the first shared one, go next (length and
positional filters); the windows of what remains are compared in full.  No match is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import words
from basketlens.session import ship_package

#: Phrases that name a licence wherever their words follow each other.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: The opening words of widely used licence notices.
TEMPLATES = [
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the "
            "GNU General Public License as published by the Free Software Foundation"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files"),
    ("mit", "Released under the MIT License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("mpl", "Licensed under the Mozilla Public License, Version 2.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("lgpl", "GNU Lesser General Public License"),
    ("agpl", "GNU Affero General Public License"),
    ("boost", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
              "software and accompanying documentation covered by this license"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-nd", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"),
    ("cc-by-nc-sa", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"),
    ("cc-by-nc-nd", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nd", "Licensed under CC BY-ND 4.0"),
]
#: Words that tell a licence from others with much the same notice; a match holds those that its template has.
NAMES = {"apache": "apache", "gpl": "gnu", "lgpl": "lesser", "agpl": "affero", "mit": "mit", "boost": "organization",
         "mpl": "mozilla", "cc-by": "creative commons", "cc-by-sa": "sa sharealike", "cc-by-nc": "nc noncommercial",
         "cc-by-nd": "nd noderivatives", "cc-by-nc-sa": "noncommercial sharealike", "cc-by-nc-nd": "noncommercial noderivatives"}
#: Words that show that a notice like the template's is another licence's.
RIVALS = {"gpl": "lesser affero", "mit": "organization", "cc-by": "sharealike noncommercial noderivatives",
          "cc-by-sa": "nc noncommercial", "cc-by-nc": "sa nd sharealike noderivatives", "cc-by-nd": "nc noncommercial"}
#: Templates with fewer words match only where their words stand in order.
ORDERED_BELOW = 10
_FOUND = "array<struct<label:string,start:long,words:long,score:double,phrase:boolean>>"


def _slabs(batch: pa.RecordBatch) -> Iterator[tuple[int, int, words.Words]]:
    return words.slabs(batch["text"], words.NOT_ALPHANUMERIC, fold_case=True)


def word_counts(texts: DataFrame, wanted: np.ndarray) -> np.ndarray:
    """How often each of the (sorted) word hashes occurs in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted) + 1, np.int64)
        for batch in batches:
            for _, _, slab in _slabs(batch):
                at = np.searchsorted(wanted, slab.hashes)
                found = wanted[np.minimum(at, len(wanted) - 1)] == slab.hashes
                total += np.bincount(at[found], minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(wanted))), pa.array(total[:-1])], ["word", "n"])
    counted = texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    result = np.zeros(len(wanted), np.int64)
    for row in counted:
        result[row.word] = row.n
    return result


def words_in_order(template: list[int], window: list[int]) -> int:
    """The most words of the template that the window holds in the template's order."""
    best = [0] * (len(window) + 1)
    for word in template:
        before = best
        best = [0]
        for at, other in enumerate(window):
            best.append(before[at] + 1 if other == word else max(best[at], before[at + 1]))
    return best[-1]


class Templates:
    """Templates as sets of ranks in the global order, rarest first."""

    def __init__(self, templates: list[tuple[str, str]], names: dict[str, str], rivals: dict[str, str], share: float) -> None:
        self.labels = [label for label, _ in templates]
        self.sets = [np.unique(words.hashes_of(text, words.NOT_ALPHANUMERIC)) for _, text in templates]
        self.vocabulary = np.unique(np.concatenate(self.sets))
        self.needed = [math.ceil(share * len(s) - 1e-9) for s in self.sets]
        self.texts = [words.hashes_of(text, words.NOT_ALPHANUMERIC) for _, text in templates]
        self.windows = [len(text) + len(text) // 4 for text in self.texts]
        self.rivals = [np.unique(words.hashes_of(rivals.get(label, ""), words.NOT_ALPHANUMERIC)) for label in self.labels]
        self.share = share
        self.names = [np.intersect1d(s, words.hashes_of(names.get(label, ""), words.NOT_ALPHANUMERIC))
                      for label, s in zip(self.labels, self.sets, strict=True)]

    def order_by(self, counts: np.ndarray) -> None:
        self.rank = np.empty(len(self.vocabulary), np.int64)
        self.rank[np.lexsort((self.vocabulary, counts))] = np.arange(len(self.vocabulary))
        self.ranks = [np.sort(self.rank[np.searchsorted(self.vocabulary, s)]) for s in self.sets]
        self.name_ranks = [self.rank[np.searchsorted(self.vocabulary, s)] for s in self.names]
        by_rank = np.sort(counts)
        self.is_prefix = np.zeros((len(self.sets), len(self.vocabulary) + 1), bool)
        for prefix, ranks, needed, named in zip(self.is_prefix, self.ranks, self.needed, self.name_ranks, strict=True):
            # A match holds one of the rarest few and each of the names: whichever is rarer is looked for.
            choices = [ranks[:len(ranks) - needed + 1], *named[:, None]]
            prefix[min(choices, key=lambda choice: by_rank[choice].sum())] = True

    def ranks_of(self, hashes: np.ndarray) -> np.ndarray:
        """Rank of each word, or one past the last if no template has it."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, self.rank[at], len(self.vocabulary))

    def may_match(self, number: int, block: np.ndarray, size: int) -> bool:
        """Whether a block of ``size`` words with these ranks holds enough of a template's words."""
        ranks, needed = self.ranks[number], self.needed[number]
        if size < needed or not np.isin(self.name_ranks[number], block).all():
            return False
        first = np.isin(ranks, block).argmax()
        after = len(block) - np.searchsorted(block, ranks[first])
        return min(len(ranks) - first, after) >= needed and len(np.intersect1d(ranks, block, assume_unique=True)) >= needed

    def best_window(self, number: int, block: np.ndarray) -> tuple[int, float]:
        """First word and share of the template's words of the block's best notice; share 0 if it has none."""
        own, text, width = self.sets[number], self.texts[number], min(self.windows[number], len(block))
        sought = np.concatenate([own, self.rivals[number]])
        seen = np.zeros((len(block) + 1, len(sought)), np.int64)
        np.cumsum(block[:, None] == sought, axis=0, out=seen[1:])
        inside = seen[width:] > seen[:-width]
        held = inside[:, :len(own)].sum(axis=1)
        fits = (held >= self.needed[number]) & inside[:, np.searchsorted(own, self.names[number])].all(axis=1) & ~inside[:, len(own):].any(axis=1)
        shares = np.where(fits, held / len(own), 0.0)
        if len(text) < ORDERED_BELOW:
            for start in np.flatnonzero(fits).tolist():
                ordered = self._ordered_share(number, block[start:start + width].tolist())
                shares[start] = ordered if ordered >= self.share - 1e-9 else 0.0
        best = int(shares.argmax())
        return best, float(shares[best])

    def _ordered_share(self, number: int, window: list[int]) -> float:
        """Share of the template's words that stand in order round the word that names the licence."""
        text = self.texts[number].tolist()
        if not len(self.names[number]):
            return words_in_order(text, window) / len(text)
        name = int(self.names[number][0])
        cut = text.index(name)
        return max(words_in_order(text[:cut], window[:at]) + 1 + words_in_order(text[cut + 1:], window[at + 1:])
                   for at, word in enumerate(window) if word == name) / len(text)


def _blocks(hits: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[int, int, int]]:
    """``document, start, end`` of the blocks that hold one of the words ``hits``."""
    owners = np.searchsorted(offsets, hits, "right") - 1
    nth = (hits - offsets[owners]) // length
    found = np.unique(np.concatenate([np.stack([owners, nth], 1), np.stack([owners, np.maximum(nth - 1, 0)], 1)]), axis=0)
    for owner, place in found.tolist():
        start, end = int(offsets[owner]), int(offsets[owner + 1])
        if place == 0 or end - start > (place + 1) * length:  # else the block before holds all of it
            yield owner, start + place * length, min(end, start + (place + 2) * length)


def license_notices(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    templates: list[tuple[str, str]] = TEMPLATES, phrases: dict[str, str] = PHRASES,
                    names: dict[str, str] = NAMES, rivals: dict[str, str] = RIVALS, share: float = 0.8) -> DataFrame:
    """``doc_id, n_words, found``: every licence phrase, and the best notice of every block of text.

    ``found`` has ``label, start, words, score, phrase``: first word (from 0), length, share of
    the template's words (1 for a phrase), and whether it is a phrase.  Words are runs of
    digits, letters a-z in any case, and non-ASCII characters.  Null and empty texts have no
    words and nothing found; repeated rows are reported each; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    known = Templates(templates, names, rivals, share)
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    known.order_by(word_counts(texts.select("text"), known.vocabulary))
    sought = [(words.hashes_of(phrase, words.NOT_ALPHANUMERIC), label) for phrase, label in phrases.items()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found = [], []
            for first, last, slab in _slabs(batch):
                counts.append(np.diff(slab.offsets))
                found += _scan_slab(slab, last - first, known, sought)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.concatenate(counts) if counts else np.zeros(0, np.int64)),
                 pa.array(found, pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("words", pa.int64()),
                                                     ("score", pa.float64()), ("phrase", pa.bool_())])))],
                ["doc_id", "n_words", "found"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(scan, f"doc_id {kind}, n_words long, found {_FOUND}")


def _scan_slab(slab: words.Words, documents: int, known: Templates, sought: list) -> list[list[dict]]:
    found: list[list[dict]] = [[] for _ in range(documents)]

    def document(word: int) -> int:
        return int(np.searchsorted(slab.offsets, word, "right")) - 1

    def add(at: int, start: int, size: int, label: str, score: float, phrase: bool) -> None:
        found[at].append({"label": label, "start": start - int(slab.offsets[at]), "words": size, "score": score, "phrase": phrase})

    for phrase, label in sought:
        places = np.flatnonzero(slab.hashes == phrase[0])
        for ahead in range(1, len(phrase)):
            places = places[places + ahead < len(slab.hashes)]
            places = places[slab.hashes[places + ahead] == phrase[ahead]]
        for place in places.tolist():
            at = document(place)
            if place + len(phrase) <= slab.offsets[at + 1]:
                add(at, place, len(phrase), label, 1.0, True)

    ranks = known.ranks_of(slab.hashes)
    hits = np.flatnonzero(known.is_prefix.any(axis=0)[ranks])
    for number, (label, length) in enumerate(zip(known.labels, known.windows, strict=True)):
        for at, start, end in _blocks(hits[known.is_prefix[number][ranks[hits]]], slab.offsets, length):
            block = np.unique(ranks[start:end])
            if known.may_match(number, block[block < len(known.vocabulary)], end - start):
                first, score = known.best_window(number, slab.hashes[start:end])
                if score:
                    add(at, start + first, min(length, end - start), label, score, False)
    return found


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    found = license_notices(spark.read.parquet(f"{data_dir}/documents.parquet"))
    phrases = F.filter("found", lambda f: f["phrase"])
    labels = F.array_join(F.array_sort(F.array_distinct("found.label")), ",")
    return (found.withColumn("phrases", phrases)
            .select("doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
                    F.array_min("phrases.start").alias("first_word"), F.array_max("phrases.start").alias("last_word"),
                    F.array_join(F.array_sort(F.array_distinct("phrases.label")), ",").alias("base_labels"),
                    labels.alias("labels"), F.coalesce(F.array_max("found.score"), F.lit(0.0)).alias("score")))
