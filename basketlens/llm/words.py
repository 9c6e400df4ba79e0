"""Words of whole texts as 64-bit hashes, computed for many documents at once.

Inside a Spark task the texts of an Arrow batch lie in one byte buffer.  A prefix sum of
keyed byte values over that buffer gives the hash of any word from two of its entries, so
no Python object is made per word.  Buffers are cut into slabs of whole documents, which
bounds the memory by the slab size or the longest document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes that end a word: space and the ASCII controls from tab to carriage return.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Bytes that end a word when only ASCII digits, a-z and non-ASCII characters form words.
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

SLAB_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a bijection on 64 bits)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(count, base)]))


class _Tables:
    """Powers of the base and of its inverse, grown to the longest slab seen."""

    def __init__(self) -> None:
        self.inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) <= count:
            self.up, self.down = _powers(_BASE, count), _powers(self.inverse, count)
        return self.up, self.down


_TABLES = _Tables()


@dataclass
class Words:
    """Words of consecutive documents: document ``i`` owns ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray   # uint64 per word
    starts: np.ndarray   # first byte of each word in ``data``
    ends: np.ndarray     # byte after each word
    offsets: np.ndarray  # int64, one more than documents
    data: np.ndarray     # the bytes of the texts, case folded if asked for
    bounds: np.ndarray   # byte offsets of the texts in ``data``
    sums: np.ndarray     # prefix sums of the keyed bytes

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of any byte ranges of ``data``."""
        return mix((self.sums[ends] - self.sums[starts]) * _TABLES.down[starts])

    def per_document(self, values: np.ndarray) -> np.ndarray:
        """Sums over each document of numbers given per word."""
        sums = np.concatenate([[0], np.cumsum(values)])
        return np.diff(sums[self.offsets])

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of ``length`` consecutive words at each word, and which of them fit
        into their document.  Entries that don't fit are meaningless."""
        return join_windows(self.hashes, length), fits(self.offsets, length)


def fits(offsets: np.ndarray, length: int) -> np.ndarray:
    """For every word: whether ``length`` words from it on belong to its document."""
    counts = np.diff(offsets)
    return np.repeat(offsets[1:], counts) - np.arange(offsets[-1]) >= length


def join_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` hashes, by joining runs half as long."""
    runs, have = mix(hashes + np.uint64(1)), 1
    while have < length:
        step = min(have, length - have)
        ahead = np.zeros_like(runs)
        ahead[:max(0, len(runs) - step)] = runs[step:]
        runs, have = mix(runs * _BASE + ahead + np.uint64(step)), have + step
    return runs


def slabs(texts: pa.Array, separators: bytes = WHITE_SPACE, fold_case: bool = False,
          key: int = 0, marks: bytes = b"") -> Iterator[tuple[int, int, Words]]:
    """``(first, last, words)`` for consecutive documents ``first:last`` of ``texts``.

    Null and empty texts have no words.  ``fold_case`` lower-cases A-Z alone.  Another
    ``key`` gives an independent hash of the same words.
    """
    texts = (texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts).cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None else np.zeros(0, np.uint8)
    folded = np.arange(256, dtype=np.uint8)
    if fold_case:
        folded[65:91] += 32
    is_word = np.ones(256, bool)
    is_word[list(separators)] = False
    is_mark = np.zeros(256, bool)
    is_mark[list(marks)] = True
    values = mix(np.arange(1, 257, dtype=np.uint64) + np.uint64(key << 8))
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SLAB_BYTES, "right")) - 1)
        last = min(last, len(texts))
        part = data[bounds[first]:bounds[last]]
        yield first, last, _words(folded[part] if fold_case else part, bounds[first:last + 1] - bounds[first], is_word, values,
                                 is_mark if marks else None)
        first = last


def _words(data: np.ndarray, bounds: np.ndarray, is_word: np.ndarray, values: np.ndarray,
           is_mark: np.ndarray | None) -> Words:
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = is_word[data]
    opens, closes = inside.copy(), np.zeros(len(data) + 1, bool)
    opens[1:] &= ~inside[:-1]
    closes[1:] = inside[:-1] & ~inside[1:]
    edges = bounds[1:-1]
    opens[edges] |= inside[edges]
    edges = edges[edges > 0]
    closes[edges] |= inside[edges - 1]
    if is_mark is not None:
        marked = np.flatnonzero(is_mark[data])
        marked = marked[marked > 0]
        before = data[marked - 1] | 0x20
        marked = marked[(before >= 97) & (before <= 122)]
        opens[marked] = closes[marked] = True
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    up, _ = _TABLES.upto(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[:len(data)], out=sums[1:])
    found = Words(np.zeros(0, np.uint64), starts, ends, np.searchsorted(starts, bounds).astype(np.int64), data, bounds, sums)
    found.hashes = found.spans(starts, ends)
    return found


def hashes_of(text: str, separators: bytes = WHITE_SPACE) -> np.ndarray:
    """Hashes of the words of one short text, as ``slabs`` gives them."""
    return next(slabs(pa.array([text]), separators, fold_case=True))[2].hashes
