"""Token ids of whole texts by a ``tokenizers`` vocabulary file.

The vocabulary must split text at white space, and between a letter and one of ``.,;:!?``
after it, before it looks for tokens.  So the ids of a word don't depend on its neighbours:
they are worked out once per distinct word and looked up for all its occurrences, by numpy
and without an object per word.  The tests compare the ids with those the tokenizer gives
for the whole text.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from basketlens.llm import words

_SLOTS = 1 << 21
#: Ids remembered per Python worker; beyond it the memory starts anew, at no loss but time.
_REMEMBERED_IDS = 8_000_000


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start .. start + length - 1`` of every run, one run after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


class WordTokenizer:
    """Ids of many texts at once, with a memory of the words met before."""

    def __init__(self, vocabulary: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark fills the cores
        self.tokenizer = Tokenizer.from_file(vocabulary)
        size = self.tokenizer.get_vocab_size()
        self.ends_piece = np.array([(self.tokenizer.id_to_token(i) or "").endswith("</w>") for i in range(size)])
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(_SLOTS, np.uint64)
        self.starts, self.lengths = np.zeros(_SLOTS, np.int32), np.zeros(_SLOTS, np.int32)
        self.pool, self.used = np.zeros(1 << 16, np.uint32), 0

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, and where each text's begin (one entry more than texts)."""
        # Special tokens are matched before letters are lower-cased, so case matters to them.
        fold = not pc.any(pc.match_substring(texts, "<|")).as_py()
        found, counts = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)]
        for _, _, slab in words.slabs(texts, fold_case=fold, marks=b".,;:!?"):
            ids, lengths = self._look_up(slab)
            found.append(ids)
            sums = np.concatenate([[0], np.cumsum(lengths)])
            counts.append(np.diff(sums[slab.offsets]))
        return np.concatenate(found), np.cumsum(np.concatenate(counts))

    def _look_up(self, slab: words.Words) -> tuple[np.ndarray, np.ndarray]:
        if self.used > _REMEMBERED_IDS:
            self._forget()
        slots = (slab.hashes & np.uint64(_SLOTS - 1)).astype(np.int64)
        missing = np.flatnonzero(self.keys[slots] != slab.hashes)
        starts, lengths = self.starts[slots].astype(np.int64), self.lengths[slots].astype(np.int64)
        if len(missing):
            new, first, which = np.unique(slab.hashes[missing], return_index=True, return_inverse=True)
            at = missing[first]
            new_starts, new_lengths = self._learn(slab, at)
            starts[missing], lengths[missing] = new_starts[which], new_lengths[which]
            slots = slots[at]
            self.keys[slots], self.starts[slots], self.lengths[slots] = new, new_starts, new_lengths
        return self.pool[ragged(starts, lengths)], lengths

    def _learn(self, slab: words.Words, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        data = slab.data.tobytes()
        spelled = [data[a:b].decode() for a, b in zip(slab.starts[at].tolist(), slab.ends[at].tolist(), strict=True)]
        whole = np.fromiter((word.isalpha() for word in spelled), bool, len(spelled))
        lengths, found = np.zeros(len(spelled), np.int64), []
        plain = [word for word, is_whole in zip(spelled, whole, strict=True) if is_whole]
        ids = np.array(self.tokenizer.encode(" ".join(plain), add_special_tokens=False).ids, np.uint32)
        ends = np.flatnonzero(self.ends_piece[ids.astype(np.int64)]) + 1
        if len(ends) == len(plain):  # each is one piece, whose last token marks its end
            lengths[whole] = np.diff(np.concatenate([[0], ends]))
            found.append(ids)
        else:
            whole[:] = False
        rest = np.flatnonzero(~whole)
        encoded = self.tokenizer.encode_batch_fast([spelled[i] for i in rest], add_special_tokens=False)
        for i, one in zip(rest, encoded, strict=True):
            lengths[i] = len(one.ids)
            found.append(np.array(one.ids, np.uint32))
        order = np.concatenate([np.flatnonzero(whole), rest])
        starts = np.zeros(len(spelled), np.int64)
        starts[order] = self.used + np.concatenate([[0], np.cumsum(lengths[order])[:-1]])
        added = np.concatenate(found)
        while self.used + len(added) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
        self.pool[self.used:self.used + len(added)] = added
        self.used += len(added)
        return starts, lengths
