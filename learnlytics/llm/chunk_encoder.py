"""Encode texts chunk by chunk, each distinct chunk once.

Tokenizers never join characters across certain places, such as the space before a word.
Between those places the same chunks come back again and again, so their ids are looked up.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain, islice

import numpy as np


class Remembered(dict):
    """Results of ``function`` by argument, forgotten when more than ``keep`` are held."""

    def __init__(self, function: Callable, keep: int = 500_000):
        super().__init__()
        self._function, self._keep = function, keep

    def __missing__(self, key):
        if len(self) > self._keep:
            self.clear()
        self[key] = found = self._function(key)
        return found


class Numbered(dict):
    """Numbers by key, from 0, in the order in which keys are first asked for."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


class ChunkEncoder:
    """Ids of chunk sequences; ``encode_batch`` turns new chunks into lists of ids.

    At most ``keep`` chunks are remembered between batches. When there are more, those that only
    one text has used are forgotten: most words that are rare so far never come back.
    """

    def __init__(self, encode_batch: Callable[[list[str]], list[Sequence[int]]],
                 keep: int = 600_000):
        self._encode, self._keep = encode_batch, keep
        self._index = Numbered()
        self._flat = np.zeros(0, np.int32)
        self._start, self._count, self._texts = (np.zeros(0, np.int64) for _ in range(3))

    def _forget(self) -> None:
        known = self._texts > 1
        if known.sum() * 2 > self._keep:
            known[:] = False
        names = [name for name, stays in zip(self._index, known.tolist()) if stays]
        self._index = Numbered(zip(names, range(len(names))))
        self._flat = self._flat[np.repeat(known, self._count)]
        self._count = self._count[known]
        self._start = np.cumsum(self._count) - self._count
        self._texts = np.zeros(len(names), np.int64)

    def _learn(self, new: list[str]) -> None:
        """Add the ids of the chunks that were numbered last."""
        counts, parts = np.zeros(len(new), np.int64), [self._flat]
        for low in range(0, len(new), 8192):  # a tokenizer's results are many times their ids
            ids = self._encode(new[low:low + 8192])
            counts[low:low + 8192] = [len(x) for x in ids]
            parts.append(np.fromiter(chain.from_iterable(ids), np.int32))
        self._start = np.append(self._start, len(self._flat) + np.cumsum(counts) - counts)
        self._count = np.append(self._count, counts)
        self._texts = np.append(self._texts, np.zeros(len(new), np.int64))
        self._flat = np.concatenate(parts)

    def _ids(self, at: np.ndarray) -> np.ndarray:
        self._texts[at] += 1
        counts = self._count[at]
        ends = np.cumsum(counts)
        shift = np.repeat(self._start[at] - ends + counts, counts)
        return self._flat[shift + np.arange(len(shift))]

    def encode(self, texts: list[list[str]]) -> list[np.ndarray]:
        """Ids of each text, given as its chunks, which are looked up once."""
        if len(self._index) > self._keep:
            self._forget()
        known = len(self._index)
        places = [np.fromiter(map(self._index.__getitem__, chunks), np.int64, len(chunks)) for chunks in texts]
        if len(self._index) > known:
            self._learn(list(islice(self._index, known, None)))
        return [self._ids(at) for at in places]
