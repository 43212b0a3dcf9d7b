"""Token ids of many words at once.

Text repeats its words. A worker remembers the ids of each word it has met by
the word's hash, so only new words reach the tokenizer and everything else is
array lookups.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable

import numpy as np
import pandas as pd

MAX_WORDS = 1_000_000


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... for each start and length, joined."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class TokenCache:
    """Ids by word hash. ``encode`` gives the ids of each new word. The cache
    starts anew at MAX_WORDS words, which bounds its memory."""

    def __init__(self, encode: Callable[[list], list[list[int]]]):
        self.encode = encode
        self.clear()

    def clear(self) -> None:
        self.index: dict[int, int] = {}
        self.ids, self.ends = array("i"), array("q", [0])

    def lookup(self, hashes: np.ndarray, word: Callable[[int], object]) -> tuple[np.ndarray, np.ndarray]:
        """The joined ids of the words, and the number of ids of each.
        ``word(i)`` is the i-th word itself."""
        if len(self.index) > MAX_WORDS:
            self.clear()
        if not len(hashes):
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        codes, distinct = pd.factorize(hashes)
        known = [self.index.get(h, -1) for h in distinct.tolist()]
        new = [i for i, k in enumerate(known) if k < 0]
        if new:
            first = np.zeros(len(distinct), np.int64)
            first[codes[::-1]] = np.arange(len(codes))[::-1]
            for i, ids in zip(new, self.encode([word(j) for j in first[new].tolist()])):
                known[i] = self.index[int(distinct[i])] = len(self.ends) - 1
                self.ids.extend(ids)
                self.ends.append(len(self.ids))
        at = np.array(known, np.int64)[codes]
        ends, ids = np.frombuffer(self.ends, np.int64), np.frombuffer(self.ids or array("i", [0]), np.int32)
        lengths = ends[at + 1] - ends[at]
        return ids[ragged(ends[at], lengths)], lengths
