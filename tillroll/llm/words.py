"""A memory of encoded words, so that a tokenizer sees each word about once per task."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from tillroll.llm.blocks import spread

#: All words are forgotten when their ids fill this many places, to bound a worker's memory.
IDS_KEPT = 6_000_000
RUNS = 8


class WordMemory:
    """Token ids by the hash of a word, in a few sorted runs over one pool of ids."""

    def __init__(self) -> None:
        self.pool = np.zeros(1 << 16, np.int32)
        self.forget()

    def forget(self) -> None:
        self.used, self.runs = 0, []

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place and number of each word's ids; place -1 if unknown."""
        places, sizes = np.full(len(hashes), -1), np.zeros(len(hashes), np.int64)
        for known, at, size in self.runs:
            slot = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            same = known[slot] == hashes
            places[same], sizes[same] = at[slot[same]], size[slot[same]]
        return places, sizes

    def add(self, hashes: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        """Learn words in ascending order of their hashes."""
        if self.used + len(ids) > len(self.pool):
            self.pool = np.append(self.pool[:self.used], np.zeros(self.used + 2 * len(ids), np.int32))
        self.pool[self.used:self.used + len(ids)] = ids
        self.runs.append((hashes, self.used + np.cumsum(sizes) - sizes, sizes))
        self.used += len(ids)
        if len(self.runs) > RUNS:
            merged = [np.concatenate(x) for x in zip(*self.runs)]
            order = np.argsort(merged[0], kind="stable")
            self.runs = [tuple(x[order] for x in merged)]

    def encode(self, hashes: np.ndarray, learn: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a row of words in one array, and the number of each word's ids.

        ``learn`` gets the positions of words to encode and returns the same for them.
        """
        if self.used > IDS_KEPT:
            self.forget()
        names, example, word = np.unique(hashes, return_index=True, return_inverse=True)
        places, sizes = self.find(names)
        new = np.flatnonzero(places < 0)
        if len(new):
            self.add(names[new], *learn(example[new]))
            places[new], sizes[new] = self.find(names[new])
        return self.pool[spread(places[word], sizes[word])], sizes[word]
