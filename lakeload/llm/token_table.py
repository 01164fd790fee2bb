"""Token ids of text pieces, encoded once for each distinct piece."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of runs laid end to end: starts[0], starts[0] + 1, ... for each run."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


class _Numbers(dict):
    """Numbers pieces from 0 in the order in which they are first looked up."""

    def __init__(self):
        self.new: list = []

    def __missing__(self, piece) -> int:
        number = self[piece] = len(self)
        self.new.append(piece)
        return number


class TokenTable:
    """Remembers the ids of up to `limit` distinct pieces (and those of one call), then starts afresh."""

    def __init__(self, encode: Callable[[list], Sequence[Sequence[int]]], limit: int = 400_000):
        self.encode, self.limit = encode, limit
        self.clear()

    def clear(self) -> None:
        self.known = _Numbers()
        self.flat = np.zeros(0, np.int32)
        self.starts = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int64)

    def ids(self, pieces: list) -> tuple[np.ndarray, np.ndarray]:
        """(the pieces' ids, laid end to end; how many ids each piece has)."""
        if len(self.known) > self.limit or len(self.known) > len(self.sizes):  # or the last call failed
            self.clear()
        index = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
        if self.known.new:
            found = self.encode(self.known.new)
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            flat = np.fromiter(chain.from_iterable(found), np.int32, int(sizes.sum()))
            self.starts = np.append(self.starts, len(self.flat) + np.cumsum(sizes) - sizes)
            self.flat, self.sizes = np.append(self.flat, flat), np.append(self.sizes, sizes)
            self.known.new = []
        return self.flat[ragged(self.starts[index], self.sizes[index])], self.sizes[index]
