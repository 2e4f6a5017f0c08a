"""Words of texts, numbered so that work on a word is done once and reused."""

from __future__ import annotations

import numpy as np

#: Distinct words a numbering holds before it starts anew, to bound a task's memory.
WORD_LIMIT = 400_000


class WordNumbers(dict):
    """Numbers words in order of first appearance; ``fresh`` lists those not yet worked on."""

    def __init__(self):
        super().__init__()
        self.fresh: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.fresh.append(word)
        return number

    def of(self, words: list[bytes]) -> np.ndarray:
        """The number of each word."""
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def take_fresh(self) -> list[bytes]:
        """The words numbered since the last call."""
        fresh, self.fresh = self.fresh, []
        return fresh


def sums_by_length(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive runs of ``values`` along the first axis; a run of length 0 sums to 0."""
    out = np.zeros((len(lengths), *values.shape[1:]), values.dtype)
    full = np.flatnonzero(lengths)
    if len(full):
        starts = np.cumsum(lengths) - lengths
        out[full] = np.add.reduceat(values, starts[full], axis=0)
    return out
