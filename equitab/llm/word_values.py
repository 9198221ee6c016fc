"""Per-word results that are worked out once per distinct word and then looked up.

Tokenizers treat each whitespace-separated word alone, and a corpus repeats its words, so a
task works on the words it has not met and gathers the rest from sorted arrays.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from equitab.llm.text import Bite, spread

_kept: dict[str, tuple[object, WordValues]] = {}

WordFunction = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


def kept_values(kind: str, vocabulary: object, function: Callable[[], WordFunction]) -> WordValues:
    """The values of this Python worker, which serves many tasks and so learns each word once."""
    if kind not in _kept or _kept[kind][0] != vocabulary:
        _kept[kind] = vocabulary, WordValues(function())
    return _kept[kind][1]


class WordValues:
    """Sorted word hashes with a run of integers for each word.

    ``compute`` maps distinct words to (all values in one array, number of values per word).
    Beyond ``max_words`` the memory starts afresh with the words of the bite at hand, however many
    they are, which bounds a worker's memory and changes no result.
    """

    def __init__(self, compute: WordFunction, max_words: int = 2_000_000):
        self._compute, self._max_words = compute, max_words
        self._clear()

    def _clear(self) -> None:
        self._keys = np.zeros(0, np.uint64)
        self._start = np.zeros(0, np.int64)
        self._length = np.zeros(0, np.int32)
        self._values = np.zeros(1024, np.int32)
        self._used = 0

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        values, lengths = self._compute(words)
        while self._used + len(values) > len(self._values):
            self._values = np.concatenate([self._values, np.zeros_like(self._values)])
        self._values[self._used:self._used + len(values)] = values
        starts = self._used + np.cumsum(lengths) - lengths
        self._used += len(values)
        at = np.searchsorted(self._keys, keys)
        self._keys = np.insert(self._keys, at, keys)
        self._start = np.insert(self._start, at, starts)
        self._length = np.insert(self._length, at, lengths)

    def of(self, bite: Bite) -> tuple[np.ndarray, np.ndarray]:
        """The values of all words of the bite in text order, and their number per document."""
        keys, first, word = np.unique(bite.word_hashes, return_index=True, return_inverse=True)
        starts, ends = bite.words
        if len(keys):
            known = len(self._keys)
            at = np.searchsorted(self._keys, keys)
            new = self._keys[np.minimum(at, known - 1)] != keys if known else np.ones(len(keys), bool)
            if known and known + new.sum() > self._max_words:
                self._clear()
                new[:] = True
            if new.any():
                self._learn(keys[new], [bite.text(a, b) for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
        at = np.searchsorted(self._keys, keys)[word] if len(keys) else np.zeros(0, np.int64)
        lengths = self._length[at]
        total = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        return self._values[spread(self._start[at], lengths)], np.diff(total[bite.word_offsets])
