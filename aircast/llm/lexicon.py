"""Encode texts through a bounded table of the words seen so far.

Words repeat far more often than they are new, so a task encodes each distinct
word once and turns a whole batch of texts into ids with array lookups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

#: Characters of text handled at a time; bounds the memory of one step.
STEP_CHARS = 2_000_000


def steps(texts: list[str], size: int = STEP_CHARS) -> Iterator[list[str]]:
    """Cut a list of texts into runs of about ``size`` characters, never inside a text."""
    run: list[str] = []
    chars = 0
    for text in texts:
        run.append(text)
        chars += len(text)
        if chars >= size:
            yield run
            run, chars = [], 0
    if run:
        yield run


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of the runs [start, start + length), one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


class Lexicon:
    """Word -> ids, filled on demand.

    ``encode_words`` gets a list of distinct new words and returns their ids
    in one flat array with the number of ids of each word.  The table is
    emptied when it holds ``limit`` words, which changes its memory only.
    """

    def __init__(self, encode_words: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 1_000_000):
        self.encode_words, self.limit = encode_words, limit
        self.clear()

    def clear(self) -> None:
        self.codes: dict[str, int] = {}
        self.ids = np.zeros(1 << 16, np.int32)
        self.ends = np.zeros(1 << 16, np.int64)
        self.used = 0

    def _add(self, words: list[str]) -> None:
        ids, counts = self.encode_words(words)
        known, end = len(self.codes), self.used + len(ids)
        if end > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(end, len(self.ids)), np.int32)])
        if known + len(words) >= len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros(max(known + len(words), len(self.ends)), np.int64)])
        self.ids[self.used:end] = ids
        self.ends[known + 1:known + 1 + len(words)] = self.used + np.cumsum(counts)
        self.codes.update(zip(words, range(known, known + len(words))))
        self.used = end

    def encode(self, words_of_texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, one after the other, and the number of ids of each text."""
        if len(self.codes) > self.limit:
            self.clear()
        new = set().union(*words_of_texts).difference(self.codes)
        if new:
            self._add(sorted(new))
        find, sizes = self.codes.__getitem__, [len(w) for w in words_of_texts]
        codes = np.fromiter((c for words in words_of_texts for c in map(find, words)), np.int64, sum(sizes))
        starts = self.ends[codes]
        lengths = self.ends[codes + 1] - starts
        bounds = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])]
        return self.ids[ranges(starts, lengths)], np.diff(bounds)
