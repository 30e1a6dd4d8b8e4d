"""An FM-index over a sequence of word numbers, for searching many phrases at once."""

from __future__ import annotations

import numpy as np

SAMPLE = 8  # every so many positions of a run one suffix position is kept


class FMIndex:
    """Index of ``text``, an array of word numbers from 1 in which 0 ends a run.

    Phrases are found backwards, word by word, in the Burrows-Wheeler transform; ranks
    come from a wavelet tree, one bit array per binary digit of the word numbers.
    Places are found by stepping back to the next position whose suffix was sampled; the
    first position of every run is, so no step crosses the end of a run.
    """

    def __init__(self, text: np.ndarray):
        text = np.concatenate([text, [0]]).astype(np.int64)
        order = suffix_array(text)
        self.size = len(text)
        last = text[order - 1]
        self.last = last
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])  # suffixes of smaller words
        self.levels = max(1, int(text.max()).bit_length())
        self.ones: list[np.ndarray] = []
        rest = last
        for level in reversed(range(self.levels)):
            bit = rest >> level & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bit)]).astype(np.int32))
            rest = np.concatenate([rest[bit == 0], rest[bit == 1]])
        start = np.concatenate([[True], text[:-1] == 0])
        run_start = np.maximum.accumulate(np.where(start, np.arange(self.size), 0))
        sampled = ((np.arange(self.size) - run_start) % SAMPLE == 0)[order]
        self.position = np.where(sampled, order, -1)

    def rank(self, word: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each word occurs in the transform before each end."""
        low, high = np.zeros(len(end), np.int64), end
        for level, ones in zip(reversed(range(self.levels)), self.ones):
            set_ = (word >> level & 1).astype(bool)
            zeros = self.size - ones[-1]
            low = np.where(set_, zeros + ones[low], low - ones[low])
            high = np.where(set_, zeros + ones[high], high - ones[high])
        return high - low

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of phrases of one length (one per row): phrase numbers and positions."""
        rows = np.arange(len(phrases))
        rows = rows[(phrases < len(self.before) - 1).all(axis=1)]
        low, high = np.zeros(len(rows), np.int64), np.full(len(rows), self.size)
        for column in reversed(range(phrases.shape[1])):
            word = phrases[rows, column]
            low, high = self.before[word] + self.rank(word, low), self.before[word] + self.rank(word, high)
            some = low < high
            rows, low, high = rows[some], low[some], high[some]
        counts = high - low
        found = np.repeat(rows, counts)
        suffixes = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
        return found, self.locate(suffixes)

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        positions, steps = np.empty(len(suffixes), np.int64), 0
        open_ = np.arange(len(suffixes))
        while len(open_):
            known = self.position[suffixes] >= 0
            positions[open_[known]] = self.position[suffixes[known]] + steps
            open_, suffixes = open_[~known], suffixes[~known]
            word = self.last[suffixes]
            suffixes, steps = self.before[word] + self.rank(word, suffixes), steps + 1
        return positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order, by doubling the length compared.  Ends of
    runs differ from each other, so no comparison goes past one."""
    ends = text == 0
    rank = np.where(ends, np.cumsum(ends) - 1, text + ends.sum())
    length = 1
    while True:
        after = np.zeros_like(rank)
        after[:-length] = rank[length:] + 1
        both = rank * (int(rank.max()) + 2) + after
        order = np.argsort(both, kind="stable")
        steps = np.concatenate([[0], np.cumsum(np.diff(both[order]) > 0)])
        rank = np.empty_like(rank)
        rank[order] = steps
        if steps[-1] == len(text) - 1:
            return order
        length *= 2
