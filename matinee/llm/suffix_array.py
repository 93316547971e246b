"""A word-level suffix array over one shard, with vectorized multi-pattern search.

Suffixes that start with a pattern form a contiguous *range* of the array. Ranges are stored as a
(2, n) array of start and end indices. The range of two concatenated patterns is derived from their
individual ranges by a binary search over ranks rather than words (Huynh, Hon, Lam and Sung 2006).
A match of any length therefore takes a logarithmic number of searches, even in repetitive texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc

from matinee.llm.arrays import lengths_to_offsets
from matinee.llm.words import TokenizedTexts


def text_starts(words: TokenizedTexts) -> np.ndarray:
    """Return the text start offsets and final end offset, counting a sentinel after each text."""
    return words.offsets + np.arange(len(words.offsets))


class SuffixArray:
    """A suffix array sorted by the first ``depth`` words of each suffix.

    ``order`` holds the sorted suffix positions and ``rank`` is its inverse. Construction uses
    prefix doubling and re-sorts only tied suffixes (Larsson and Sadakane 2007). Each text ends
    with a unique sentinel, so matches cannot cross text boundaries.
    """

    def __init__(self, words: TokenizedTexts, depth: int):
        self.dictionary = words.dictionary
        self.starts = text_starts(words)
        sentinels = len(words.dictionary) + np.arange(len(words.offsets) - 1)
        symbols = np.insert(
            words.numbers.astype(np.int64), words.offsets[1:], sentinels
        )
        sizes = np.bincount(symbols)
        indices = np.arange(len(symbols))
        self.first_slots = lengths_to_offsets(sizes)
        self.order = np.sort(symbols << 32 | indices) & 0xFFFFFFFF
        self.rank = self.first_slots[symbols]

        tied = indices[np.repeat(sizes > 1, sizes)]
        step = 1
        while len(tied) and step < depth:
            positions = self.order[tied]
            keys = self.rank[positions] << 32 | self.rank[positions + step]
            sort_order = keys.argsort()
            self.order[tied] = positions = positions[sort_order]
            is_group_start = np.diff(keys[sort_order], prepend=-1, append=-1) != 0
            self.rank[positions] = np.maximum.accumulate(tied * is_group_start[:-1])
            tied = tied[~(is_group_start[:-1] & is_group_start[1:])]
            step = 2 * step

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return self.starts.searchsorted(positions, "right") - 1

    def followed_by(
        self, ranges: np.ndarray, length: np.ndarray, next_ranges: np.ndarray
    ) -> np.ndarray:
        """Narrow ``ranges`` to suffixes that continue in ``next_ranges`` after ``length`` words."""
        (low, high), length, bound = (
            np.tile(ranges, 2),
            np.tile(length, 2),
            next_ranges.ravel(),
        )
        (active,) = (low < high).nonzero()
        while len(active):
            mid = (low[active] + high[active]) // 2
            is_below = self.rank[self.order[mid] + length[active]] < bound[active]
            low[active[is_below]], high[active[~is_below]] = (
                mid[is_below] + 1,
                mid[~is_below],
            )
            active = active[low[active] < high[active]]
        return low.reshape(2, -1)


class SuffixSearch:
    """Match the suffixes of query texts against the suffix array ``index``.

    ``runs[j]`` holds the range matching the 2**j words that start at each query position.
    """

    def __init__(self, index: SuffixArray, queries: TokenizedTexts):
        word_ids = (
            pc.index_in(queries.dictionary, index.dictionary).fill_null(-1).to_numpy()
        )
        symbols = np.insert(word_ids[queries.numbers], queries.offsets[1:], -1)
        ranges = np.where(
            symbols >= 0, index.first_slots[[symbols, symbols + 1]], 0
        ).astype(np.int32)
        self.index, self.runs = index, []
        while (has_match := ranges[0] < ranges[1]).any():
            step = 1 << len(self.runs)
            self.runs.append(ranges)
            (starts,) = (has_match[:-step] & has_match[step:]).nonzero()
            prev_ranges = ranges
            ranges = np.zeros_like(ranges)
            ranges[:, starts] = index.followed_by(
                prev_ranges[:, starts],
                np.full_like(starts, step),
                prev_ranges[:, starts + step],
            )

    def longest(
        self, query_positions: np.ndarray, limit: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest match length, up to ``limit``, and its range per query position."""
        length = np.zeros(len(query_positions), np.int64)
        match_ranges = np.stack([length, length + len(self.index.order)])
        for level, ranges in reversed(list(enumerate(self.runs))):
            next_ranges = ranges[:, query_positions + length]
            (active,) = (
                (next_ranges[0] < next_ranges[1]) & (length + (1 << level) <= limit)
            ).nonzero()
            extended = self.index.followed_by(
                match_ranges[:, active], length[active], next_ranges[:, active]
            )
            has_match = extended[0] < extended[1]
            match_ranges[:, active[has_match]] = extended[:, has_match]
            length[active[has_match]] += 1 << level
        return length, match_ranges

    def common_length(
        self, query_positions: np.ndarray, shard_positions: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix length, in words, of each query/shard position pair."""
        length = np.zeros(len(query_positions), np.int64)
        for level, ranges in reversed(list(enumerate(self.runs))):
            (start, end), rank = (
                ranges[:, query_positions + length],
                self.index.rank[shard_positions + length],
            )
            length[(start <= rank) & (rank < end)] += 1 << level
        return length
