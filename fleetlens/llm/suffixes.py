"""An in-memory suffix array over a single task's slice of symbols."""

import numpy as np

from fleetlens.llm.arrays import parent_indices, run_bounds


class SuffixArray:
    """Suffix array over ``symbols``, sorted on the first ``depth`` symbols using prefix doubling.

    Symbols are integers from 0 to 2**31. The last must be a sentinel that no match can cross.
    """

    def __init__(self, symbols: np.ndarray, depth: int) -> None:
        self._ranks = [symbols.astype(np.int32)]
        prefix_length = 1
        while prefix_length < max(depth, 2):
            rank = self._ranks[-1]
            keys = rank.astype(np.int64) << 32
            keys[:-prefix_length] |= rank[prefix_length:]
            self.order = np.argsort(keys)
            next_rank = np.empty_like(rank)
            next_rank[self.order] = parent_indices(run_bounds(keys[self.order]))
            self._ranks.append(next_rank)
            prefix_length *= 2
        self._places = np.empty_like(self.order)
        self._places[self.order] = np.arange(len(symbols))

    def find(
        self, patterns: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of suffixes in ``order`` prefixed by each padded row of ``patterns``."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self.order))
        for depth in range(patterns.shape[1]):
            active = np.flatnonzero((lengths > depth) & (low < high))
            # Adjacent patterns with a common prefix share one binary search.
            group_bounds = run_bounds(low[active], patterns[active, depth])
            group_starts = active[group_bounds[:-1]]
            sizes = np.diff(group_bounds)
            targets = patterns[group_starts, depth]
            low[active] = np.repeat(
                self._bisect(low[group_starts], high[group_starts], depth, targets),
                sizes,
            )
            high[active] = np.repeat(
                self._bisect(low[group_starts], high[group_starts], depth, targets + 1),
                sizes,
            )
        return low, high

    def longest_match(self, positions: np.ndarray) -> np.ndarray:
        """Return the length of the longest repeat starting at each position, up to the sort depth."""
        max_lengths = np.zeros(len(positions), np.int64)
        for offset in (-1, 1):
            neighbours = self._places[positions] + offset
            in_bounds = np.flatnonzero(
                (neighbours >= 0) & (neighbours < len(self.order))
            )
            prefix_lengths = self._common_prefix(
                positions[in_bounds], self.order[neighbours[in_bounds]]
            )
            max_lengths[in_bounds] = np.maximum(max_lengths[in_bounds], prefix_lengths)
        return max_lengths

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            below = self._ranks[0][self.order[middle] + depth] < targets[active]
            low[active[below]] = middle[below] + 1
            high[active[~below]] = middle[~below]
            active = active[low[active] < high[active]]
        return low

    def _common_prefix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        length = np.zeros(len(left), np.int64)
        for level, rank in reversed(list(enumerate(self._ranks))):
            length += (rank[left + length] == rank[right + length]) * 2**level
        return length
