"""Relative Lempel-Ziv parsing of word sequences against one reference block."""

import numpy as np

from fleetlens.llm.arrays import lengths_to_bounds, coverage_mask, concat_ranges
from fleetlens.llm.suffixes import SuffixArray


def greedy_factors(
    index: SuffixArray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each factor in a greedy parse, vectorised across phrases.

    A factor is the longest match elsewhere in the reference, or a single word if there is no match.
    """
    factor_starts = [starts[:0]]
    factor_lengths = [starts[:0]]
    while len(starts):
        factor_starts.append(starts)
        factor_lengths.append(np.maximum(index.longest_match(starts), 1))
        starts = starts + factor_lengths[-1]
        starts, ends = starts[starts < ends], ends[starts < ends]
    return np.concatenate(factor_starts), np.concatenate(factor_lengths)


def unmatched_windows(
    token_ids: np.ndarray, lengths: np.ndarray, is_repeated: np.ndarray, width: int
) -> np.ndarray:
    """Return the positions in ``token_ids`` of the ``width``-word windows that occur only once.

    ``token_ids`` holds concatenated phrases of the given ``lengths``. The reference contains every
    phrase, plus a second copy of those flagged in ``is_repeated``. A window contained in a factor
    is known to have a match. A greedy parse can split another match, so windows that cross a factor
    boundary are also looked up in the suffix array.
    """
    bounds = lengths_to_bounds(lengths)
    phrase_ids = np.concatenate([np.arange(len(lengths)), np.flatnonzero(is_repeated)])
    words = token_ids[concat_ranges(bounds[phrase_ids], lengths[phrase_ids])]
    terminators = len(token_ids) + np.arange(len(phrase_ids))
    reference = np.insert(words, np.cumsum(lengths[phrase_ids]), terminators)
    index = SuffixArray(reference, int(lengths.max()))

    starts = bounds[:-1] + np.arange(len(lengths))
    factor_starts, sizes = greedy_factors(index, starts, starts + lengths)
    factor_starts = factor_starts[sizes >= width]
    sizes = sizes[sizes >= width]
    in_factor = coverage_mask(
        factor_starts, factor_starts + sizes - width + 1, len(reference)
    )

    window_starts = concat_ranges(starts, lengths - width + 1)
    crossing_idx = np.flatnonzero(~in_factor[window_starts])
    unmatched_idx = crossing_idx[
        index.longest_match(window_starts[crossing_idx]) < width
    ]
    return concat_ranges(bounds[:-1], lengths - width + 1)[unmatched_idx]
