"""ProbMinHash signatures (Ertl, 2020) and the probability Jaccard similarity that they estimate."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetlens.llm import arrays
from fleetlens.llm.words import Words

ROUNDING_TOLERANCE = 1e-9

_HASH_BITS = 48
_MAX_BURST = 8


class ShingleBags:
    """Per-text probability distributions over lowercased word shingles, for up to 65,536 texts.

    The ``hashes`` and ``weights`` of text ``t`` are at ``bounds[t]:bounds[t + 1]``. A text shorter
    than the shingle size, including an empty one, yields a single shingle.
    """

    def __init__(self, texts: pa.Array, shingle_size: int) -> None:
        words = Words(pc.utf8_lower(texts))
        padded = np.zeros(len(words) + shingle_size * len(texts), np.uint64)
        padded[np.arange(len(words)) + shingle_size * words.owners] = words.hashes()
        counts = np.maximum(words.counts - shingle_size + 1, 1)
        starts = arrays.concat_ranges(
            words.bounds[:-1] + shingle_size * np.arange(len(texts)), counts
        )
        text_indices = np.repeat(np.arange(len(texts), dtype=np.uint64), counts)
        shingles = arrays.rolling_hashes(padded, shingle_size)[starts] >> (
            64 - _HASH_BITS
        )
        keys = np.sort(text_indices << _HASH_BITS | shingles)
        runs = arrays.run_bounds(keys)
        self.owners = (keys[runs[:-1]] >> _HASH_BITS).astype(np.int64)
        self.hashes = keys[runs[:-1]] % 2**_HASH_BITS
        self.weights = np.diff(runs) / counts[self.owners]
        self.bounds = arrays.run_bounds(self.owners)


def compute_signatures(bags: ShingleBags, n_registers: int) -> np.ndarray:
    """Return each text's signature: the hash of the earliest-arriving shingle in each register.

    Each shingle is a Poisson process seeded by its hash, with its weight as the rate, and each
    arrival goes to a random register. Sampling stops once a shingle's arrival time exceeds the
    minimum in every register of its text, so most shingles of a long text need only one draw.
    """
    min_times = np.full((len(bags.bounds) - 1) * n_registers, np.inf)
    signatures = np.zeros(len(min_times), np.uint64)
    active = np.arange(len(bags.hashes))
    last_times = np.zeros(len(bags.hashes))
    n_draws, burst_size = 0, 1
    while len(active):
        hashes = bags.hashes[active]
        text_indices = bags.owners[active]
        steps = np.arange(n_draws + 1, n_draws + burst_size + 1, dtype=np.uint64)
        bits = arrays.mix64(hashes + arrays.GOLDEN_GAMMA * steps[:, None])
        interarrival_times = (
            -np.log(((bits >> 32) + 0.5) / 2**32) / bags.weights[active]
        )
        times = last_times + np.cumsum(interarrival_times, axis=0)
        registers = text_indices * n_registers + (
            (bits & 0xFFFFFFFF) * n_registers >> 32
        ).view(np.int64)
        np.minimum.at(min_times, registers.ravel(), times.ravel())
        is_min = times == min_times[registers]
        signatures[registers[is_min]] = np.broadcast_to(hashes, is_min.shape)[is_min]
        can_update = (
            times[-1] < min_times.reshape(-1, n_registers).max(axis=1)[text_indices]
        )
        active = active[can_update]
        last_times = times[-1][can_update]
        n_draws = n_draws + burst_size
        burst_size = min(2 * burst_size, _MAX_BURST)
    return signatures.reshape(-1, n_registers)


def probability_jaccard(left: np.ndarray, right: np.ndarray) -> float:
    """Compute the probability Jaccard similarity from two texts' weights for their shared shingles.

    This is the sum over shared shingles i of 1 / sum_j max(x_j / x_i, y_j / y_i). Sorting by x / y
    determines which term is the maximum for each j.
    """
    order = np.argsort(left / right)
    left, right = left[order], right[order]
    left_suffix_mass = 1 - (np.cumsum(left) - left)
    right_prefix_mass = 1 - right.sum() + (np.cumsum(right) - right)
    return float(np.sum(1 / (left_suffix_mass / left + right_prefix_mass / right)))


def spanning_links(
    bags: ShingleBags,
    text_range: range,
    class_ids: np.ndarray,
    is_probe: np.ndarray,
    threshold: float,
) -> Iterator[tuple[int, int]]:
    """Yield class id pairs that connect each probe to all similar texts in ``text_range``.

    If the shared shingles have probability mass a and b in two texts, the similarity is at most
    ab / (a + b - ab). The exact similarity is computed only for pairs whose upper bound meets the
    threshold and that are not already connected.
    """
    span = slice(bags.bounds[text_range.start], bags.bounds[text_range.stop])
    bounds = bags.bounds[text_range.start : text_range.stop + 1] - span.start
    weights = bags.weights[span]
    codes = np.unique(bags.hashes[span], return_inverse=True)[1]
    weight_lookup = np.zeros(len(codes))
    components = class_ids.copy()
    for probe in np.flatnonzero(is_probe):
        probe_span = slice(bounds[probe], bounds[probe + 1])
        weight_lookup[codes[probe_span]] = weights[probe_span]
        probe_weights = weight_lookup[codes]
        weight_lookup[codes[probe_span]] = 0
        a, b = (
            np.add.reduceat(mass, bounds[:-1])
            for mass in (probe_weights, weights * (probe_weights > 0))
        )
        for candidate in np.flatnonzero(
            a * b > (threshold - 2 * ROUNDING_TOLERANCE) * (a + b - a * b)
        ):
            if components[candidate] == components[probe]:
                continue
            shared = bounds[candidate] + np.flatnonzero(
                probe_weights[bounds[candidate] : bounds[candidate + 1]]
            )
            if (
                probability_jaccard(probe_weights[shared], weights[shared])
                >= threshold - ROUNDING_TOLERANCE
            ):
                components[components == components[candidate]] = components[probe]
                yield class_ids[probe], class_ids[candidate]
