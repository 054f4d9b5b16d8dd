"""Helpers for ragged arrays, where segment ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to bounds (cumulative offsets starting at 0)."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each segment."""
    return np.diff(lengths_to_bounds(values)[bounds])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices of the given ranges."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions in any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs in which all ``keys`` are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def consecutive_runs(
    positions: np.ndarray, segment_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive ``positions`` within a segment."""
    bounds = run_bounds(positions - np.arange(len(positions)), segment_ids[positions])
    return positions[bounds[:-1]], np.diff(bounds)


def sliding_reduce(
    values: np.ndarray, window_size: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window by repeatedly combining halves, which may overlap."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of ``hashes``."""
    return sliding_reduce(
        hashes, window_size, lambda left, right: mix64(left * GOLDEN_GAMMA + right)
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def flatten_struct_lists(lists: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flatten Arrow struct lists to parent indices and field arrays. Null lists count as empty."""
    structs = lists.flatten()
    segment_ids = parent_indices(
        lengths_to_bounds(pc.list_value_length(lists).fill_null(0).to_numpy())
    )
    columns = [column.to_numpy(zero_copy_only=False) for column in structs.flatten()]
    return segment_ids, dict(zip(structs.type.names, columns))


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their bounds."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes and bounds. Inverse of ``to_bytes``."""
    offsets = pa.py_buffer(np.ascontiguousarray(bounds, np.int64))
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, offsets, pa.py_buffer(data)
    )


def to_code_points(texts: pa.Array, terminator: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and bounds of all texts, appending ``terminator`` to each text."""
    utf32_bytes = to_bytes(texts)[0].tobytes().decode().encode("utf-32-le")
    lengths = pc.utf8_length(texts).to_numpy()
    code_points = np.insert(
        np.frombuffer(utf32_bytes, np.uint32), np.cumsum(lengths), terminator
    )
    return code_points, lengths_to_bounds(lengths + 1)


def encode_utf8(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode code points as UTF-8, returning the bytes and each code point's byte length."""
    data = code_points.astype(np.uint32).tobytes().decode("utf-32-le").encode()
    return np.frombuffer(data, np.uint8), 1 + (code_points > 0x7F) + (
        code_points > 0x7FF
    ) + (code_points > 0xFFFF)
