"""Vectorized NumPy operations on variable-length sequences (ragged arrays).

Sequences are concatenated into one flat array. ``offsets`` holds each start index, followed by the total length.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa

# 2**64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sequence_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the sequence ID of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sequence_ids_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the sequence ID at each of the given positions."""
    return np.searchsorted(offsets, positions, "right") - 1


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, end)`` into one array."""
    lengths = ends - starts
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def reduce_sequences(
    values: np.ndarray, offsets: np.ndarray, ufunc: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each sequence with ``ufunc`` (sum by default). Empty sequences reduce to 0."""
    nonempty_ids = np.flatnonzero(np.diff(offsets))
    results = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    results[nonempty_ids] = ufunc.reduceat(
        values, offsets[nonempty_ids], dtype=results.dtype
    )
    return results


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous row in any column."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal rows."""
    return np.append(np.flatnonzero(changes(*columns)), len(columns[0]))


def count_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs as two arrays, along with their counts. Values must be below 2**31."""
    pairs = np.sort(left.astype(np.int64) << 32 | right)
    offsets = run_offsets(pairs)
    distinct = pairs[offsets[:-1]]
    return distinct >> 32, distinct & 0xFFFFFFFF, np.diff(offsets)


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the start position of every window of ``width`` elements that fits within one sequence."""
    return concat_ranges(
        offsets[:-1], np.maximum(offsets[:-1], offsets[1:] - width + 1)
    )


def window_runs(
    values: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find runs of equal values within each sequence, given one value per window position.

    Return each run's sequence ID, start position and exclusive end position. Windows that cross
    a sequence boundary are excluded.
    """
    starts = offsets[:-1]
    ends = offsets[1:] - width + 1
    is_boundary = np.append(changes(values), True)
    is_boundary[starts[starts < ends]] = is_boundary[ends[starts < ends]] = True
    boundaries = np.flatnonzero(is_boundary)
    seq_ids = sequence_ids_at(offsets, boundaries[:-1])
    valid_indices = np.flatnonzero(boundaries[:-1] < ends[seq_ids])
    return (
        seq_ids[valid_indices],
        boundaries[valid_indices],
        boundaries[valid_indices + 1],
    )


def window_hashes(symbols: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Return a 64-bit polynomial hash of each sliding window of ``width`` symbols. The high bits are best mixed."""
    base = pow(_GOLDEN_RATIO_64, 2 * seed + 1, 2**64)

    def combine_hashes(
        left: np.ndarray, right: np.ndarray, current_width: int
    ) -> np.ndarray:
        return left * np.uint64(pow(base, current_width, 2**64)) + right

    return _reduce_windows(
        symbols.astype(np.uint64) * np.uint64(base), width, combine_hashes
    )


def window_ids(symbols: np.ndarray, width: int) -> np.ndarray:
    """Assign IDs to windows of ``width`` symbols, one ID per distinct window. Symbols must be below 2**31."""
    return _reduce_windows(
        symbols.astype(np.int64),
        width,
        lambda left, right, _: pd.factorize(left << 32 | right)[0],
    )


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    return _reduce_windows(
        values, width, lambda left, right, _: np.minimum(left, right)
    )


def merge_spans(
    seq_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each sequence. Positions index into the flat array."""
    order = np.argsort(starts, kind="stable")
    seq_ids = seq_ids[order]
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_span_start = changes(seq_ids)
    is_span_start[1:] |= starts[1:] > max_ends[:-1]
    return (
        seq_ids[is_span_start],
        starts[is_span_start],
        max_ends[np.roll(is_span_start, -1)],
    )


def flatten_struct_lists(lists: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Flatten lists of structs into an array of parent list indices, followed by one array per field."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return sequence_ids(lengths_to_offsets(lengths)), *(
        field.to_numpy(zero_copy_only=False) for field in lists.flatten().flatten()
    )


def to_list_array(
    seq_ids: np.ndarray, values: pa.Array, num_lists: int
) -> pa.ListArray:
    """Group values into ``num_lists`` lists. The values must be sorted by ``seq_ids``."""
    return pa.ListArray.from_arrays(
        np.searchsorted(seq_ids, np.arange(num_lists + 1)).astype(np.int32), values
    )


def _reduce_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Combine adjacent windows, doubling their width on each pass. Windows in the final pass may overlap."""
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        values = combine(values[:-shift], values[shift:], current_width)
        current_width += shift
    return values
