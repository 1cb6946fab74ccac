"""NumPy helpers shared by executor tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    values = values ^ (values >> 30)
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of contiguous items with the given lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the first index and every index at which any column differs from the previous row."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def iter_runs(*columns: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive rows that are equal in all columns."""
    return (
        slice(*bounds)
        for bounds in pairwise([*run_starts(*columns).tolist(), len(columns[0])])
    )


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive items whose total size, excluding each slice's last item, is within ``limit``."""
    return iter_runs(lengths_to_offsets(sizes)[:-1] // limit)


def find(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each value's index in ``sorted_array``, or ``len(sorted_array)`` if it is not found."""
    indices = np.searchsorted(sorted_array, values)
    if len(sorted_array):
        indices[sorted_array.take(indices, mode="clip") != values] = len(sorted_array)
    return indices


def coverage_mask(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Return a boolean mask of ``size`` elements marking positions in any range ``[start, start + length)``."""
    range_ends = np.zeros(size, np.int64)
    range_ends[starts] = starts + length
    return np.maximum.accumulate(range_ends) > np.arange(size)
