"""Exact nearest-neighbour search over codebook entries, using a coarse grid to prune each point's candidates."""

import numpy as np

from fleetledger.llm.arrays import GOLDEN_RATIO_64, mix64
from fleetledger.llm.integer_vectors import squared_norms

_VALUES_PER_BATCH = 1 << 17


def cell_bits(entries: np.ndarray) -> int:
    """Choose ``bits`` so the cell width ``2 ** bits`` is a quarter to a half of the entries' standard deviation."""
    return max(int(np.sqrt(entries.var(axis=0).mean())).bit_length() - 2, 0)


class GridCellCache:
    """Caches the candidate nearest entries of one codebook for each grid cell seen.

    An entry is dominated, and never evaluated, if its minimum distance to the cell's bounding box exceeds some other
    entry's maximum distance. Cells are hashed into a table of ``memo_bytes``. A hash collision evicts the cached
    cell, so the table size affects only performance.
    """

    def __init__(self, entries: np.ndarray, memo_bytes: int):
        self._entries = entries
        self._bits = cell_bits(entries)
        num_entries, dimension = entries.shape
        num_slots = max(memo_bytes // (4 * dimension + num_entries), 1)
        self._cells = np.zeros((num_slots, dimension), np.int32)
        self._contenders = np.zeros((num_slots, num_entries), bool)
        self._taken = np.zeros(num_slots, bool)
        self._mixers = mix64(
            GOLDEN_RATIO_64 * np.arange(1, dimension + 1, dtype=np.uint64)
        )
        self.boxes_measured = self.distances_measured = 0

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and squared distance of each point's nearest entry. Ties go to the lowest index."""
        indices, errors = np.empty((2, len(points)), np.int64)
        batch_size = max(_VALUES_PER_BATCH // self._entries.size, 1)
        for start in range(0, len(points), batch_size):
            batch = slice(start, start + batch_size)
            candidates = self._recall(points[batch] >> self._bits)
            rows, entries = np.nonzero(candidates)
            distances = np.full(candidates.shape, np.iinfo(np.int64).max)
            distances[candidates] = squared_norms(
                points[batch].take(rows, 0) - self._entries.take(entries, 0)
            )
            indices[batch], errors[batch] = distances.argmin(axis=1), distances.min(
                axis=1
            )
            self.distances_measured += len(rows)
        return indices, errors

    def _recall(self, cells: np.ndarray) -> np.ndarray:
        cells = cells.astype(np.int64)
        slots = (mix64(cells.view(np.uint64) @ self._mixers) % len(self._taken)).view(
            np.int64
        )
        candidates = np.empty((len(cells), len(self._entries)), bool)
        pending = np.arange(len(cells))
        while True:
            is_cached = self._taken[slots] & (self._cells[slots] == cells).all(axis=1)
            candidates[pending[is_cached]] = self._contenders[slots[is_cached]]
            if is_cached.all():
                return candidates
            pending = pending[~is_cached]
            slots = slots[~is_cached]
            cells = cells[~is_cached]
            unique_slots, first_indices = np.unique(slots, return_index=True)
            self._taken[unique_slots], self._cells[unique_slots] = (
                True,
                cells[first_indices],
            )
            self._contenders[unique_slots] = self._undominated(cells[first_indices])

    def _undominated(self, cells: np.ndarray) -> np.ndarray:
        self.boxes_measured += len(cells)
        lower_gaps = (cells << self._bits)[:, None, :] - self._entries
        upper_gaps = 1 - (1 << self._bits) - lower_gaps
        min_distances = squared_norms(np.maximum(np.maximum(lower_gaps, upper_gaps), 0))
        max_distances = squared_norms(np.minimum(lower_gaps, upper_gaps))
        return min_distances <= max_distances.min(axis=1, keepdims=True)
