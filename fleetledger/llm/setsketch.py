"""SetSketch (O. Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", VLDB 2021).

Each element generates an exponentially distributed value per register. A register stores the minimum over the set's
elements, quantized to an integer power of ``BASE`` to fit in 16 bits. The probability that two sets match in a register
is at least their Jaccard similarity, and the sketch of a union is the element-wise maximum of the sketches.
"""

import math
from collections.abc import Sequence

import numpy as np

from fleetledger.llm.arrays import GOLDEN_RATIO_64, mix64

# With these parameters, 16-bit registers support cardinalities from 1 to 10 ** 18.
BASE, RATE = 1.001, 20.0

_UNIT = float(1 << 32)
_POINTS_PER_BATCH = 1 << 16
_SIMILARITY_GRID = np.linspace(0, 1, 41)


def sketch(sets: Sequence[np.ndarray], num_registers: int) -> np.ndarray:
    """Compute one row of registers per set of 64-bit hashes. An empty set produces all zeros.

    Each element generates increasing points with exponential spacing, each assigned to a random register. Generation
    stops once the points are too large to update any register, which takes one point for most elements of a large set.
    """
    minima = np.full((len(sets), num_registers), np.inf)
    states = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
    last_points = np.zeros(len(states))
    while len(states):
        steps = min(max(_POINTS_PER_BATCH // len(states), 1), num_registers)
        next_states = (
            states + GOLDEN_RATIO_64 * np.arange(1, steps + 1, dtype=np.uint64)[:, None]
        )
        bits = mix64(next_states)
        # Integer-valued sums are exact, so a sketch does not depend on the other sets in its batch.
        points = last_points + np.cumsum(
            np.ceil(np.log(((bits >> 32) + 0.5) / _UNIT) * -_UNIT), axis=0
        )
        slots = set_ids * num_registers + (
            ((bits & 0xFFFFFFFF) * num_registers) >> 32
        ).view(np.int64)
        np.minimum.at(minima.ravel(), slots.ravel(), points.ravel())
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
        states = next_states[-1][active]
        set_ids = set_ids[active]
        last_points = points[-1][active]
    levels = np.floor(
        1 - np.log(minima / (_UNIT * RATE * num_registers)) / math.log(BASE)
    )
    return np.clip(levels, 0, 0xFFFF).astype("<u2")


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge sketches pairwise, returning the sketches of the set unions."""
    return np.maximum(left, right)


class JointLikelihood:
    """Likelihood model for Jaccard similarity, given sketch pairs and the cardinalities of their non-empty sets."""

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ):
        self._higher = np.count_nonzero(left > right, axis=1)[:, None]
        self._lower = np.count_nonzero(left < right, axis=1)[:, None]
        self._equal = left.shape[1] - self._higher - self._lower
        self._share = (left_sizes / (left_sizes + right_sizes))[:, None]
        self._most = np.minimum(left_sizes, right_sizes) / np.maximum(
            left_sizes, right_sizes
        )

    def _log(self, similarity: np.ndarray | float) -> np.ndarray:
        def prob_register_higher(size_fraction: np.ndarray) -> np.ndarray:
            exclusive = np.maximum(
                size_fraction - (1 - size_fraction) * similarity, 1e-12
            )
            return -np.log1p(-exclusive * (BASE - 1) / BASE) / math.log(BASE)

        p_higher = prob_register_higher(self._share)
        p_lower = prob_register_higher(1 - self._share)
        p_equal = np.maximum(1 - p_higher - p_lower, 1e-12)
        return (
            self._higher * np.log(p_higher)
            + self._lower * np.log(p_lower)
            + self._equal * np.log(p_equal)
        )

    def estimate(self) -> np.ndarray:
        """Return the maximum-likelihood similarity of each pair, to within about 0.01."""
        return (
            self._most
            * _SIMILARITY_GRID[
                self._log(self._most[:, None] * _SIMILARITY_GRID).argmax(axis=1)
            ]
        )

    def may_reach(self, threshold: float, miss_rate: float) -> np.ndarray:
        """Run a likelihood-ratio test that rejects a pair at the threshold with probability below ``miss_rate``."""
        estimate = self.estimate()
        log_ratio = (self._log(estimate[:, None]) - self._log(threshold))[:, 0]
        return (self._most >= threshold) & (
            (estimate >= threshold) | (log_ratio <= -math.log(miss_rate))
        )
