"""Compute several exact inner products at once using Kronecker substitution.

The same component of several candidates is biased to be non-negative and packed into separate bit fields of one
64-bit word. Multiplying that word by an anchor's component multiplies all its fields at once, so summing over the
components yields one inner product per field. Intermediate carries between fields are harmless: the arithmetic is
linear modulo 2 ** 64, so only the final values have to fit, and the Cauchy-Schwarz inequality bounds those.
"""

import math
from collections.abc import Iterator

import numpy as np

from fleetledger.llm.integer_vectors import squared_norms, resize_vectors

_ANCHORS_PER_TILE = 128
_CANDIDATES_PER_TILE = 768


class PackedCandidates:
    """Integer vectors bit-packed ``fields`` per word, for anchors with squared norm up to ``max_anchor_sq_norm``."""

    def __init__(self, vectors: np.ndarray, max_anchor_sq_norm: int):
        self._count = len(vectors)
        self._bias = -int(vectors.min())
        self._most_score = math.isqrt(
            max_anchor_sq_norm * int(squared_norms(vectors).max())
        )
        bits = max(
            2 * self._most_score, int(vectors.max()) + self._bias, 1
        ).bit_length()
        self.fields = 64 // bits
        self._shifts = np.arange(self.fields, dtype=np.uint64) * bits
        self._mask = np.uint64((1 << bits) - 1)
        padded = np.pad(
            vectors.astype(np.int64), ((0, -len(vectors) % self.fields), (0, 0))
        )
        biased = (
            (padded + self._bias)
            .view(np.uint64)
            .reshape(self.fields, -1, vectors.shape[1])
        )
        self._words = np.bitwise_or.reduce(
            biased << self._shifts[:, None, None], axis=0
        )

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """Return the inner products, with one row per anchor and one column per candidate."""
        anchors = resize_vectors(anchors, self._words.shape[1]).astype(np.int64)
        sums = np.einsum("ac,wc->aw", anchors.view(np.uint64), self._words)
        # One addition removes the bias from every field and makes the scores non-negative, which prevents borrows.
        offsets = (
            self._most_score - self._bias * anchors.sum(axis=1, keepdims=True)
        ).view(np.uint64)
        sums += offsets * np.bitwise_or.reduce(np.uint64(1) << self._shifts)
        fields = sums[:, None, :] >> self._shifts[:, None] & self._mask
        return (
            fields.reshape(len(anchors), -1)[:, : self._count].view(np.int64)
            - self._most_score
        )


def score_tiles(
    anchors: np.ndarray, candidates: np.ndarray
) -> Iterator[tuple[np.ndarray, slice, np.ndarray]]:
    """Yield all inner products in bounded-size tiles of (anchor indices, candidate slice, scores)."""
    max_anchor_sq_norm = int(squared_norms(anchors).max())
    anchor_indices = np.arange(len(anchors))
    for column_start in range(0, len(candidates), _CANDIDATES_PER_TILE):
        columns = slice(column_start, column_start + _CANDIDATES_PER_TILE)
        packed = PackedCandidates(candidates[columns], max_anchor_sq_norm)
        for row_start in range(0, len(anchors), _ANCHORS_PER_TILE):
            rows = slice(row_start, row_start + _ANCHORS_PER_TILE)
            yield anchor_indices[rows], columns, packed.scores(anchors[rows])
