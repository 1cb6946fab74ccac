"""Top-k selection for many lists at once, first within tasks and then across them."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from fleetledger.llm.arrays import run_starts

_EMPTY_SCORE = np.iinfo(np.int64).min
_MAX_PENDING = 1 << 18


def sparse_nonzero(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``np.nonzero`` for a sparse 2-D mask using a flat scan, which is many times faster."""
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


class TopKAccumulator:
    """Track the top ``size`` integer scores and their ids for each of several lists; ties go to the smaller id.

    Candidates that outrank a list's last entry are buffered until ``settle`` merges them in one batch.
    """

    def __init__(self, lists: int, size: int):
        self.scores = np.full((lists, size), _EMPTY_SCORE)
        self.ids = np.zeros((lists, size), np.int64)
        self._offers, self._waiting = [], 0

    @property
    def last_scores(self) -> np.ndarray:
        """The minimum score needed to enter each list; below any real score while the list has an empty slot."""
        return self.scores[:, -1]

    def offer(
        self,
        lists: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        eligible: np.ndarray,
    ) -> None:
        """Submit the eligible cells of a score matrix that has one row per entry of ``lists`` and one column per id."""
        rows, columns = sparse_nonzero(eligible & (scores >= self.scores[lists, -1:]))
        self.offer_each(lists[rows], ids[columns], scores[rows, columns])

    def offer_each(
        self, lists: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Submit candidates given as parallel arrays of list indices, ids and scores."""
        thresholds = self.scores[lists, -1]
        qualifies = (scores > thresholds) | (scores == thresholds) & (
            ids < self.ids[lists, -1]
        )
        if qualifies.any():
            self._offers.append((lists[qualifies], ids[qualifies], scores[qualifies]))
            self._waiting += np.count_nonzero(qualifies)
        if self._waiting > _MAX_PENDING:
            self.settle()

    def settle(self) -> None:
        if not self._offers:
            return
        size = self.scores.shape[1]
        affected_lists = np.unique(
            np.concatenate([lists for lists, _, _ in self._offers])
        )
        current = (
            np.repeat(affected_lists, size),
            self.ids[affected_lists].ravel(),
            self.scores[affected_lists].ravel(),
        )
        lists, ids, scores = map(
            np.concatenate, zip(current, *self._offers, strict=True)
        )
        order = np.lexsort((ids, ~scores, lists))
        top_indices = order[run_starts(lists[order])[:, None] + np.arange(size)]
        self.ids[affected_lists], self.scores[affected_lists] = (
            ids[top_indices],
            scores[top_indices],
        )
        self._offers, self._waiting = [], 0

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the list index, id and score of every occupied slot."""
        self.settle()
        occupied = self.scores != _EMPTY_SCORE
        return np.nonzero(occupied)[0], self.ids[occupied], self.scores[occupied]


def ranked(
    lists: Sequence[str], score: str, id_column: str, size: int, entries: DataFrame
) -> DataFrame:
    """Merge per-task results into the overall top ``size`` entries of each list, and add a 1-based rank column."""
    rank_window = Window.partitionBy(*lists).orderBy(desc(score), id_column)
    return entries.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= size
    )
