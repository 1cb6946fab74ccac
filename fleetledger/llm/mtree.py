"""An M-tree (Ciaccia, Patella and Zezula, VLDB 1997) for maximum inner product search over a block of integer vectors.

The inner product is not a metric, so vectors are augmented with an extra dimension that gives them all the maximum
norm, and queries are scaled to that norm. Euclidean distance then decreases monotonically with the inner product.
Distances are used only for pruning; ranking always uses the exact integer score.
"""

import math
from dataclasses import dataclass

import numpy as np

from fleetledger.llm.arrays import lengths_to_offsets, iter_runs
from fleetledger.llm.integer_vectors import squared_norms, resize_vectors
from fleetledger.llm.leaders import TopKAccumulator

LEAF = -1

# Relax pruning bounds by this fraction of the maximum norm, well above their rounding error, so ties are never pruned.
_TOLERANCE = 1e-6

# Approximate per-pair cost of gathering and scoring selected pairs, relative to scoring a whole page for all queries.
_GATHER_COST = 16


def _cluster_points(points: np.ndarray, n_clusters: int) -> list[np.ndarray]:
    """Cluster points around ``n_clusters`` farthest-first centres and return each cluster's indices, centre first.

    A cluster with more than half the points is split in two, which keeps the tree shallow even if all are identical.
    """
    best_scores = points @ points[0]
    labels = np.zeros(len(points), np.int64)
    for label in range(1, n_clusters):
        scores = points @ points[best_scores.argmin()]
        labels[scores > best_scores] = label
        np.maximum(best_scores, scores, out=best_scores)
    order = np.lexsort((-best_scores, labels))
    groups = (order[run] for run in iter_runs(labels[order]))
    return [
        part
        for group in groups
        for part in np.array_split(group, 2 if 2 * len(group) > len(points) else 1)
    ]


@dataclass(frozen=True)
class MTree:
    """An array-backed M-tree. Page ``p`` holds entries ``page_starts[p]:page_starts[p + 1]``; page 0 is the root.

    Entry ``e`` refers to vector ``members[e]``, at distance ``parent_distances[e]`` from its parent routing entry.
    A non-leaf entry points to page ``children[e]``, and ``radii[e]`` is the covering radius of that subtree.
    """

    ids: np.ndarray
    vectors: np.ndarray
    page_starts: np.ndarray
    members: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, page_size: int) -> "MTree":
        """Bulk-load the tree top-down, with at most ``page_size`` entries per page."""
        points = augment_to_equal_norm(vectors)
        queue = [(np.arange(len(ids)), np.zeros(len(ids)))]
        pages = []
        for rows, parent_dists in queue:
            if len(rows) <= page_size:
                pages.append(
                    (rows, parent_dists, np.zeros(len(rows)), np.full(len(rows), LEAF))
                )
                continue
            groups = _cluster_points(
                points[rows], min(page_size - 1, math.ceil(2 * len(rows) / page_size))
            )
            centres = [group[0] for group in groups]
            group_dists = [
                np.linalg.norm(points[rows[group]] - points[rows[group[0]]], axis=1)
                for group in groups
            ]
            children = len(queue) + np.arange(len(groups))
            pages.append(
                (
                    rows[centres],
                    parent_dists[centres],
                    [dists.max() for dists in group_dists],
                    children,
                )
            )
            queue += zip((rows[group] for group in groups), group_dists, strict=True)
        page_starts = lengths_to_offsets([len(page[0]) for page in pages])
        return cls(
            ids, vectors, page_starts, *map(np.concatenate, zip(*pages, strict=True))
        )

    def search(
        self,
        queries: np.ndarray,
        top_k: TopKAccumulator,
        excluded_ids: np.ndarray | None = None,
    ) -> int:
        """Update each query's top-k results from this tree and return the number of scores computed.

        Each query has a priority queue of pages, ordered by a lower bound on distance. All queries visit their best
        pages together, twice as many each round, so one matrix product scores a page for many queries.
        Results already in ``top_k`` from other trees are used for pruning from the start.
        """
        traversal = _TreeTraversal(self, queries, top_k, excluded_ids)
        pages_per_round = 1
        while traversal.open_best(pages_per_round):
            pages_per_round *= 2
        return traversal.scored


def augment_to_equal_norm(vectors: np.ndarray) -> np.ndarray:
    """Append a dimension that brings every vector's norm up to the maximum norm."""
    sq_norms = squared_norms(vectors)
    return np.column_stack([vectors, np.sqrt(sq_norms.max() - sq_norms)])


class _TreeTraversal:
    """Best-first search state for a batch of queries against one tree."""

    def __init__(
        self,
        tree: MTree,
        queries: np.ndarray,
        top_k: TopKAccumulator,
        excluded_ids: np.ndarray | None,
    ):
        self._tree = tree
        self._leaders = top_k
        self._barred_ids = excluded_ids
        self.scored = 0
        queries = resize_vectors(queries, tree.vectors.shape[1])
        self._sphere = math.sqrt(squared_norms(tree.vectors).max())
        query_norms = np.sqrt(squared_norms(queries))
        self._stretch = self._sphere / np.maximum(query_norms, 1)
        # float64 products are much faster than int64, and exact as long as every sum fits in the 53-bit significand.
        dtype = np.float64 if self._sphere * query_norms.max() < 2**52 else np.int64
        self._queries = queries.astype(dtype)
        self._entries = tree.vectors[tree.members].astype(dtype)
        # Per query and queued page: a lower bound on the distance to its subtree, and the distance to its parent entry.
        self._queued = np.full((len(queries), len(tree.page_starts) - 1), np.inf)
        self._to_parent = np.zeros(self._queued.shape)
        self._queued[:, 0] = 0

    def open_best(self, n_pages: int) -> bool:
        """Visit each query's best ``n_pages`` pages that could still improve its top-k; return False if none remain."""
        search_radii = (
            self._distances(self._leaders.last_scores, self._stretch)
            + _TOLERANCE * self._sphere
        )
        self._queued[self._queued > search_radii[:, None]] = np.inf
        best_pages = np.argpartition(
            self._queued, min(n_pages, self._queued.shape[1]) - 1, axis=1
        )[:, :n_pages]
        query_idx, slots = np.nonzero(
            np.take_along_axis(self._queued, best_pages, axis=1) < np.inf
        )
        order = np.argsort(best_pages[query_idx, slots], kind="stable")
        query_idx, pages = query_idx[order], best_pages[query_idx, slots][order]
        self._queued[query_idx, pages] = np.inf
        for run in iter_runs(pages):
            self._open(
                pages[run.start], query_idx[run], search_radii[query_idx[run], None]
            )
        self._leaders.settle()
        return len(pages) > 0

    def _open(self, page: int, query_idx: np.ndarray, search_radii: np.ndarray) -> None:
        tree = self._tree
        span = slice(*self._tree.page_starts[page : page + 2])
        # Prune by the triangle inequality, using stored distances to the parent instead of reading entry vectors.
        d_query = self._to_parent[query_idx, page, None]
        d_entry = tree.parent_distances[span]
        radii = tree.radii[span]
        is_candidate = (d_entry + radii >= d_query - search_radii) & (
            d_entry - radii <= d_query + search_radii
        )
        scores = self._scores(
            self._queries[query_idx], self._entries[span], is_candidate
        )
        if tree.children[span.start] == LEAF:
            ids = tree.ids[tree.members[span]]
            if self._barred_ids is not None:
                is_candidate &= ids != self._barred_ids[query_idx, None]
            self._leaders.offer(query_idx, ids, scores, is_candidate)
        else:
            distances = self._distances(scores, self._stretch[query_idx, None])
            child_idx = np.ix_(query_idx, tree.children[span])
            self._queued[child_idx] = np.where(
                is_candidate, distances - tree.radii[span], np.inf
            )
            self._to_parent[child_idx] = distances

    def _scores(
        self, queries: np.ndarray, entries: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        if np.count_nonzero(mask) * _GATHER_COST > mask.size:
            self.scored += mask.size
            return (queries @ entries.T).astype(np.int64)
        (rows, columns), scores = np.nonzero(mask), np.zeros(mask.shape, np.int64)
        scores[rows, columns] = np.einsum("ij,ij->i", queries[rows], entries[columns])
        self.scored += len(rows)
        return scores

    def _distances(self, scores: np.ndarray, query_scale: np.ndarray) -> np.ndarray:
        return np.sqrt(2 * np.maximum(self._sphere**2 - scores * query_scale, 0))
