"""Group near-duplicate embeddings by cosine similarity using locality-sensitive hashing (LSH)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, monotonically_increasing_id

from fleetledger.llm.arrays import chunk_by_size, run_starts, mix64
from fleetledger.llm.collisions import find_colliding_entries
from fleetledger.llm.components import EDGE_SCHEMA, to_star_edges, connected_components
from fleetledger.llm.tasks import named
from fleetledger.llm.tiles import (
    compare_tiles,
    deduplicate_pairs,
    make_payload_loader,
    build_pivot_tiles,
    build_remaining_tiles,
    find_shared_buckets,
    tile_bounds,
    iter_tile_pairs,
)
from fleetledger.operators.frames import summarize
from fleetledger.operators.skew import lookup_join
from fleetledger.storage.workspace import IntermediateStore, stage_as_parquet, workbench

# Quantization step, as a multiple of the maximum distance between linked vectors.
_STEP_DISTANCES = 6

# Cost of fetching and comparing one pair of vectors, relative to one index entry.
_PAIR_COST = 30
_MAX_PROJECTIONS = 48
_VALUES_PER_BATCH = 1 << 18
_ENTRIES_PER_BATCH = 1 << 19

# Margin in radians subtracted from the clique radius, so rounding cannot put a pair below the threshold.
_CLIQUE_MARGIN = 1e-6

# A bucket is oversized if its size exceeds the tile side length divided by this value.
_CLUSTERS_PER_TILE = 8

_EDGE_SUMMARY_SCHEMA = "node long, root long, links long"


def collision_probability(distance: float, step: float) -> float:
    """Return one quantized Gaussian projection's collision probability at ``distance`` (Datar et al., 2004)."""
    ratio = step / distance
    return (
        math.erf(ratio / math.sqrt(2))
        + math.expm1(-(ratio**2) / 2) * math.sqrt(2 / math.pi) / ratio
    )


def _group_by_dimension(
    batch: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield the rows, rescaled vectors and their L2 norms for each distinct vector dimension."""
    dimensions = pc.list_value_length(batch["vector"]).to_numpy()
    for dimension in np.unique(dimensions):
        rows = batch.filter(dimensions == dimension)
        vectors = (
            pc.list_flatten(rows["vector"])
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, dimension)
        )
        # Scaling by a power of two preserves cosine similarity and prevents overflow or underflow when squaring.
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        yield rows, vectors, np.linalg.norm(vectors, axis=1)


def _filter_pairs_by_cosine(
    cosine: float,
    vectors: np.ndarray,
    norms: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    is_similar = (
        np.einsum("ij,ij->i", vectors[left], vectors[right])
        / (norms[left] * norms[right])
        >= cosine
    )
    return left[is_similar], right[is_similar]


@dataclass(frozen=True)
class StableHash:
    """P-stable LSH with ``tables`` hash functions of ``projections`` Gaussian projections quantized by ``step``."""

    step: float
    projections: int
    tables: int
    seed: int

    @classmethod
    def tuned(
        cls, sample: pa.Table, count: int, threshold: float, miss: float, seed: int
    ) -> "StableHash":
        """Return the lowest-cost index for ``count`` vectors distributed like ``sample``.

        The false-negative rate for a pair at the threshold is at most ``miss``.
        """
        distance = math.sqrt(2 - 2 * threshold)
        step = _STEP_DISTANCES * distance
        bins = np.linspace(-1, threshold, 201)
        unlinked_hist = np.zeros(len(bins) - 1)
        for _, vectors, norms in _group_by_dimension(sample):
            unlinked_hist += (
                np.histogram(vectors @ vectors.T / np.outer(norms, norms), bins)[0]
                / len(sample) ** 2
            )
        collision_probs = np.array(
            [
                collision_probability(math.sqrt(2 - 2 * cosine), step)
                for cosine in bins[1:]
            ]
        )
        projections = np.arange(1, _MAX_PROJECTIONS + 1)
        tables = np.ceil(
            math.log(miss)
            / np.log1p(-(collision_probability(distance, step) ** projections))
        )
        false_positives = (
            count * collision_probs ** projections[:, None] @ unlinked_hist
        )
        best = np.argmin(tables * (1 + _PAIR_COST * false_positives))
        return cls(step, int(projections[best]), int(tables[best]), seed)

    def buckets(self, vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in each table. A bucket id modulo the table count is its table index."""
        rng = np.random.default_rng([self.seed, vectors.shape[1]])
        width = self.tables * self.projections
        # Integer-valued products are exact, so bucket assignment is deterministic across batches and machines.
        directions = np.rint(rng.standard_normal((vectors.shape[1], width)) * 2**12)
        scaled_vectors = np.rint(vectors / norms[:, None] * 2**20)
        step = self.step * 2**32
        shifts = rng.uniform(0, step, width)
        coeffs = rng.integers(2**64, size=width, dtype=np.uint64)
        coeffs = coeffs.reshape(self.tables, -1)
        keys = np.empty((len(vectors), self.tables), np.uint64)
        # Reuse two buffers across batches: reallocating them would cost more than the arithmetic.
        batch_size = max(_VALUES_PER_BATCH // width, 1)
        buffers = np.empty((batch_size, width)), np.empty((batch_size, width), np.int64)
        for start in range(0, len(vectors), batch_size):
            chunk = slice(start, start + batch_size)
            projected, cells = (buffer[: len(vectors) - start] for buffer in buffers)
            np.matmul(scaled_vectors[chunk], directions, out=projected)
            projected += shifts
            projected /= step
            np.floor(projected, out=cells, casting="unsafe")
            np.einsum(
                "vtp,tp->vt",
                cells.view(np.uint64).reshape(-1, *coeffs.shape),
                coeffs,
                out=keys[chunk],
            )
        keys = 2 * keys + coeffs.sum(axis=1)
        return (mix64(keys) >> 2).view(
            np.int64
        ) // self.tables * self.tables + np.arange(self.tables)


def _index_entries(
    index: StableHash, nodes: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for chunk in chunk_by_size(np.full(len(nodes), index.tables), _ENTRIES_PER_BATCH):
        for rows, vectors, norms in _group_by_dimension(nodes[chunk]):
            yield index.buckets(vectors, norms).ravel(), np.repeat(
                rows["node"].to_numpy(), index.tables
            )


def _find_pivot_edges(
    cosine: float, tiles: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for rows, vectors, norms in _group_by_dimension(tiles):
        nodes = rows["node"].to_numpy()
        for pairs in iter_tile_pairs(rows):
            pivots, members = _filter_pairs_by_cosine(cosine, vectors, norms, *pairs)
            yield nodes[members], nodes[pivots]


class _EdgeSummary:
    """Accumulates per-node link counts and edges between cliques for a batch of rows."""

    def __init__(self, rows: pa.RecordBatch):
        self._nodes, self._cliques, self._copies = (
            rows[name].to_numpy() for name in ("node", "clique", "copies")
        )
        self._links = np.zeros(len(rows), np.int64)
        self._connected = np.empty((2, 0), np.int64)

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        if len(left):
            np.add.at(self._links, left, self._copies[right])
            np.add.at(self._links, right, self._copies[left])
            self._connected = to_star_edges(
                *map(
                    np.append,
                    self._connected,
                    (self._cliques[left], self._cliques[right]),
                )
            )

    def __iter__(self) -> Iterator[tuple]:
        linked = np.flatnonzero(self._links)
        yield self._nodes[linked], [None] * len(linked), self._links[linked]
        yield *self._connected, [None] * len(self._connected[0])


def _find_bucket_edges(
    index: StableHash, threshold: float, tiles: pa.RecordBatch
) -> Iterator[tuple]:
    for rows, vectors, norms in _group_by_dimension(tiles):
        tables = rows["bucket"].to_numpy() % index.tables
        summary = _EdgeSummary(rows)
        keys = np.empty((index.tables, len(rows)), np.int64)
        is_hashed = np.zeros(len(rows), bool)
        for pairs in iter_tile_pairs(rows):
            # Most candidates are false positives. Rehash only linked pairs to check for collisions in earlier tables.
            linked = np.stack(
                _filter_pairs_by_cosine(threshold, vectors, norms, *pairs)
            )
            if len(unhashed := np.unique(linked[~is_hashed[linked]])):
                keys[:, unhashed], is_hashed[unhashed] = (
                    index.buckets(vectors[unhashed], norms[unhashed]).T,
                    True,
                )
            summary.add(*deduplicate_pairs(keys, tables, *linked))
        yield from summary


def _find_cluster_edges(threshold: float, tiles: pa.RecordBatch) -> Iterator[tuple]:
    """Find edges within clusters. Their tiles are dense, so each is compared with one matrix product."""
    for start, end in pairwise(tile_bounds(tiles)):
        for rows, vectors, norms in _group_by_dimension(tiles[start:end]):
            split = np.count_nonzero(rows["side"].to_numpy() == 0)
            cliques = rows["clique"].to_numpy()
            on_diagonal = rows["row"][0] == rows["col"][0]
            lhs = slice(0, split)
            rhs = slice(0 if on_diagonal else split, None)
            is_similar = (
                vectors[lhs] @ vectors[rhs].T / np.outer(norms[lhs], norms[rhs])
                >= threshold
            )
            is_similar &= cliques[lhs, None] != cliques[rhs]
            left, right = np.nonzero(np.triu(is_similar) if on_diagonal else is_similar)
            summary = _EdgeSummary(rows)
            summary.add(left, rhs.start + right)
            yield from summary


def _sum_unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, vectors, norms in (
        group
        for batch in batches
        for group in _group_by_dimension(batch.sort_by("crowd"))
    ):
        clusters = rows["crowd"].to_numpy()
        dimension = vectors.shape[1]
        starts = run_starts(clusters)
        totals = np.add.reduceat(vectors / norms[:, None], starts).ravel()
        axes = np.tile(np.arange(dimension), len(starts))
        yield pa.record_batch(
            {
                "crowd": np.repeat(clusters[starts], dimension),
                "axis": axes,
                "total": totals,
            }
        )


def _check_near_centroids(
    cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, vectors, norms in (
        group for batch in batches for group in _group_by_dimension(batch)
    ):
        centroids = pc.list_flatten(rows["centre"]).to_numpy().reshape(vectors.shape)
        is_central = np.einsum(
            "ij,ij->i", vectors, centroids
        ) > cosine * norms * np.linalg.norm(centroids, axis=1)
        yield rows.select(["node", "crowd"]).append_column(
            "central", pa.array(is_central)
        )


def _assign_clusters(
    members: DataFrame, nodes: DataFrame, cosine: float, store: IntermediateStore
) -> DataFrame:
    """Return each member's cluster (``crowd``, its smallest pivot) and whether it is near the cluster's centroid."""
    assignments = summarize(members, ["node"], crowd="min(pivot)")
    assignments = store.table(assignments.join(nodes.select("node", "vector"), "node"))
    totals = assignments.mapInArrow(
        _sum_unit_vectors, "crowd long, axis long, total double"
    )
    totals = summarize(totals, ["crowd", "axis"], total="sum(total)")
    centroids = store.table(
        summarize(
            totals,
            ["crowd"],
            centre="sort_array(collect_list(struct(axis, total))).total",
        )
    )
    joined = lookup_join(assignments, centroids, ["crowd"])
    return store.table(
        joined.mapInArrow(
            partial(_check_near_centroids, cosine),
            "node long, crowd long, central boolean",
        )
    )


def _assign_components(
    nodes: DataFrame,
    count: int,
    index: StableHash,
    threshold: float,
    tile_rows: int,
    store: IntermediateStore,
) -> DataFrame:
    """Compute n_links and component_id for the ``count`` distinct vectors."""
    entries = find_colliding_entries(
        nodes.select("node", "vector"),
        partial(_index_entries, index),
        count * index.tables,
    )
    members = find_shared_buckets(
        store.table(entries).withColumn("weight", lit(1)), store
    )
    join_payloads = make_payload_loader(members, store)
    payloads = nodes.select("node", "vector", "copies")
    clique_cosine = math.cos(max(math.acos(threshold) / 2 - _CLIQUE_MARGIN, 0))
    # A vector near a pivot collides with it in many tables, so defer single collisions to the second pass.
    pivot_tiles = join_payloads(build_pivot_tiles(members, least_meetings=2), payloads)
    pivot_edges = compare_tiles(
        pivot_tiles, partial(_find_pivot_edges, clique_cosine), EDGE_SCHEMA
    )
    cliques = store.table(summarize(pivot_edges, ["node"], root="min(root)"))

    find_edges = partial(_find_bucket_edges, index, threshold)
    oversized = members.filter(col("size") > max(tile_rows // _CLUSTERS_PER_TILE, 2))
    if oversized.isEmpty():
        bucket_tiles = build_remaining_tiles(
            members, cliques, tile_rows, store
        ).withColumn("clique", col("family"))
        summary = compare_tiles(
            join_payloads(bucket_tiles, payloads), find_edges, _EDGE_SUMMARY_SCHEMA
        )
    else:
        # A large cluster collides in nearly every table. Treat it as one family in the buckets and search it only once.
        clusters = _assign_clusters(oversized, nodes, clique_cosine, store)
        labeled = cliques.join(clusters, "node", "full").withColumn(
            "root", coalesce("root", "node")
        )
        clique = (
            "IF(crowd IS NULL, root, xxhash64(crowd, IF(central, -1L, root))) AS root"
        )
        labeled = store.table(
            labeled.selectExpr(
                "node", clique, "IF(crowd IS NULL, root, xxhash64(crowd)) AS family"
            )
        )
        cliques = labeled.select("node", "root")
        families = labeled.selectExpr("node", "family AS root")
        payloads = (
            payloads.join(cliques, "node", "left")
            .withColumn("clique", coalesce("root", "node"))
            .drop("root")
        )
        bucket_tiles = join_payloads(
            build_remaining_tiles(members, families, tile_rows, store), payloads
        )
        cluster_tiles = build_remaining_tiles(
            clusters.selectExpr("crowd AS bucket", "node", "1 AS weight"),
            cliques,
            tile_rows,
            store,
        )
        summary = compare_tiles(bucket_tiles, find_edges, _EDGE_SUMMARY_SCHEMA).union(
            compare_tiles(
                join_payloads(cluster_tiles, payloads),
                partial(_find_cluster_edges, threshold),
                _EDGE_SUMMARY_SCHEMA,
            )
        )
    summary = store.table(summary)
    external_links = summarize(
        summary.filter("root IS NULL"), ["node"], outside="sum(links)"
    )
    roots = connected_components(
        summary.filter("root IS NOT NULL").drop("links"), store
    ).toDF("clique", "root")

    labeled = (
        nodes.drop("vector")
        .join(cliques, "node", "left")
        .join(external_links, "node", "left")
    )
    labeled = store.table(
        labeled.withColumn("clique", coalesce("root", "node")).drop("root")
    )
    totals = summarize(
        labeled, ["clique"], size="sum(copies)", first_id="min(first_id)"
    ).join(roots, "clique", "left")
    totals = store.table(totals.withColumn("root", coalesce("root", "clique")))
    component_ids = store.table(
        summarize(totals, ["root"], component_id="min(first_id)", cliques="count(*)")
    )
    totals = store.table(
        lookup_join(totals, component_ids, ["root"], counted="cliques").drop("first_id")
    )
    return lookup_join(labeled, totals, ["clique"], counted="size").selectExpr(
        "digest", "copies", "size - 1 + coalesce(outside, 0) AS n_links", "component_id"
    )


def similar_vector_groups(
    vectors: DataFrame,
    threshold: float = 0.95,
    *,
    miss: float = 1e-3,
    tuning_rows: int = 1024,
    tile_rows: int = 1024,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Link vectors with cosine similarity of at least ``threshold`` and group them into connected components.

    Normalized vectors are bucketed with Euclidean p-stable LSH, using enough tables to limit the false-negative rate at
    the threshold to ``miss``; the rate is much lower for closer pairs. The number of projections, which affects only
    cost, is tuned on a sample of ``tuning_rows`` vectors. Cosine similarity is verified in double precision.

    Identical vectors are deduplicated first. Vectors within half the threshold angle of the same pivot, or of a large
    cluster's centroid, form a clique, so their links are counted without pairwise comparison. All other pairs in a
    bucket are compared in tiles of about ``tile_rows`` vectors per side.

    Returns one row per input row with the id, n_links (the number of other rows directly linked), component_id (the
    smallest id in the component) and kept (whether the id equals component_id).

    Null, empty and zero vectors, and those with null or non-finite elements, have no links. Vectors of different
    dimensions are never linked. Each row counts as a separate vector even if its id is duplicated or null; null ids are
    ignored when choosing component_id. Other columns are ignored, and empty input produces an empty result.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must be between 0 and 1")
    df = vectors.select(named(id_column).cast("long"), named(vector_column)).toDF(
        "id", "vector"
    )
    is_valid = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    digest = "struct(xxhash64(size(vector), vector) AS high, xxhash64(-size(vector), vector) AS low)"
    df = df.withColumn("digest", expr(f"IF({is_valid}, {digest}, NULL)"))
    with workbench(vectors.sparkSession) as store:
        aggregations = {
            "vector": "first(vector)",
            "copies": "count(*)",
            "first_id": "min(id)",
        }
        nodes = summarize(df.filter("digest IS NOT NULL"), ["digest"], **aggregations)
        nodes = store.table(nodes.withColumn("node", monotonically_increasing_id()))
        count = nodes.count()
        sample = (
            nodes.filter(f"pmod(digest.low, {max(count, 1)}) < {tuning_rows}")
            .orderBy("digest")
            .limit(tuning_rows)
        )
        index = StableHash.tuned(
            sample.select("vector").toArrow(), count, threshold, miss, seed
        )

        components = store.table(
            _assign_components(nodes, count, index, threshold, tile_rows, store)
        )
        valid_df = lookup_join(
            df.filter("digest IS NOT NULL").drop("vector"),
            components,
            ["digest"],
            counted="copies",
        )
        invalid_df = df.filter("digest IS NULL").selectExpr(
            "id", "0L AS n_links", "id AS component_id"
        )
        groups = (
            valid_df.select(*invalid_df.columns)
            .union(invalid_df)
            .withColumn("kept", expr("id <=> component_id"))
        )
        return stage_as_parquet(groups.withColumnRenamed("id", id_column))
