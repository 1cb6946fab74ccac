"""Connected components of a graph given as an edge list."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from fleetledger.llm.tasks import make_batch_builder
from fleetledger.operators.skew import lookup_join
from fleetledger.storage.workspace import IntermediateStore

EDGE_SCHEMA = "node long, root long"


def to_star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each component to a star, with one edge from every other node to the component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[leaves], nodes[roots[leaves]]


def _merge_within_partitions(edges: DataFrame, flush_threshold: int) -> DataFrame:
    build_batch = make_batch_builder(EDGE_SCHEMA)

    def merge_batches(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        return build_batch(
            *to_star_edges(
                *(column.to_numpy() for column in pa.concat_batches(buffer).columns)
            )
        )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_edges = [], 0
        for batch in batches:
            buffer.append(batch)
            num_edges += len(batch)
            if num_edges >= flush_threshold:
                yield merge_batches(buffer)
                buffer, num_edges = [], 0
        if buffer:
            yield merge_batches(buffer)

    return edges.mapInArrow(merge_partition, EDGE_SCHEMA)


def connected_components(
    edges: DataFrame, store: IntermediateStore, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Given edges (node, root), return one row (node, root) mapping each non-root node to its component's smallest.

    Each iteration first merges edges locally, up to ``edges_per_task`` at a time. Every node then keeps only its
    smallest neighbour, reattaches the others to it, and jumps to that neighbour's parent. Path lengths halve in each
    iteration, the edge count never grows, and no task needs all edges of a node or of a component.
    """
    while True:
        edges = store.table(edges)
        num_tasks = max(1, math.ceil(edges.count() / edges_per_task))
        star_edges = store.table(
            _merge_within_partitions(edges.coalesce(num_tasks), edges_per_task)
        )
        if num_tasks == 1:
            return star_edges
        parents = store.table(
            star_edges.groupBy("node").agg(F.min("root").alias("parent"))
        )
        grandparents = parents.selectExpr("node AS root", "parent AS beyond")
        jumps = lookup_join(
            star_edges.join(parents, "node"),
            grandparents,
            ["root"],
            "left",
            count_in=star_edges,
        )
        jumps = store.table(jumps.withColumn("beyond", coalesce("beyond", "root")))
        edges = jumps.selectExpr(
            "IF(root = parent, node, parent) AS node", "beyond AS root"
        )
        edges = edges.filter("node != root").distinct()
        if jumps.filter("root != parent OR root != beyond").isEmpty():
            return store.table(edges)
