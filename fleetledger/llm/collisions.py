"""Find the few entries of a hash index that share a bucket with another entry.

A multi-table index has a hundred entries per item, and nearly all of them are in singleton buckets. Entries are
shuffled in packed bundles, and only colliding ones are materialized as rows.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetledger.llm.arrays import run_starts, mix64
from fleetledger.llm.post import BUNDLE_SCHEMA, Letters, Post, delivered
from fleetledger.llm.tasks import make_batch_builder, group_by_partition_id

_ENTRY_SCHEMA = "bucket long, node long"

# A packed entry is three 64-bit integers: its bucket, its node, and whether it is already known to collide.
_PACKED_ENTRY_DTYPE = np.dtype(("<i8", 3))


def _find_local_collisions(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the entries that collide within ``buckets``, and the index of one representative per bucket."""
    order = np.argsort(buckets, kind="stable")
    starts = run_starts(buckets[order])
    sizes = np.diff(starts, append=len(buckets))
    collides = np.empty(len(buckets), bool)
    collides[order] = np.repeat(sizes > 1, sizes)
    return collides, order[starts]


def partition_entries(
    buckets: np.ndarray, nodes: np.ndarray, num_shards: int
) -> Letters:
    """Partition entries (bucket, node, collision flag) into one message per shard.

    Only one representative per bucket goes to the bucket's shard, to detect collisions across batches. The rest are
    already known to collide and can go to any shard, which spreads a hot bucket over all of them.
    """
    collides, representatives = _find_local_collisions(buckets)
    partition_keys = mix64(nodes.view(np.uint64)) ^ buckets.view(np.uint64)
    partition_keys[representatives] = buckets.view(np.uint64)[representatives]
    shard_ids = (mix64(partition_keys) % num_shards).astype(
        np.min_scalar_type(num_shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    # No responses are sent, so the sender id only needs to distribute batches across the relays.
    sender = int(np.bitwise_xor.reduce(partition_keys)) % num_shards
    return Letters.of(
        sender,
        shard_ids[order],
        np.stack([buckets[order], nodes[order], collides[order]], axis=1),
    )


def find_colliding_entries(
    items: DataFrame,
    generate_entries: Callable[
        [pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray]]
    ],
    total_entries: int,
    entries_per_shard: int = 1 << 18,
) -> DataFrame:
    """Return the entries (bucket, node) that share a bucket, among those ``generate_entries`` yields for all batches.

    The result is exact. ``total_entries`` and ``entries_per_shard`` only control how many entries a task holds at once.
    """
    num_shards = max(math.ceil(total_entries / entries_per_shard), 1)
    router = Post.between(num_shards)
    build_batch = make_batch_builder(_ENTRY_SCHEMA)

    def route_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for buckets, nodes in generate_entries(batch):
                yield from router.dispatch(
                    partition_entries(buckets, nodes, num_shards)
                ).to_batches()

    def filter_collisions(bundles: pa.Table) -> pa.Table:
        buckets, nodes, collision_flags = Letters.unbundled(
            bundles, _PACKED_ENTRY_DTYPE
        ).entries.T
        collides = _find_local_collisions(buckets)[0] | (collision_flags != 0)
        return pa.Table.from_batches([build_batch(buckets[collides], nodes[collides])])

    bundles = delivered(
        items.mapInArrow(route_entries, BUNDLE_SCHEMA), router, _PACKED_ENTRY_DTYPE
    )
    return group_by_partition_id(bundles, "stop", num_shards).applyInArrow(
        filter_collisions, _ENTRY_SCHEMA
    )
