"""Compare the members of hash buckets without materializing a row per pair.

Near-duplicate searches hash each item (a *node*) into many buckets, and groups of duplicates make some buckets very
large. Buckets are searched in two passes:

1. Compare every member with its bucket's smallest node, the *pivot*. This takes linear time and assigns most of each
   duplicate group to one *family*, whose members do not need to be compared with each other.
2. In buckets that still contain multiple families, exhaustively compare all pairs from different families.

Both passes partition the work into *tiles* of bounded weight. A tile is a set of rows (bucket, row, col, side, node,
family) representing the cross product of its side 0 and side 1 nodes or, if row equals col, all pairs of its nodes.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from fleetledger.llm.arrays import chunk_by_size, concat_ranges, run_starts
from fleetledger.llm.tasks import make_batch_builder
from fleetledger.operators.frames import summarize
from fleetledger.operators.skew import get_hot_key_threshold, lookup_join, salted_join
from fleetledger.storage.workspace import IntermediateStore

TILE_KEY = ["bucket", "row", "col"]
TILE_COLUMNS = [*TILE_KEY, "side", "node", "family"]
TILE_SCHEMA = "bucket long, row long, col long, side int, node long, family long"

_PAIRS_PER_BATCH = 8192

# Target member weight per pivot tile. The pivot is replicated to each tile.
_PIVOT_TILE_WEIGHT = 32


def find_shared_buckets(entries: DataFrame, store: IntermediateStore) -> DataFrame:
    """Return the entries (bucket, node, weight) of multi-entry buckets, with each bucket's pivot, size and load."""
    buckets = summarize(
        entries, ["bucket"], pivot="min(node)", size="count(*)", load="sum(weight)"
    )
    return store.table(
        lookup_join(
            entries, store.table(buckets.filter("size > 1")), ["bucket"], counted="size"
        )
    )


def build_pivot_tiles(members: DataFrame, least_meetings: int = 1) -> DataFrame:
    """Build tiles that pair each node once with each pivot it collides with at least ``least_meetings`` times.

    Each node is treated as its own family.
    """
    aggregations = {"home": "max(struct(load, bucket))", "meetings": "count(*)"}
    pairs = summarize(
        members.filter("node != pivot"), ["node", "pivot"], **aggregations
    )
    tiles = pairs.filter(F.col("meetings") >= least_meetings).selectExpr(
        "home.bucket",
        "-1L AS row",
        f"pmod(xxhash64(node), ceil(home.load / {_PIVOT_TILE_WEIGHT})) AS col",
        "posexplode(array(pivot, node)) AS (side, node)",
    )
    return tiles.distinct().withColumn("family", F.col("node"))


def find_oversized_buckets(
    members: DataFrame, families: DataFrame, max_weight: int
) -> DataFrame:
    """Return (bucket, load) for buckets whose total weight outside the heaviest family exceeds ``max_weight``."""
    labeled = members.filter(F.col("load") > max_weight).join(families, "node", "left")
    family_loads = summarize(
        labeled, ["bucket", coalesce("root", "node")], load="sum(weight)"
    )
    buckets = summarize(
        family_loads, ["bucket"], strays="sum(load) - max(load)", load="sum(load)"
    )
    return buckets.filter(F.col("strays") > max_weight).drop("strays")


def build_remaining_tiles(
    members: DataFrame, families: DataFrame, tile_weight: int, store: IntermediateStore
) -> DataFrame:
    """Build tiles that cover every pair of members from different families, once per bucket.

    ``families`` has columns (node, root); a missing node is its own root. A bucket's heaviest family is its core. Core
    and non-core (stray) members are split separately into chunks of ``tile_weight``, and no tile pairs two core chunks.
    """
    labeled = members.join(families, "node", "left")
    labeled = store.table(
        labeled.selectExpr("bucket", "node", "weight", "coalesce(root, node) AS family")
    )
    family_loads = summarize(labeled, ["bucket", "family"], load="sum(weight)")
    stats = summarize(
        family_loads,
        ["bucket"],
        families="count(*)",
        load="sum(load)",
        core="max(struct(load, family))",
    )
    layout = stats.filter("families > 1").selectExpr(
        "bucket",
        "families",
        "load",
        "core.family AS core",
        f"ceil((load - core.load) / {tile_weight}) AS stray_chunks",
        f"ceil(core.load / {tile_weight}) AS core_chunks",
    )
    chunk = "IF(family = core, stray_chunks + pmod(xxhash64(node), core_chunks), pmod(xxhash64(node), stray_chunks))"
    core_targets = "sequence(0L, stray_chunks - 1)"
    non_core_targets = (
        "sequence(IF(families = 2, stray_chunks, 0L), stray_chunks + core_chunks - 1)"
    )
    replicated = lookup_join(
        labeled, store.table(layout), ["bucket"], counted="load"
    ).selectExpr(
        "bucket",
        "node",
        "family",
        f"{chunk} AS own",
        f"explode(IF(family = core, {core_targets}, {non_core_targets})) AS other",
    )
    tile_coords = ["least(own, other) AS row", "greatest(own, other) AS col"]
    return replicated.selectExpr(
        "bucket", *tile_coords, "int(own > other) AS side", "node", "family"
    )


def tile_bounds(tiles: pa.RecordBatch) -> np.ndarray:
    """Return the start offset of each tile in the batch, followed by the total row count."""
    return np.append(
        run_starts(*(tiles[name].to_numpy() for name in TILE_KEY)), len(tiles)
    )


def make_payload_loader(
    members: DataFrame, store: IntermediateStore
) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Return a function that joins these members' tiles to a payload table on ``node``.

    The pivot of a very large bucket appears in many tiles and becomes a hot key. If one exists, the join is salted.
    """
    if members.filter(
        F.col("load") > get_hot_key_threshold(members.sparkSession)
    ).isEmpty():
        return lambda tiles, payloads: tiles.join(payloads, "node")
    return lambda tiles, payloads: salted_join(
        store.table(tiles), payloads, ["node"], ", ".join(TILE_KEY)
    )


def compare_tiles(
    tiles: DataFrame,
    compare: Callable[[pa.RecordBatch], Iterator[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to batches of complete tiles and return its output as a DataFrame."""
    build_batch = make_batch_builder(schema)

    def align_to_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            last_tile_start = tile_bounds(batch)[-2]
            pending = [batch[last_tile_start:]]
            if last_tile_start:
                yield batch[:last_tile_start]
        yield from pending

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            build_batch(*columns)
            for batch in align_to_tiles(batches)
            for columns in compare(batch)
        )

    return (
        tiles.repartition(*TILE_KEY)
        .sortWithinPartitions(*TILE_KEY, "side")
        .mapInArrow(map_batches, schema)
    )


def iter_tile_pairs(tiles: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of each tile's cross-family pairs in bounded batches."""
    row, col, side, family = (
        tiles[name].to_numpy() for name in ("row", "col", "side", "family")
    )
    bounds = tile_bounds(tiles)
    indices = np.arange(len(tiles))
    ends = np.repeat(bounds[1:], np.diff(bounds))
    side1_starts = ends - np.repeat(np.add.reduceat(side, bounds[:-1]), np.diff(bounds))
    right_starts = np.where(row == col, indices + 1, side1_starts)
    num_pairs = np.where(side == 0, ends - right_starts, 0)
    for chunk in chunk_by_size(num_pairs, _PAIRS_PER_BATCH):
        left = np.repeat(indices[chunk], num_pairs[chunk])
        right = concat_ranges(right_starts[chunk], num_pairs[chunk])
        is_cross_family = family[left] != family[right]
        yield left[is_cross_family], right[is_cross_family]


def deduplicate_pairs(
    keys: np.ndarray, tables: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that share a bucket in an earlier table, so each pair is emitted by exactly one tile.

    ``keys[t, r]`` is the bucket of row ``r`` in table ``t``, and ``tables[r]`` is the table of the row's tile.
    """
    pending = np.arange(len(left))
    is_first = np.ones(len(left), bool)
    for table, buckets in enumerate(keys):
        pending = pending[tables[left[pending]] > table]
        if not len(pending):
            break
        collides = buckets[left[pending]] == buckets[right[pending]]
        is_first[pending[collides]] = False
        pending = pending[~collides]
    return left[is_first], right[is_first]
