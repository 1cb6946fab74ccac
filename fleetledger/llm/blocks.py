"""Block nested-loop join of a set of query vectors with all rows of a table.

Both sides may be of any size, so neither is broadcast. They are packed into blocks of bounded size; a task buffers one
query block and streams its share of the table's blocks, one at a time. Pairs are never materialized as rows.
"""

import io
import math
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from fleetledger.llm.integer_vectors import quantize_column
from fleetledger.llm.tasks import make_batch_builder, named, group_by_partition_id
from fleetledger.operators.skew import get_shuffle_partitions
from fleetledger.storage.tables import replace_table
from fleetledger.storage.workspace import IntermediateStore

Arrays = Mapping[str, np.ndarray]

BLOCK_SCHEMA = "block int, arrays binary"

# Streamed blocks are small enough to benefit from CPU caches. Buffered blocks are larger, because the table is
# shuffled once per buffered block.
STREAMED_BLOCK_BYTES = 4 << 20
BUFFERED_BLOCK_BYTES = 32 << 20

# Small tables are split further than memory requires in order to use all cores, but not into blocks below this size.
_MIN_BLOCK_ROWS = 128

# The table is shuffled for this many buffered blocks at a time, which bounds the disk usage of a search.
_BUFFERED_BLOCKS_PER_PASS = 3


@dataclass(frozen=True)
class BlockTable:
    """A materialized table with one row of named NumPy arrays per block. Ids are below ``count`` and may have gaps."""

    table: DataFrame
    count: int


def prepare_vectors(
    rows: DataFrame,
    scale: float,
    id_column: str,
    vector_column: str,
    store: IntermediateStore,
    **extra_columns: Column,
) -> DataFrame:
    """Materialize id, quantized vector and ``extra_columns``, dropping rows with nulls and adding a unique serial."""
    selected = rows.select(
        named(id_column).cast("long"),
        quantize_column(named(vector_column), scale),
        *extra_columns.values(),
    )
    non_null = selected.toDF("id", "vector", *extra_columns).dropna()
    return store.table(non_null.withColumn("serial", monotonically_increasing_id()))


def pack_blocks(
    rows: DataFrame,
    build_block: Callable[[pa.Table], Arrays],
    materialize: Callable[[DataFrame], DataFrame],
    block_bytes: int,
    *,
    row_bytes: int = 32,
    spread: bool = False,
) -> BlockTable:
    """Hash-partition ``prepare_vectors`` output into blocks by serial, avoiding skew from ids, labels or duplicates.

    Row size is estimated as the longest vector plus ``row_bytes``. ``spread`` splits even small tables over all tasks.
    """
    num_rows, max_vector_bytes = rows.agg(
        F.count("*"), F.max(octet_length("vector"))
    ).first()
    num_blocks = max(
        math.ceil(num_rows * ((max_vector_bytes or 0) + row_bytes) / block_bytes), 1
    )
    if spread:
        num_blocks = max(
            num_blocks,
            min(get_shuffle_partitions(rows.sparkSession), num_rows // _MIN_BLOCK_ROWS),
        )
    build_batch = make_batch_builder(BLOCK_SCHEMA)

    def serialize_block(block: pa.Table) -> pa.Table:
        np.savez(buffer := io.BytesIO(), **build_block(block))
        return pa.Table.from_batches(
            [build_batch([block["block"][0].as_py()], [buffer.getvalue()])]
        )

    assigned = rows.withColumn(
        "block", pmod(xxhash64("serial"), lit(num_blocks)).cast("int")
    )
    return BlockTable(
        materialize(
            group_by_partition_id(assigned, "block", num_blocks).applyInArrow(
                serialize_block, BLOCK_SCHEMA
            )
        ),
        num_blocks,
    )


def _deserialize_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, bool, Arrays]]:
    for batch in batches:
        for tile, is_buffered, serialized in zip(
            batch["tile"], batch["is_held"], batch["arrays"], strict=True
        ):
            yield tile.as_py(), is_buffered.as_py(), dict(
                np.load(io.BytesIO(serialized.as_py()))
            )


def _replicate_blocks(blocks: DataFrame, num_partitions: int) -> DataFrame:
    """Replicate each block to every partition, in two stages so that no single task writes all the copies."""
    stride = math.isqrt(num_partitions)
    first_stage = blocks.selectExpr(
        "*", f"explode(sequence(0, {num_partitions - 1}, {stride})) AS lane"
    )
    first_stage = first_stage.repartitionById(
        math.ceil(num_partitions / stride), expr(f"int(lane DIV {stride})")
    )
    return first_stage.withColumn(
        "lane",
        expr(f"explode(sequence(lane, least(lane + {stride}, {num_partitions}) - 1))"),
    )


def cross_join_blocks(
    buffered: BlockTable,
    streamed: BlockTable,
    scan: Callable[[Arrays, Iterator[Arrays]], Iterator[Sequence]],
    schema: str,
    merge: Callable[[DataFrame], DataFrame],
    store: IntermediateStore,
) -> DataFrame:
    """Run ``scan`` on each buffered block against each partition of streamed blocks, and ``merge`` the results.

    Each streamed block is in exactly one partition (the ``lane`` column), with at most one per shuffle partition.
    ``scan`` yields an array per column of ``schema``, and ``merge`` receives the rows of all partitions for a few
    buffered blocks at a time.
    """
    spark = buffered.table.sparkSession
    build_batch = make_batch_builder(schema)
    num_partitions = min(streamed.count, get_shuffle_partitions(spark))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tile in groupby(_deserialize_blocks(batches), itemgetter(0)):
            _, is_buffered, arrays = next(tile)
            if is_buffered:
                yield from (
                    build_batch(*columns)
                    for columns in scan(arrays, map(itemgetter(2), tile))
                )

    folder = f"{store.folder}/{uuid.uuid4().hex}"
    for first_block in range(0, buffered.count, _BUFFERED_BLOCKS_PER_PASS):
        num_buffered = min(_BUFFERED_BLOCKS_PER_PASS, buffered.count - first_block)
        buffered_blocks = buffered.table.filter(
            col("block").between(first_block, first_block + num_buffered - 1)
        )
        buffered_blocks = _replicate_blocks(
            buffered_blocks.selectExpr(
                f"block - {first_block} AS holder", "true AS is_held", "arrays"
            ),
            num_partitions,
        )
        streamed_blocks = streamed.table.selectExpr(
            f"explode(sequence(0, {num_buffered - 1})) AS holder",
            "false AS is_held",
            "arrays",
            f"block % {num_partitions} AS lane",
        )
        tiles = buffered_blocks.union(streamed_blocks).selectExpr(
            f"holder * {num_partitions} + lane AS tile", "is_held", "arrays"
        )
        tiles = tiles.repartitionById(
            num_buffered * num_partitions, "tile"
        ).sortWithinPartitions("tile", desc("is_held"))
        merged = replace_table(
            merge(tiles.mapInArrow(scan_partition, schema)), f"{folder}/{first_block}"
        )
    return spark.read.schema(merged.schema).parquet(folder, recursiveFileLookup=True)
