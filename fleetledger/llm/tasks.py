"""Chunk and shard text so NumPy code runs in bounded memory, regardless of Spark's batch and group sizes."""

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetledger.llm.arrays import chunk_by_size
from fleetledger.operators.skew import get_shuffle_partitions
from fleetledger.storage.workspace import stage_as_parquet

_CHUNK_BYTES = 1 << 20

# Per-row overhead added to the text size, so empty texts still count toward chunk and shard limits.
_ROW_BYTES = 256


def named(name: str) -> Column:
    """Return the column with this exact name, escaping any special characters."""
    return col("`" + name.replace("`", "``") + "`")


def temp_column_name() -> str:
    """Return a unique name for a temporary column."""
    return f"_{uuid.uuid4().hex}"


def make_batch_builder(schema: str) -> Callable[..., pa.RecordBatch]:
    """Return an executor-side function that builds a batch with this Spark schema from one array or list per column."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_batch(*columns: Sequence) -> pa.RecordBatch:
        arrays = [
            pa.array(column, field.type)
            for column, field in zip(columns, arrow_schema, strict=True)
        ]
        return pa.record_batch(arrays, arrow_schema)

    return build_batch


def chunk_texts(texts: pa.Array | pa.ChunkedArray) -> Iterator[slice]:
    """Yield slices of whole texts totaling about 1 MB, so per-word arrays fit in the CPU cache."""
    return chunk_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, _CHUNK_BYTES
    )


def annotate(
    df: DataFrame, text: Column, func: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to the text, replacing columns with the same names."""
    build_batch = make_batch_builder(schema)

    @arrow_udf(schema)
    def annotate_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                build_batch(*func(texts[chunk])).to_struct_array()
                for chunk in chunk_texts(texts)
            ]
        )

    # Mark the UDF nondeterministic, or the optimizer evaluates it a second time for a filter on its result.
    temp_column = temp_column_name()
    df = df.withColumn(
        temp_column, annotate_udf.asNondeterministic()(text.cast("string"))
    )
    return df.withColumns(
        {name: named(temp_column)[name] for name in annotate_udf.returnType.names}
    ).drop(temp_column)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Map chunks of ``df``, which must have a ``text`` column. ``func`` returns one array per output column."""
    build_batch = make_batch_builder(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            build_batch(*func(batch[chunk]))
            for batch in batches
            for chunk in chunk_texts(batch["text"])
        )

    return df.mapInArrow(map_batches, schema)


def group_by_partition_id(df: DataFrame, id_column: str, count: int) -> GroupedData:
    """Group by a column of ids below ``count``, assigning groups to partitions round-robin to avoid hash skew."""
    return df.repartitionById(
        min(count, get_shuffle_partitions(df.sparkSession)), id_column
    ).groupBy(id_column)


@dataclass(frozen=True)
class Shards:
    """A corpus split into ``count`` shards of similar size. The ``shard`` column of ``rows`` holds the shard id."""

    rows: DataFrame
    count: int

    def grouped(self, df: DataFrame | None = None) -> GroupedData:
        """Group ``df`` by its ``shard`` column, defaulting to the corpus itself."""
        return group_by_partition_id(
            self.rows if df is None else df, "shard", self.count
        )


def split_into_shards(df: DataFrame, shard_bytes: int, multiple_of: int = 1) -> Shards:
    """Assign rows with ``id`` and ``text`` columns to shards. The assignment is stable across recomputation.

    Rows are hashed by id. If rows sharing an id would exceed the shard size, a surrogate key is hashed instead.
    """
    size = coalesce(octet_length("text"), lit(0)) + _ROW_BYTES
    by_id = df.groupBy("id").agg(
        F.sum(size).alias("bytes"), F.count("*").alias("repeats")
    )
    total_bytes, max_dup_bytes = by_id.agg(
        F.sum("bytes"), F.max(when(col("repeats") > 1, col("bytes")))
    ).first()
    num_shards = multiple_of * math.ceil((total_bytes or 1) / shard_bytes / multiple_of)
    key = "id"
    if (max_dup_bytes or 0) > shard_bytes:
        key = "shard"
        df = stage_as_parquet(df.withColumn(key, monotonically_increasing_id()))
    return Shards(
        df.withColumn("shard", pmod(xxhash64(key), lit(num_shards)).cast("int")),
        num_shards,
    )
