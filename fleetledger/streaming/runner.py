"""Helpers for opening streaming sources and running queries that write to tables."""

from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from fleetledger.operators.frames import summarize, sum_aggregates
from fleetledger.operators.skew import get_shuffle_partitions
from fleetledger.session import changed_settings
from fleetledger.sources import Sources, stream_source
from fleetledger.storage import files
from fleetledger.storage.tables import KeyedTable, replace_table

_ROWS_PER_PARTITION = 100_000


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size limits for a streaming query.

    Without ``every``, a job processes the available data and returns; with an interval such as ``"5 minutes"``, it runs
    until stopped. Micro-batches are limited by ``files_per_batch`` if set, otherwise by ``bytes_per_batch``.
    """

    every: str | None = None
    files_per_batch: int | None = None
    bytes_per_batch: int = 256 * 2**30


AVAILABLE_NOW = Pace()


def open_stream(
    spark: SparkSession, sources: Sources, name: str, trigger_config: Pace
) -> DataFrame:
    if trigger_config.files_per_batch:
        return stream_source(
            spark,
            sources,
            name,
            {"maxFilesPerTrigger": str(trigger_config.files_per_batch)},
        )
    return stream_source(
        spark,
        sources,
        name,
        {"maxBytesPerTrigger": str(trigger_config.bytes_per_batch)},
    )


@dataclass(frozen=True)
class Sink:
    """A ``foreachBatch`` sink that passes each batch ID and DataFrame to ``store``.

    ``store`` must be idempotent because the last batch may be replayed. The checkpoint is kept under the output folder
    ``path`` so that it stays with the data. ``settings`` apply only to this query.
    """

    rows: DataFrame
    store: Callable[[int, DataFrame], object]
    path: str
    mode: str = "append"
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(self, trigger_config: Pace) -> StreamingQuery:
        trigger = (
            {"processingTime": trigger_config.every}
            if trigger_config.every
            else {"availableNow": True}
        )
        # A streaming query copies the session's settings when it starts.
        with changed_settings(self.rows.sparkSession, self.settings):
            return (
                self.rows.writeStream.outputMode(self.mode)
                .option("checkpointLocation", f"{self.path}/_checkpoint")
                .trigger(**trigger)
                .foreachBatch(lambda batch_df, batch_id: self.store(batch_id, batch_df))
                .start()
            )


def size_partitions_for_backlog(backlog: DataFrame) -> AbstractContextManager:
    """Return a context manager that caps shuffle partitions at the core count, unless the backlog needs more.

    Every micro-batch commits every state store partition, and adaptive query execution never coalesces them. A query
    keeps the partition count from its first run.
    """
    spark = backlog.sparkSession
    target_partitions = max(
        spark.sparkContext.defaultParallelism, backlog.count() // _ROWS_PER_PARTITION
    )
    return changed_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": str(
                min(target_partitions, get_shuffle_partitions(spark))
            )
        },
    )


def read_stream_state(spark: SparkSession, path: str) -> DataFrame | None:
    """Read the state store under ``path`` as key and value structs, or return ``None`` if no batch has committed."""
    if not files.glob_exists(
        spark, f"{files.escape_glob(path)}/_checkpoint/commits/[0-9]*"
    ):
        return None
    return spark.read.load(f"{path}/_checkpoint", "statestore")


def discard(batch_df: DataFrame) -> None:
    """Write an already stored batch to the noop sink, since Spark commits state only if the rows are consumed."""
    batch_df.write.save(format="noop", mode="overwrite")


def build_upsert_sink(aggregates: DataFrame, table: KeyedTable) -> Sink:
    """Build a sink that syncs ``table`` with a streaming aggregation by upserting each batch's changed groups."""

    def upsert(batch_id: int, updates: DataFrame) -> None:
        if table.awaits(batch_id):
            table.merge(batch_id, updates)
        else:
            discard(updates)

    return Sink(aggregates, upsert, table.path, "update")


def add_to_counters(
    table: KeyedTable, batch_id: int, increments: DataFrame, period_column: str
) -> None:
    """Add a batch's ``increments``, one row per key, to the stored counters by summing all non-key columns.

    Only stored rows at or after the batch's minimum ``period_column`` value are read.
    """
    increments = replace_table(increments, f"{table.path}/incoming")
    recent_rows = table.read().filter(
        col(period_column) >= increments.agg(F.min(period_column)).scalar()
    )
    combined = increments.unionByName(
        recent_rows.join(increments, table.key, "left_semi")
    )
    counter_columns = [
        column for column in increments.columns if column not in table.key
    ]
    table.merge(
        batch_id, summarize(combined, table.key, **sum_aggregates(*counter_columns))
    )


def run_streams(trigger_config: Pace, *sinks: Sink) -> None:
    """Run the streaming queries concurrently until all terminate. If one fails, stop the others."""
    active_queries = []
    try:
        for sink in sinks:
            active_queries.append(sink.start(trigger_config))
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()
