"""Replay a stored table as a stream in event-time order.

Watermarking is only safe on an ordered stream, and a table's files are unordered. The feed therefore copies rows in
batches covering successive time ranges and lets the streaming queries catch up after each batch.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest

from fleetledger.sources.schemas import to_ddl
from fleetledger.storage import files
from fleetledger.storage.intake import find_new_rows
from fleetledger.storage.tables import BatchLog, replace_table
from fleetledger.storage.workspace import new_scratch_folder
from fleetledger.streaming.runner import AVAILABLE_NOW, Sink, run_streams


class OrderedFeed:
    """Ingests ``rows`` exactly once across runs, in batches spanning ``batch_days`` of ``time_column``.

    Each row gets an ``arrived`` column: its event time or, if later rows were ingested before it was added to the
    source, their latest arrival time. Only rows matching ``trusted`` advance this high-water mark, so that one outlier
    timestamp need not make every row in subsequent runs late. Rows with a null event time go in a run's first batch.
    The source must be append-only: rows may be added between runs, but existing rows must not change.
    """

    def __init__(
        self,
        rows: DataFrame,
        path: str,
        time_column: str,
        batch_days: int,
        trusted: Column | str = "true",
    ):
        if batch_days < 1:
            raise ValueError("an instalment spans at least one day")
        self._spark = rows.sparkSession
        self._rows = rows
        self._time = time_column
        self._batch_days = batch_days
        self._log = BatchLog(
            self._spark, path, to_ddl({**dict(rows.dtypes), "arrived": "timestamp_ntz"})
        )
        self._trusted = trusted

    def stream(self) -> DataFrame:
        reader = self._spark.readStream.schema(self._log.schema)
        return reader.parquet(f"{files.escape_glob(self._log.path)}/*")

    def fed(self) -> DataFrame:
        """Return all rows ingested so far."""
        return self._log.read()

    def run(self, *sinks: Sink) -> None:
        """Ingest new rows batch by batch. Queries run only between writes, so they never read a partial batch."""
        pending_batches = self._instalments()
        for batch_id, batch_df in enumerate(
            pending_batches, start=len(self._log.batches())
        ):
            self._log.append(batch_id, batch_df)
            run_streams(AVAILABLE_NOW, *sinks)
        if self._log.batches() and not pending_batches:
            # The previous run may have stopped partway through its last batch.
            run_streams(AVAILABLE_NOW, *sinks)

    def _instalments(self) -> list[DataFrame]:
        new_rows = self._rows
        arrival_time = col(self._time).cast("timestamp_ntz")
        if self._log.batches():
            epoch_day = expr(f"coalesce(unix_date(CAST({self._time} AS DATE)), 0)")
            new_rows = find_new_rows(
                new_rows.withColumn("entry_day", epoch_day),
                self.fed().withColumn("entry_day", epoch_day),
            )
            arrival_time = greatest(
                arrival_time,
                self.fed().filter(self._trusted).agg(F.max("arrived")).scalar(),
            )
        if new_rows is None:
            return []
        time_bucket = expr(
            f"floor(unix_date(CAST(arrived AS DATE)) / {self._batch_days})"
        )
        new_rows = new_rows.withColumn("arrived", arrival_time).withColumn(
            "stretch", time_bucket
        )
        backlog = replace_table(new_rows, new_scratch_folder(self._spark), ["stretch"])
        buckets = {
            row.stretch for row in backlog.select("stretch").distinct().collect()
        }
        first_bucket, *later_buckets = sorted(buckets - {None}) or [0]
        conditions = [
            f"stretch = {first_bucket} OR stretch IS NULL",
            *(f"stretch = {time_bucket}" for time_bucket in later_buckets),
        ]
        return (
            [backlog.filter(condition) for condition in conditions] if buckets else []
        )
