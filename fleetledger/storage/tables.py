"""Parquet tables that are overwritten in full, appended to by batch, or merged into by key.

Each batch is one folder and is committed once Spark writes its ``_SUCCESS`` marker. Batch writes are therefore
idempotent, and a partial write stays invisible until it is retried. A table supports only one writer at a time.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from fleetledger.storage.files import list_committed_folders

_BATCH_PREFIX = "batch-"


def replace_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return a DataFrame that reads them back."""
    writer = rows.write.partitionBy(*partition_by).options(
        partitionOverwriteMode="static", **options
    )
    writer.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def export_csv(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
) -> None:
    """Write CSV files with a header, doubling embedded quotes and preserving whitespace."""
    writer = rows.write.partitionBy(*partition_by).option(
        "partitionOverwriteMode", "static"
    )
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    writer.csv(path, mode=mode, header=True, escape='"', **whitespace_options)


class BatchLog:
    """An append-only table of numbered batches. Sorting files by a column enables data skipping for filters on it."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, sort_by: str | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self._sort_by = sort_by

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        batch_ids = sorted(
            int(name.removeprefix(_BATCH_PREFIX))
            for name in list_committed_folders(self.spark, self.path)
        )
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def append(self, batch: int, rows: DataFrame) -> DataFrame:
        """Write the batch unless it is already committed, and return its stored rows."""
        if batch not in self.batches():
            rows = rows.select(*self.schema.names).to(self.schema)
            rows = rows.sortWithinPartitions(self._sort_by) if self._sort_by else rows
            writer = rows.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            )
            writer.parquet(self._folder(batch), mode="overwrite")
        return self.read_batches([batch])

    def read(self) -> DataFrame:
        return self.read_batches(self.batches())

    def read_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        folders = [self._folder(batch_id) for batch_id in batch_ids]
        if not folders:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _folder(self, batch: int) -> str:
        return f"{self.path}/{_BATCH_PREFIX}{batch}"


class KeyedTable:
    """A merge-on-read table with one row per non-null key, updated by numbered batches of upserts and deletes.

    A merge writes only its changes, so its cost scales with the batch rather than the table. Reads apply the changes
    to the latest snapshot; once more than ``max_pending`` change sets accumulate, they are compacted into a new one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        *,
        sort_by: str | None = None,
        max_pending: int = 16,
    ):
        self.path = path
        self.key = list(key)
        self.max_pending = max_pending
        self._snapshots = BatchLog(spark, f"{path}/snapshots", schema, sort_by)
        self._changes = BatchLog(
            spark, f"{path}/changes", f"{schema}, _batch bigint, _present boolean"
        )

    def batches(self) -> list[int]:
        """Return the merged batch IDs in ascending order."""
        return sorted({*self._snapshots.batches(), *self._changes.batches()})

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def awaits(self, batch: int) -> bool:
        """Return whether the batch still needs merging. Raise ``ValueError`` if it was skipped for a later batch."""
        merged_ids = self.batches()
        if merged_ids and batch < merged_ids[-1] and batch not in merged_ids:
            raise ValueError(
                f"batch {batch} cannot be merged after batch {merged_ids[-1]}"
            )
        return batch not in merged_ids

    def merge(self, batch: int, changes: DataFrame, delete_if: str = "false") -> None:
        """Upsert ``changes``, one row per key; rows matching the ``delete_if`` predicate delete their key instead.

        This is a no-op if the batch was already merged.
        """
        if not self.awaits(batch):
            return
        changes = changes.selectExpr(
            "*", f"{batch}L AS _batch", f"({delete_if}) IS NOT TRUE AS _present"
        )
        snapshot_ids, pending_ids = self._state()
        if not snapshot_ids:
            self._snapshots.append(batch, changes.filter("_present"))
            return
        self._changes.append(batch, changes)
        if len(pending_ids) >= self.max_pending:
            self.compact()

    def read(self, *value_exprs: str) -> DataFrame:
        """Return the current rows. Later merges do not affect a DataFrame that was already returned.

        If SQL ``value_exprs`` are given, only the key and those expressions are selected and shuffled.
        """
        snapshot_ids, pending_ids = self._state()
        projection = (
            [*self.key, *value_exprs] if value_exprs else self._snapshots.schema.names
        )
        rows = self._snapshots.read_batches(snapshot_ids).selectExpr(*projection)
        if not pending_ids:
            return rows
        changes = self._changes.read_batches(pending_ids).selectExpr(
            *projection, "_batch", "_present"
        )
        value_columns = [column for column in rows.columns if column not in self.key]
        latest = changes.groupBy(*self.key).agg(
            max_by(struct(*value_columns, "_present"), "_batch").alias("_row")
        )
        upserts = (
            latest.filter("_row._present").select(*self.key, "_row.*").drop("_present")
        )
        return (
            rows.join(changes, self.key, "left_anti")
            .unionByName(upserts)
            .select(*rows.columns)
        )

    def versions(self) -> DataFrame:
        """Return the current rows, plus those replaced or deleted since the latest snapshot. Needs no shuffle."""
        snapshot_ids, pending_ids = self._state()
        rows = self._snapshots.read_batches(snapshot_ids)
        return rows.union(
            self._changes.read_batches(pending_ids)
            .filter("_present")
            .select(*rows.columns)
        )

    def compact(self) -> None:
        """Write the current rows as a new snapshot, after which older folders are no longer read."""
        _, pending_ids = self._state()
        if pending_ids:
            self._snapshots.append(pending_ids[-1], self.read())

    def _state(self) -> tuple[list[int], list[int]]:
        """Return the batch IDs of the latest snapshot, if any, and of the change sets after it."""
        snapshot_ids = self._snapshots.batches()[-1:]
        return snapshot_ids, [
            batch_id
            for batch_id in self._changes.batches()
            if batch_id > snapshot_ids[0]
        ]
