"""Incremental batch ingestion of an append-only source, tracking the batch in which each result row last changed."""

from collections.abc import Iterator, Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date

from fleetledger.operators.frames import stack, summarize
from fleetledger.session import changed_settings
from fleetledger.sources.schemas import to_ddl
from fleetledger.storage import files
from fleetledger.storage.tables import KeyedTable, replace_table

# Concurrent writers let a task write a few batch partitions without first sorting its rows by batch.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "4"}
# Raw rows are mostly high-cardinality IDs and timestamps, for which dictionary encoding is slow and saves little.
_PLAIN_ENCODING = {"parquet.enable.dictionary": "false"}


class LoadStep(NamedTuple):
    """The rows of one ``batch`` ingested by one run. Steps are numbered from 1 in load order."""

    number: int
    batch: int
    rows: DataFrame


def find_new_rows(rows: DataFrame, ingested: DataFrame) -> DataFrame | None:
    """Return the rows not yet ingested, preserving duplicates. Only entry days whose row count grew are compared."""
    combined = stack(
        [
            rows.selectExpr("entry_day", "true AS present"),
            ingested.selectExpr("entry_day", "true AS known"),
        ]
    )
    daily_counts = summarize(
        combined, ["entry_day"], present="count(present)", known="count(known)"
    )
    changed_days = daily_counts.filter("present > known").collect()
    if not changed_days:
        return None
    is_new_day = col("entry_day").isin(
        [day.entry_day for day in changed_days if not day.known]
    )
    is_updated_day = col("entry_day").isin(
        [day.entry_day for day in changed_days if day.known]
    )
    return rows.filter(is_new_day).union(
        rows.filter(is_updated_day).exceptAll(
            ingested.filter(is_updated_day).select(*rows.columns)
        )
    )


def ingest_new_rows(
    source: DataFrame, path: str, cutoffs: Sequence[date]
) -> Iterator[LoadStep]:
    """Copy the source's new rows to ``path`` and yield the load steps of this and all earlier runs.

    Rows may be appended with any ``recordedat`` but are immutable. Batch 1 holds those recorded before the first
    cutoff, and so on; a row that arrives after a later batch has started is assigned to that batch. A step's rows are
    fixed once copied, so an interrupted load resumes with the same rows.
    """
    spark = source.sparkSession
    batch_expr = sum(
        ((col("entry_day") >= cutoff).cast("int") for cutoff in cutoffs), lit(1)
    )
    rows = source.withColumn("entry_day", to_date("recordedat"))
    run_paths = [
        f"{path}/run-{run}"
        for run in range(len(files.list_committed_folders(spark, path)))
    ]
    new_rows = (
        find_new_rows(
            rows,
            spark.read.schema(rows.schema).parquet(
                *run_paths, recursiveFileLookup=True
            ),
        )
        if run_paths
        else rows
    )
    if new_rows is not None:
        run_paths.append(f"{path}/run-{len(run_paths)}")
        with changed_settings(spark, _CONCURRENT_WRITER_SETTINGS):
            replace_table(
                new_rows.withColumn("batch", batch_expr),
                run_paths[-1],
                ["batch"],
                **_PLAIN_ENCODING,
            )

    partitions = (
        (batch, f"{run_path}/batch={batch}")
        for run_path in run_paths
        for batch in range(1, len(cutoffs) + 2)
    )
    current_batch = 1
    for number, (batch, folder) in enumerate(
        (p for p in partitions if files.exists(spark, p[1])), start=1
    ):
        current_batch = max(current_batch, batch)
        yield LoadStep(
            number, current_batch, spark.read.schema(source.schema).parquet(folder)
        )


class TrackedTable:
    """A keyed table that records in ``changed_in_batch`` the last batch that made a net change to each row.

    A batch may be loaded in several steps, so each row also keeps its state from the start of its current batch, and
    removed rows are soft-deleted. A change that a later step of the same batch reverts then does not count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        key: Sequence[str],
        sort_by: str,
        **kept: str,
    ):
        """``kept`` gives the types of internal columns that are stored with each row but not published."""
        self._columns = dict(columns)
        self._key = list(key)
        self._sort_by = sort_by
        state_type = "struct<shown: array<decimal(12,2)>, changed_in_batch: int>"
        schema = to_ddl(
            {
                **columns,
                **kept,
                "now": state_type,
                "before_batch": state_type,
                "batch": "int",
            }
        )
        self.stored = KeyedTable(spark, path, schema, key, sort_by=sort_by)

    def with_stored(
        self, rows: DataFrame, periods: Sequence | None = None
    ) -> DataFrame:
        """Left-join each key's stored row as the struct ``old``, reading only the periods present in ``rows``.

        Pass ``periods``, if known, to avoid an extra scan of ``rows``.
        """
        if periods is None:
            periods = [
                period for (period,) in rows.select(self._sort_by).distinct().collect()
            ]
        stored_rows = self.stored.read().filter(col(self._sort_by).isin(list(periods)))
        return rows.join(
            stored_rows.selectExpr(*self._key, "struct(*) AS old"), self._key, "left"
        )

    def merge(self, step: LoadStep, rows: DataFrame, visible: str) -> None:
        """Upsert rows that come from ``with_stored``. Only those matching the ``visible`` predicate are published."""
        measures = (
            f"CAST({column} AS DECIMAL(12, 2))"
            for column in self._columns
            if column not in self._key
        )
        rows = rows.selectExpr(
            "*",
            f"IF({visible}, array({', '.join(measures)}), NULL) AS shown",
            f"IF(old.batch = {step.batch}, old.before_batch, old.now) AS before_batch",
            f"{step.batch} AS batch",
        )
        changed_batch_expr = "IF(shown <=> before_batch.shown, before_batch.changed_in_batch, batch) AS changed_in_batch"
        self.stored.merge(
            step.number,
            rows.selectExpr("*", f"struct(shown, {changed_batch_expr}) AS now"),
        )

    def read(self) -> DataFrame:
        measures = (column for column in self._columns if column not in self._key)
        rows = self.stored.read(
            *measures,
            "now.changed_in_batch AS changed_in_batch",
            "now.shown IS NOT NULL AS shown",
        )
        return rows.filter("shown").select(*self._columns, "changed_in_batch")

    def versions(self) -> DataFrame:
        """Return the published rows, plus some versions that have since been updated or deleted. Needs no shuffle."""
        return (
            self.stored.versions()
            .filter("now.shown IS NOT NULL")
            .select(*self._columns)
        )
