"""Warehouse storage: a folder with one Parquet table per dimension, fact and log."""

import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from fleetledger.sources.schemas import to_ddl
from fleetledger.storage import files
from fleetledger.storage.tables import replace_table
from fleetledger.warehouse.model import DIM_DATE, DIM_MONTH, REJECT_LOGS, TABLES, Table


class WarehouseNotReady(RuntimeError):
    """There is no warehouse at the location, or its last load did not finish."""


class Warehouse:
    """Reads and overwrites the tables under ``path``. ``years`` limits fact table reads to those year partitions."""

    def __init__(self, spark: SparkSession, path: str, years: Sequence[int] = ()):
        self.spark = spark
        self.path = str(path)
        self.years = list(years)
        self._opened: dict[Table, DataFrame] = {}

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, years: Sequence[int] = ()
    ) -> "Warehouse":
        """Open a warehouse for queries. Raise ``WarehouseNotReady`` if it is missing or any table needs reloading."""
        warehouse = cls(spark, path, years)
        unfinished = warehouse._unfinished()
        if unfinished is None:
            raise WarehouseNotReady(f"no warehouse at {path}")
        if unfinished:
            raise WarehouseNotReady(
                f"the load of {', '.join(sorted(unfinished))} at {path} is unfinished"
            )
        return warehouse

    @contextmanager
    def loading(self, tables: Iterable[Table]) -> Iterator[None]:
        """Mark the tables as unfinished, so that ``open`` fails until all writes in the block have succeeded."""
        tables = list(tables)
        self.withdraw(tables)
        yield
        self._note_unfinished(self._unfinished() - {table.name for table in tables})

    def withdraw(self, tables: Iterable[Table]) -> None:
        """Invalidate the tables, so that ``open`` fails until they have been reloaded."""
        self._note_unfinished(
            (self._unfinished() or set()) | {table.name for table in tables}
        )

    def _unfinished(self) -> set[str] | None:
        state_json = files.read_text_line(self.spark, f"{self.path}/_load_state.json")
        if state_json is None:
            return None
        # If the state file was truncated, treat every table as unfinished.
        return (
            set(json.loads(state_json)["unfinished"])
            if state_json
            else {table.name for table in TABLES}
        )

    def _note_unfinished(self, names: set[str]) -> None:
        files.write_text_line(
            self.spark,
            f"{self.path}/_load_state.json",
            json.dumps({"unfinished": sorted(names)}),
        )

    def stored(self, tables: Iterable[Table] = TABLES) -> list[Table]:
        """Return the subset of ``tables`` that have been loaded."""
        committed_folders = files.list_committed_folders(self.spark, self.path)
        return [table for table in tables if table.name in committed_folders]

    def serves(self, table: Table) -> bool:
        """Return whether the table is stored and does not need reloading."""
        return bool(self.stored([table])) and table.name not in (
            self._unfinished() or ()
        )

    def read(self, table: Table) -> DataFrame:
        if table not in self._opened:
            columns = {**table.columns, "year": "int"} if table.year else table.columns
            self._opened[table] = self.spark.read.schema(to_ddl(columns)).parquet(
                f"{self.path}/{table.name}"
            )
        df = self._opened[table]
        if not table.year:
            return df
        return (df.filter(col("year").isin(self.years)) if self.years else df).drop(
            "year"
        )

    def dimension(self, table: Table) -> DataFrame:
        """Read a dimension for joining to facts. Date and month dimensions are bounded in size and always broadcast."""
        return (
            broadcast(self.read(table))
            if table in (DIM_DATE, DIM_MONTH)
            else self.read(table)
        )

    def replace(self, table: Table, df: DataFrame) -> None:
        df, partition_cols = table.typed(df), []
        if table.year:
            df = df.selectExpr("*", f"{table.year} AS year")
            partition_cols = ["year"]
        self._opened[table] = replace_table(
            df, f"{self.path}/{table.name}", partition_cols
        )

    def quarantine(self, name: str, df: DataFrame) -> None:
        """Overwrite a quarantine table with the rows that a load excluded for manual review."""
        replace_table(df, f"{self.path}/quarantine/{name}")

    def quarantined(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/quarantine/{name}")

    def register_views(self) -> None:
        """Register each stored table as a temporary view of the same name for use in ``spark.sql``."""
        for table in self.stored(TABLES + REJECT_LOGS):
            self.read(table).createOrReplaceTempView(table.name)
