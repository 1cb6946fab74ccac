"""Publish the warehouse as tables in the session catalog for SQL users.

The facts and the aircraft dimension are identically bucketed by aircraft and sorted within each bucket, so joining or
grouping by aircraft needs no shuffle. Each publish writes a new versioned snapshot (an edition) alongside earlier ones
and updates the catalog only once it is complete: a failed write has no effect, and running queries keep their files.
"""

import json
import math
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from fleetledger.operators.frames import summarize
from fleetledger.operators.skew import get_hot_key_threshold, find_hot_keys
from fleetledger.session import run_concurrently
from fleetledger.sources.schemas import to_ddl
from fleetledger.storage import files
from fleetledger.warehouse.model import (
    DIM_AIRCRAFT,
    FACT_FLIGHT_DAILY,
    FACT_FLIGHT_MONTHLY,
    FACT_LOGBOOK,
    TABLES,
    Table,
)
from fleetledger.warehouse.store import Warehouse, WarehouseNotReady

_AIRCRAFT_KEY = "aircraft_id"

# Target rows per bucket for the daily fact (the largest table), and bucket count bounds within Spark's limits.
_BUCKET_ROWS = 8_000_000
_LEAST_BUCKETS = 8
_MOST_BUCKETS = 100_000

# Marks the tables that a later publish may replace.
_TABLE_COMMENT = "published from the fleet warehouse"


class NameTaken(ValueError):
    """Raised when a required name is used by a catalog table that was not published from the warehouse."""


class PublishedWarehouse:
    """The seven warehouse tables in a ``database`` of the session catalog, defaulting to the current database."""

    def __init__(self, spark: SparkSession, database: str | None = None):
        self._spark = spark
        self._database = (
            "`" + (database or spark.catalog.currentDatabase()).replace("`", "``") + "`"
        )

    def read(self, table: Table) -> DataFrame:
        return self._spark.table(f"{self._database}.{table.name}")

    def publish(
        self, warehouse: Warehouse, folder: str, buckets: int | None = None
    ) -> None:
        """Write the warehouse tables as the next edition in ``folder``, then register it with ``attach``."""
        if missing_tables := [
            table.name for table in TABLES if not warehouse.serves(table)
        ]:
            raise WarehouseNotReady(
                f"the warehouse at {warehouse.path} lacks {', '.join(missing_tables)}"
            )
        self._claim_names()
        if buckets is None:
            required_buckets = math.ceil(
                warehouse.read(FACT_FLIGHT_DAILY).count() / _BUCKET_ROWS
            )
            buckets = min(max(required_buckets, _LEAST_BUCKETS), _MOST_BUCKETS)
        edition_path = f"{folder}/edition-{self._latest_edition(folder) + 1}"
        run_concurrently(
            self._spark,
            [
                partial(self._write, warehouse, table, edition_path, buckets)
                for table in TABLES
            ],
        )
        files.write_text_line(
            self._spark,
            f"{edition_path}/_layout.json",
            json.dumps({"buckets": buckets}),
        )
        files.write_text_line(self._spark, f"{edition_path}/_SUCCESS", "")
        self.attach(folder)

    def attach(self, folder: str) -> None:
        """Register the latest edition in ``folder`` and compute table and column statistics, without copying data.

        Without a metastore the catalog is not persisted, so each new application must call this to access the tables.
        """
        if not (edition_number := self._latest_edition(folder)):
            raise WarehouseNotReady(f"nothing has been published at {folder}")
        self._claim_names()
        edition_path = f"{folder}/edition-{edition_number}"
        buckets = json.loads(
            files.read_text_line(self._spark, f"{edition_path}/_layout.json")
        )["buckets"]
        run_concurrently(
            self._spark,
            [partial(self._register, table, edition_path, buckets) for table in TABLES],
        )

    def _latest_edition(self, folder: str) -> int:
        names = files.list_committed_folders(self._spark, folder)
        return max(
            (
                int(name.removeprefix("edition-"))
                for name in names
                if name.startswith("edition-")
            ),
            default=0,
        )

    def _claim_names(self) -> None:
        self._spark.sql(f"CREATE DATABASE IF NOT EXISTS {self._database}")
        catalog = self._spark.catalog
        for table_name in (f"{self._database}.{table.name}" for table in TABLES):
            if (
                catalog.tableExists(table_name)
                and catalog.getTable(table_name).description != _TABLE_COMMENT
            ):
                raise NameTaken(
                    f"{table_name} exists and is not ours to replace; publish to another database"
                )

    def _write(
        self, warehouse: Warehouse, table: Table, edition_path: str, buckets: int
    ) -> None:
        df = warehouse.read(table)
        path = files.qualify_path(self._spark, f"{edition_path}/{table.name}")
        if _AIRCRAFT_KEY not in table.key:
            df.write.parquet(path, mode="overwrite")
            return
        # One task per bucket writes one file per bucket. Only the logbook can exceed one row per aircraft per day,
        # so its hot keys are salted across tasks, at the cost of extra files in their buckets.
        partition_expr = f"pmod(hash({_AIRCRAFT_KEY}), {buckets})"
        if table is FACT_LOGBOOK and (hot_keys := find_hot_keys(df, [_AIRCRAFT_KEY])):
            num_salts = 1 + hot_keys.most_rows // get_hot_key_threshold(self._spark)
            partition_expr = f"{partition_expr} + IF({hot_keys.condition}, pmod(hash(reporteur_id), {min(num_salts, buckets)}), 0)"
        writer = (
            df.repartitionById(buckets, expr(partition_expr))
            .write.bucketBy(buckets, _AIRCRAFT_KEY)
            .sortBy(*table.key)
        )
        # Spark only supports bucketed writes to named tables. Dropping an external table leaves its files in place.
        temp_table_name = f"{self._database}.{table.name}_{uuid.uuid4().hex}"
        writer.saveAsTable(temp_table_name, "parquet", "overwrite", path=path)
        self._spark.sql(f"DROP TABLE {temp_table_name}")

    def _register(self, table: Table, edition_path: str, buckets: int) -> None:
        table_name = f"{self._database}.{table.name}"
        bucket_clause = ""
        if _AIRCRAFT_KEY in table.key:
            bucket_clause = f"CLUSTERED BY ({_AIRCRAFT_KEY}) SORTED BY ({', '.join(table.key)}) INTO {buckets} BUCKETS"
        path = (
            files.qualify_path(self._spark, f"{edition_path}/{table.name}")
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        self._spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        self._spark.sql(
            f"CREATE TABLE {table_name} ({to_ddl(table.columns)}) USING parquet {bucket_clause} LOCATION '{path}' COMMENT '{_TABLE_COMMENT}'"
        )
        self._spark.sql(
            f"ANALYZE TABLE {table_name} COMPUTE STATISTICS FOR ALL COLUMNS"
        )


def _join_aircraft_facts(
    aircraft: DataFrame,
    daily_df: DataFrame,
    monthly_df: DataFrame,
    logbook: DataFrame,
    join: str,
) -> DataFrame:
    flight_day_stats = summarize(
        daily_df.filter("flight_cycles > 0"),
        [_AIRCRAFT_KEY],
        flown_days="count(*)",
        first_day="min(date_code)",
        last_day="max(date_code)",
    )
    usage_aggs = {
        "flight_hours": "sum(flight_hours)",
        "flight_cycles": "sum(flight_cycles)",
        "ados": "sum(adoss + adosu)",
    }
    # Adding month to the join key would force a shuffle, so collect the months into an array bounded by the date range.
    flown_months = summarize(
        monthly_df.filter("flight_cycles > 0"),
        [_AIRCRAFT_KEY],
        flown_months="collect_list(month_code)",
    )
    report_stats = summarize(
        logbook.join(flown_months.hint(join), _AIRCRAFT_KEY, "left"),
        [_AIRCRAFT_KEY],
        logbook_entries="sum(logbook_entries)",
        reporters="count(DISTINCT reporteur_id)",
        idle_entries="sum(IF(array_contains(flown_months, month_code), 0, logbook_entries))",
    )
    for totals in (
        flight_day_stats,
        summarize(monthly_df, [_AIRCRAFT_KEY], **usage_aggs),
        report_stats,
    ):
        aircraft = aircraft.join(totals.hint(join), _AIRCRAFT_KEY, "left")
    decimal_casts = {
        name: col(name).cast("decimal(18,2)") for name in ("flight_hours", "ados")
    }
    return aircraft.withColumns(decimal_casts).fillna(0)


def build_aircraft_records(warehouse: PublishedWarehouse) -> DataFrame:
    """Summarize the three facts for each aircraft in the dimension, using bucketed joins to avoid a shuffle.

    ``idle_entries`` counts logbook entries in months when the aircraft did not fly. Missing totals default to 0. Only
    hot keys (aircraft with too many logbook rows for one task) are processed separately and shuffled by reporter.
    """
    aircraft = warehouse.read(DIM_AIRCRAFT).select(
        _AIRCRAFT_KEY, "manufacturer", "model"
    )
    dfs = [
        aircraft,
        *map(warehouse.read, (FACT_FLIGHT_DAILY, FACT_FLIGHT_MONTHLY, FACT_LOGBOOK)),
    ]
    hot_keys = find_hot_keys(dfs[-1], [_AIRCRAFT_KEY])
    if hot_keys is None:
        return _join_aircraft_facts(*dfs, join="merge")
    *other_hot_dfs, hot_logbook = (df.filter(hot_keys.condition) for df in dfs)
    hot_records = _join_aircraft_facts(
        *other_hot_dfs,
        hot_logbook.repartition(_AIRCRAFT_KEY, "reporteur_id"),
        join="broadcast",
    )
    return _join_aircraft_facts(
        *(df.filter(f"NOT {hot_keys.condition}") for df in dfs), join="merge"
    ).union(hot_records)
