"""Extract the operational tables to the landing zone and load the warehouse from it."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetledger.functions.clock import month_code, month_start
from fleetledger.functions.codes import MECHANIC
from fleetledger.operators.frames import stack, summarize, sum_aggregates
from fleetledger.session import run_concurrently
from fleetledger.sources import Sources, read_source
from fleetledger.sources.schemas import (
    DATE_COLUMN_BY_SOURCE,
    LOOKUPS,
    SOURCE_COLUMNS,
    to_ddl,
)
from fleetledger.storage.tables import replace_table
from fleetledger.storage.workspace import resolve_output_folder
from fleetledger.warehouse.kpis import read_logbook_with_reporters
from fleetledger.warehouse.load import load_warehouse
from fleetledger.warehouse.model import (
    DIM_AIRCRAFT,
    FACT_FLIGHT_DAILY,
    FACT_FLIGHT_MONTHLY,
)
from fleetledger.warehouse.store import Warehouse

LANDED_COLUMNS = {
    "flights": (
        "aircraftregistration",
        "scheduleddeparture",
        "scheduledarrival",
        "actualdeparture",
        "actualarrival",
        "delaycode",
        "cancelled",
    ),
    "maintenance_slots": (
        "aircraftregistration",
        "scheduleddeparture",
        "scheduledarrival",
        "programmed",
    ),
    "postflight_reports": (
        "aircraftregistration",
        "reporteurclass",
        "reporteurid",
        "reportingdate",
    ),
}


def extract_operational_sources(
    spark: SparkSession, sources: Sources, output: str | None = None
) -> DataFrame:
    """Copy the required columns of the operational tables unchanged, and return control totals per source and month.

    All three schemas are validated before any folder is overwritten. The totals are computed from the landed data.
    """
    folder = resolve_output_folder(spark, output)
    write_tasks = [
        partial(
            replace_table,
            read_source(spark, sources, name, verify=True).select(*columns),
            f"{folder}/{name}",
        )
        for name, columns in LANDED_COLUMNS.items()
    ]
    landed_rows = stack(
        df.selectExpr(
            f"'{name}' AS source_name",
            "aircraftregistration",
            f"CAST({DATE_COLUMN_BY_SOURCE[name]} AS DATE) AS day",
        )
        for name, df in zip(
            LANDED_COLUMNS, run_concurrently(spark, write_tasks), strict=True
        )
    )
    control_totals = summarize(
        landed_rows,
        ["source_name", month_start("day").alias("month_code")],
        row_count="count(*)",
        aircraft="count(DISTINCT aircraftregistration)",
        first_day="min(day)",
        last_day="max(day)",
    )
    return control_totals.withColumn("month_code", month_code("month_code")).fillna(
        {"month_code": "unknown"}
    )


def load_from_landing(
    spark: SparkSession,
    landing_path: str,
    lookups: Sources,
    path: str | None = None,
    *,
    strict: bool = False,
) -> Warehouse:
    """Load the full warehouse at ``path`` from the existing data in ``landing_path`` and the two lookups.

    Landed rows have no IDs, so ties on departure time are broken by the other flight timestamps, and the flight and
    report IDs in the reject logs are null.
    """
    tables = {name: read_source(spark, lookups, name, verify=True) for name in LOOKUPS}
    for name, columns in LANDED_COLUMNS.items():
        schema = to_ddl({column: SOURCE_COLUMNS[name][column] for column in columns})
        tables[name] = spark.read.schema(schema).parquet(f"{landing_path}/{name}")
    tables["postflight_reports"] = tables["postflight_reports"].selectExpr(
        "*", "CAST(NULL AS BIGINT) AS reportid"
    )
    return load_warehouse(spark, tables, path, strict=strict)


def warehouse_from_landing(
    spark: SparkSession,
    sources: Sources,
    output: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Land the sources, load the warehouse from the landing zone, and return a summary per aircraft and month."""
    folder = resolve_output_folder(spark, output)
    key_columns = list(FACT_FLIGHT_MONTHLY.key)
    extract_operational_sources(spark, sources, f"{folder}/landing")
    warehouse = load_from_landing(
        spark, f"{folder}/landing", sources, f"{folder}/warehouse", strict=strict
    )

    daily_fact = warehouse.read(FACT_FLIGHT_DAILY).withColumn(
        "month_code", month_code("date_code")
    )
    report_counts = summarize(
        read_logbook_with_reporters(warehouse),
        key_columns,
        logbook_entries="sum(logbook_entries)",
        marep_entries=f"sum(IF(role = '{MECHANIC}', logbook_entries, 0))",
        reporter_airports="count(DISTINCT nullif(airport_code, ''))",
    )
    combined = stack(
        [
            warehouse.read(FACT_FLIGHT_MONTHLY),
            summarize(daily_fact, key_columns, flight_days="count(*)"),
            report_counts,
        ]
    )
    measure_types = {
        column: dtype for column, dtype in combined.dtypes if column not in key_columns
    }
    monthly_totals = summarize(
        combined, key_columns, **sum_aggregates(*measure_types)
    ).join(warehouse.read(DIM_AIRCRAFT), "aircraft_id")
    cast_exprs = (
        f"CAST({column} AS {dtype}) AS {column}"
        for column, dtype in measure_types.items()
    )
    return monthly_totals.selectExpr(*key_columns, "manufacturer", "model", *cast_exprs)
