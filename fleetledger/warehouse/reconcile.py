"""Reconcile the warehouse with the raw sources, and the daily fact with the monthly fact."""

import time
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from fleetledger.cleaning.fleet import read_fleet
from fleetledger.cleaning.rules import NO_RULES
from fleetledger.functions import kpi
from fleetledger.functions.clock import DAY, HOUR, MINUTE
from fleetledger.functions.codes import MECHANIC, PILOT
from fleetledger.operators.frames import stack, summarize
from fleetledger.sources import Sources, read_source
from fleetledger.storage.tables import replace_table
from fleetledger.warehouse import baseline, kpis
from fleetledger.warehouse.model import (
    DIM_DATE,
    FACT_FLIGHT_DAILY,
    FACT_FLIGHT_MONTHLY,
    FACT_LOGBOOK,
)
from fleetledger.warehouse.staging import Staging
from fleetledger.warehouse.store import Warehouse

# Base measures for the KPIs, each mapped to its aggregate expression and reporting unit.
_PARITY_MEASURES = {
    "aircraft": ("count(DISTINCT IF(reports IS NULL, aircraft_id, NULL))", 1),
    "cycles": ("sum(flight_cycles)", 1),
    "cancellations": ("sum(cancellations)", 1),
    "hours": ("sum(flight_micros)", HOUR),
    "delays": ("sum(delays)", 1),
    "delay_minutes": ("sum(delay_micros)", MINUTE),
    "programmed_days": ("sum(programmed_micros)", DAY),
    "other_days": ("sum(unprogrammed_micros)", DAY),
    "reports": ("sum(reports)", 1),
    "pirep": (f"sum(IF(role = '{PILOT}', reports, 0))", 1),
    "marep": (f"sum(IF(role = '{MECHANIC}', reports, 0))", 1),
}


def compare_with_sources(
    warehouse: Warehouse,
    sources: Sources,
    output: str,
    manufacturers: Sequence[str] = baseline.MAIN_MANUFACTURERS,
) -> DataFrame:
    """Run the three main KPI queries on both the warehouse and the sources, and return the values side by side.

    The six results are written sequentially under ``output``, with their runtimes in seconds in ``timings``.
    """
    spark = warehouse.spark
    fleet = read_fleet(warehouse.spark, sources)
    flights, slots, reports = (
        read_source(spark, sources, name)
        for name in ("flights", "maintenance_slots", "postflight_reports")
    )
    queries = {
        ("utilization", "warehouse"): lambda: kpis.utilization(warehouse),
        ("utilization", "source"): lambda: baseline.utilization(
            flights, slots, fleet, manufacturers
        ),
        ("reporting", "warehouse"): lambda: kpis.reporting(warehouse),
        ("reporting", "source"): lambda: baseline.reporting(
            flights, reports, fleet, manufacturers
        ),
        ("reporting_per_role", "warehouse"): lambda: kpis.reporting_per_role(warehouse),
        ("reporting_per_role", "source"): lambda: baseline.reporting(
            flights, reports, fleet, manufacturers, per_role=True
        ),
    }
    results, timings = {}, []
    for (name, side), query in queries.items():
        start_time = time.perf_counter()
        results[name, side] = replace_table(query(), f"{output}/{name}_{side}")
        timings.append(f"('{name}', '{side}', {time.perf_counter() - start_time}D)")
    replace_table(
        spark.sql(f"VALUES {', '.join(timings)}").toDF("query_name", "side", "seconds"),
        f"{output}/timings",
    )
    return _compare_kpi_values(results)


def _compare_kpi_values(results: Mapping[tuple[str, str], DataFrame]) -> DataFrame:
    kpi_dfs = []
    for (name, side), df in results.items():
        measures = [
            column
            for column in df.columns
            if column in kpi.UTILIZATION_KPIS + kpi.REPORT_RATE_KPIS
        ]
        unpivoted = df.unpivot(
            [column for column in df.columns if column not in measures],
            measures,
            "kpi",
            "value",
        )
        kpi_dfs.append(
            unpivoted.selectExpr("*", f"'{name}' AS query_name", f"'{side}' AS side")
        )
    # Group instead of joining so that null manufacturers and roles match.
    comparison = summarize(
        stack(kpi_dfs),
        ["query_name", "manufacturer", "year", "role", "kpi"],
        found_in="IF(count(*) = 2, 'both', IF(bool_or(side = 'source'), 'source', 'warehouse'))",
        warehouse_value="CAST(max(value) FILTER (WHERE side = 'warehouse') AS DECIMAL(20, 4))",
        source_value="CAST(max(value) FILTER (WHERE side = 'source') AS DECIMAL(20, 4))",
    )
    return comparison.selectExpr(
        "*", "CAST(warehouse_value - source_value AS DECIMAL(20, 4)) AS difference"
    )


def _aggregate_parity_totals(
    aircraft_totals: DataFrame, fleet: DataFrame, value_col: str
) -> DataFrame:
    """Return one row per manufacturer, year and measure, with its ``unit`` and its exact total in ``value_col``."""
    agg_exprs = {
        name: f"CAST(coalesce({expr}, 0) AS DECIMAL(38, 0))"
        for name, (expr, _) in _PARITY_MEASURES.items()
    }
    wide_df = summarize(
        aircraft_totals.join(fleet, "aircraft_id"),
        ["manufacturer", "year"],
        **agg_exprs,
    )
    stack_args = ", ".join(
        f"'{name}', {unit}D, {name}" for name, (_, unit) in _PARITY_MEASURES.items()
    )
    return wide_df.selectExpr(
        "manufacturer",
        "year",
        f"stack({len(agg_exprs)}, {stack_args}) AS (measure, unit, {value_col})",
    )


def reconcile_facts_with_sources(
    spark: SparkSession, sources: Sources, output: str
) -> DataFrame:
    """Compare facts loaded without cleaning rules to the raw sources, per manufacturer, year and measure.

    The facts are written unrounded under ``output``, and ``agrees`` compares exact totals.
    """
    staging = Staging(
        spark,
        sources,
        [FACT_FLIGHT_MONTHLY, FACT_LOGBOOK],
        NO_RULES,
        folder=f"{output}/staging",
    )
    monthly_totals = replace_table(
        staging.aircraft_months, f"{output}/uncleaned_flight_monthly"
    )
    logbook = replace_table(staging.report_counts, f"{output}/uncleaned_logbook")
    role_col = col("reporteurclass").alias("role")
    report_totals = summarize(
        logbook, ["aircraft_id", "month", role_col], reports="sum(logbook_entries)"
    )
    loaded_df = stack([monthly_totals, report_totals]).withColumn("year", year("month"))
    raw_df = stack(
        [
            baseline.aggregate_aircraft_years(
                staging.source("flights"), staging.source("maintenance_slots")
            ),
            baseline.aggregate_yearly_reports(
                staging.source("postflight_reports"), per_role=True
            ),
        ]
    )
    joined = _aggregate_parity_totals(loaded_df, staging.fleet, "loaded").join(
        _aggregate_parity_totals(raw_df, staging.fleet, "raw"),
        ["manufacturer", "year", "measure", "unit"],
        "full",
    )
    return joined.selectExpr(
        "manufacturer",
        "CAST(year AS STRING) AS year",
        "measure",
        "coalesce(loaded, 0) / unit AS warehouse_value",
        "coalesce(raw, 0) / unit AS source_value",
        "loaded <=> raw AS agrees",
    )


def daily_against_monthly(warehouse: Warehouse) -> DataFrame:
    """Compare hours and cycles in the daily and monthly facts, per aircraft and month with flights.

    ``drift`` is the difference in hours caused by rounding each day separately.
    """
    daily_rollup = summarize(
        warehouse.read(FACT_FLIGHT_DAILY).join(
            warehouse.dimension(DIM_DATE), "date_code"
        ),
        FACT_FLIGHT_MONTHLY.key,
        active_days="count(*)",
        daily_hours="CAST(sum(flight_hours) AS DECIMAL(18, 2))",
        daily_cycles="sum(flight_cycles)",
    )
    months_with_flights = warehouse.read(FACT_FLIGHT_MONTHLY).filter(
        "flight_cycles > 0 OR cancellations > 0"
    )
    return daily_rollup.join(
        months_with_flights, list(FACT_FLIGHT_MONTHLY.key), "full"
    ).selectExpr(
        "aircraft_id",
        "month_code",
        "active_days",
        "daily_hours",
        "CAST(flight_hours AS DECIMAL(18, 2)) AS monthly_hours",
        "CAST(daily_hours - flight_hours AS DECIMAL(18, 2)) AS drift",
        "daily_cycles",
        "CAST(flight_cycles AS BIGINT) AS monthly_cycles",
    )
