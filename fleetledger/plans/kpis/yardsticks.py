"""Baseline KPIs from the raw sources, plus source-to-warehouse and fact-to-fact reconciliation checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetledger.cleaning.fleet import read_fleet
from fleetledger.sources import Sources, read_source
from fleetledger.storage.workspace import resolve_output_folder
from fleetledger.warehouse import baseline, reconcile
from fleetledger.warehouse.baseline import MAIN_MANUFACTURERS
from fleetledger.warehouse.load import PERSONNEL, SLOTS, get_or_build_warehouse
from fleetledger.warehouse.model import (
    FACT_FLIGHT_DAILY,
    FACT_FLIGHT_MONTHLY,
    FACT_LOGBOOK,
)


def baseline_utilization(
    spark: SparkSession,
    sources: Sources,
    *,
    manufacturers: Sequence[str] = MAIN_MANUFACTURERS,
) -> DataFrame:
    """Compute the 12 utilization KPIs per manufacturer and year from the raw sources."""
    flights = read_source(spark, sources, "flights")
    slots = read_source(spark, sources, "maintenance_slots")
    return baseline.utilization(
        flights, slots, read_fleet(spark, sources), manufacturers
    )


def baseline_reporting(
    spark: SparkSession,
    sources: Sources,
    *,
    manufacturers: Sequence[str] = MAIN_MANUFACTURERS,
) -> DataFrame:
    """Compute report rates per manufacturer and year from the raw sources."""
    flights = read_source(spark, sources, "flights")
    reports = read_source(spark, sources, "postflight_reports")
    return baseline.reporting(
        flights, reports, read_fleet(spark, sources), manufacturers
    )


def baseline_reporting_per_role(
    spark: SparkSession,
    sources: Sources,
    *,
    manufacturers: Sequence[str] = MAIN_MANUFACTURERS,
) -> DataFrame:
    """Compute report rates from the raw sources per manufacturer, year and the reporter class on each report."""
    flights = read_source(spark, sources, "flights")
    reports = read_source(spark, sources, "postflight_reports")
    return baseline.reporting(
        flights, reports, read_fleet(spark, sources), manufacturers, per_role=True
    )


def compare_warehouse_with_sources(
    spark: SparkSession,
    sources: Sources,
    output: str | None = None,
    *,
    warehouse: str | None = None,
    manufacturers: Sequence[str] = MAIN_MANUFACTURERS,
) -> DataFrame:
    """Benchmark the three main KPI queries on the warehouse and the sources, and report differences due to cleaning.

    If ``warehouse`` is given, it must exist and is not modified. Otherwise, the required tables are loaded first.
    """
    store = get_or_build_warehouse(
        spark,
        sources,
        warehouse,
        FACT_FLIGHT_MONTHLY,
        FACT_LOGBOOK,
        without=[PERSONNEL],
    )
    return reconcile.compare_with_sources(
        store, sources, resolve_output_folder(spark, output), manufacturers
    )


def parity_without_cleaning(
    spark: SparkSession, sources: Sources, output: str | None = None
) -> DataFrame:
    """Run the acceptance check: with all cleaning rules disabled, every fact total must match its source total."""
    return reconcile.reconcile_facts_with_sources(
        spark, sources, resolve_output_folder(spark, output)
    )


def reconcile_daily_with_monthly(
    spark: SparkSession, sources: Sources, *, warehouse: str | None = None
) -> DataFrame:
    """Reconcile the daily and monthly facts. Cycles must match exactly; hours may differ due to rounding."""
    store = get_or_build_warehouse(
        spark,
        sources,
        warehouse,
        FACT_FLIGHT_DAILY,
        FACT_FLIGHT_MONTHLY,
        without=[SLOTS],
    )
    return reconcile.daily_against_monthly(store)
