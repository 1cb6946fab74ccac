"""KPI report jobs. Given an existing ``warehouse``, each job queries it without reading any sources.

Otherwise, the job first builds the required tables, reading only the sources that its metrics depend on.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetledger.sources import Sources
from fleetledger.warehouse import kpis
from fleetledger.warehouse.attribution import attribute_rate_changes
from fleetledger.warehouse.load import PERSONNEL, SLOTS, get_or_build_warehouse
from fleetledger.warehouse.model import (
    FACT_FLIGHT_DAILY,
    FACT_FLIGHT_MONTHLY,
    FACT_LOGBOOK,
)

_REPORT_FACTS = (FACT_FLIGHT_MONTHLY, FACT_LOGBOOK)


def kpi_utilization(
    spark: SparkSession, sources: Sources, *, warehouse: str | None = None
) -> DataFrame:
    """Return the 12 utilization KPIs per manufacturer and year."""
    return kpis.utilization(
        get_or_build_warehouse(spark, sources, warehouse, FACT_FLIGHT_MONTHLY)
    )


def kpi_reporting(
    spark: SparkSession, sources: Sources, *, warehouse: str | None = None
) -> DataFrame:
    """Return logbook reports per 1,000 flight hours and per 100 cycles, by manufacturer and year."""
    return kpis.reporting(
        get_or_build_warehouse(
            spark, sources, warehouse, *_REPORT_FACTS, without=[PERSONNEL]
        )
    )


def kpi_reporting_per_role(
    spark: SparkSession, sources: Sources, *, warehouse: str | None = None
) -> DataFrame:
    """Return pilot and maintenance report rates per manufacturer and year."""
    return kpis.reporting_per_role(
        get_or_build_warehouse(
            spark, sources, warehouse, *_REPORT_FACTS, without=[PERSONNEL]
        )
    )


def kpi_change_drivers(
    spark: SparkSession, sources: Sources, *, warehouse: str | None = None
) -> DataFrame:
    """Attribute year-over-year changes in each manufacturer's delay, cancellation and report rates to its models."""
    return attribute_rate_changes(
        get_or_build_warehouse(
            spark, sources, warehouse, *_REPORT_FACTS, without=[PERSONNEL, SLOTS]
        )
    )


def usage_rollup_daily(
    spark: SparkSession, sources: Sources, *, warehouse: str | None = None
) -> DataFrame:
    """Roll up daily flight hours and take-offs by aircraft, model and manufacturer."""
    return kpis.daily_usage(
        get_or_build_warehouse(spark, sources, warehouse, FACT_FLIGHT_DAILY)
    )


def usage_rollup_month_year(
    spark: SparkSession, sources: Sources, *, warehouse: str | None = None
) -> DataFrame:
    """Roll up monthly and yearly flight hours and take-offs by aircraft, model and manufacturer."""
    return kpis.usage(
        get_or_build_warehouse(spark, sources, warehouse, FACT_FLIGHT_MONTHLY)
    )


def availability_rollup(
    spark: SparkSession, sources: Sources, *, warehouse: str | None = None
) -> DataFrame:
    """Roll up monthly and yearly days in and out of service by aircraft, model and manufacturer."""
    return kpis.availability(
        get_or_build_warehouse(spark, sources, warehouse, FACT_FLIGHT_MONTHLY)
    )


def dispatch_reliability_rollup(
    spark: SparkSession, sources: Sources, *, warehouse: str | None = None
) -> DataFrame:
    """Roll up monthly and yearly delays, cancellations and dispatch reliability by aircraft, model and manufacturer."""
    return kpis.reliability(
        get_or_build_warehouse(
            spark, sources, warehouse, FACT_FLIGHT_MONTHLY, without=[SLOTS]
        )
    )


def report_rate_rollup(
    spark: SparkSession, sources: Sources, *, warehouse: str | None = None
) -> DataFrame:
    """Roll up monthly and yearly report rates (overall, pilot and maintenance) by aircraft, model and manufacturer."""
    return kpis.report_rates(
        get_or_build_warehouse(
            spark, sources, warehouse, *_REPORT_FACTS, without=[PERSONNEL, SLOTS]
        )
    )


def maintenance_report_rate_by_airport(
    spark: SparkSession, sources: Sources, *, warehouse: str | None = None
) -> DataFrame:
    """Roll up maintenance report rates per reporter airport by aircraft, model and manufacturer."""
    return kpis.maintenance_report_rates(
        get_or_build_warehouse(
            spark, sources, warehouse, *_REPORT_FACTS, without=[SLOTS]
        )
    )
