"""KPI queries over a stored warehouse, at any level of the aircraft and calendar hierarchies.

Facts are pre-aggregated to one row per aircraft and period. A row count then equals the distinct aircraft count, the
aircraft level needs no further shuffle, and the low-cardinality model and manufacturer levels are aggregated map-side.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetledger.functions import kpi
from fleetledger.functions.clock import DAY, HOUR, MINUTE
from fleetledger.functions.codes import MECHANIC, PILOT
from fleetledger.operators.frames import stack, summarize, sum_aggregates
from fleetledger.operators.skew import lookup_join
from fleetledger.warehouse.model import (
    DIM_AIRCRAFT,
    DIM_MONTH,
    DIM_REPORTEUR,
    FACT_FLIGHT_DAILY,
    FACT_FLIGHT_MONTHLY,
    FACT_LOGBOOK,
)
from fleetledger.warehouse.store import Warehouse

LEVELS = ("aircraft", "model", "manufacturer")
PERIODS = ("month", "year")

_ENTITY_COLUMNS = ("entity_level", "manufacturer", "entity")
_ENTITY_NAME = {
    "aircraft": "aircraft_id",
    "model": "model",
    "manufacturer": "manufacturer",
}
_PERIOD_NAME = {"month": "month_code", "year": "CAST(year AS STRING)"}

_USAGE_MEASURES = ("flight_hours", "flight_cycles")
_DOWNTIME_MEASURES = ("adoss", "adosu")
_DISRUPTION_MEASURES = ("delays", "cancellations", "total_delay_minutes")

# Convert stored durations to microseconds, the unit the KPI formulas expect.
TO_MICROS_EXPRS = {
    "flight_hours": f"flight_hours * {HOUR}BD AS flight_micros",
    "adoss": f"adoss * {DAY}BD AS programmed_micros",
    "adosu": f"adosu * {DAY}BD AS unprogrammed_micros",
    "total_delay_minutes": f"total_delay_minutes * {MINUTE}BD AS delay_micros",
}


def _aggregate_by_period(
    warehouse: Warehouse,
    monthly_df: DataFrame,
    periods: Sequence[str],
    measures: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Sum monthly rows per aircraft and ``period``, formatted as ``yyyy-MM`` or ``yyyy``."""
    period_exprs = ", ".join(_PERIOD_NAME[period] for period in dict.fromkeys(periods))
    period_df = monthly_df.join(warehouse.dimension(DIM_MONTH), "month_code")
    period_df = period_df.selectExpr("*", f"explode(array({period_exprs})) AS period")
    return summarize(
        period_df, ["aircraft_id", "period", *group_cols], **sum_aggregates(*measures)
    )


def _aggregate_by_entity(
    warehouse: Warehouse,
    aircraft_totals: DataFrame,
    levels: Sequence[str],
    measures: Sequence[str],
    group_cols: Sequence[str],
) -> DataFrame:
    """Roll up rows unique per aircraft and ``group_cols`` to each of ``levels``, adding an ``aircraft`` count."""
    joined = aircraft_totals.join(warehouse.dimension(DIM_AIRCRAFT), "aircraft_id")
    level_dfs = []
    if level_exprs := [
        f"'{level}', {_ENTITY_NAME[level]}"
        for level in dict.fromkeys(levels)
        if level != "aircraft"
    ]:
        unpivoted = joined.selectExpr(
            "*",
            f"stack({len(level_exprs)}, {', '.join(level_exprs)}) AS (entity_level, entity)",
        )
        level_dfs.append(
            summarize(
                unpivoted,
                [*_ENTITY_COLUMNS, *group_cols],
                aircraft="count(*)",
                **sum_aggregates(*measures),
            )
        )
    if "aircraft" in levels:
        aircraft_exprs = (
            "'aircraft' AS entity_level",
            "manufacturer",
            "aircraft_id AS entity",
            "1L AS aircraft",
        )
        level_dfs.append(joined.selectExpr(*aircraft_exprs, *group_cols, *measures))
    return stack(level_dfs).selectExpr(
        "*",
        *(
            TO_MICROS_EXPRS[measure]
            for measure in measures
            if measure in TO_MICROS_EXPRS
        ),
    )


def _totals(
    warehouse: Warehouse,
    monthly_df: DataFrame,
    measures: Sequence[str],
    levels: Sequence[str],
    periods: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    aircraft_totals = _aggregate_by_period(
        warehouse, monthly_df, periods, measures, group_cols
    )
    return _aggregate_by_entity(
        warehouse, aircraft_totals, levels, measures, ["period", *group_cols]
    )


def _aggregate_manufacturer_years(
    warehouse: Warehouse,
    monthly_df: DataFrame,
    measures: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    totals = _totals(
        warehouse, monthly_df, measures, ["manufacturer"], ["year"], group_cols
    )
    return totals.withColumnRenamed("period", "year").drop("entity_level", "entity")


def read_logbook_with_reporters(warehouse: Warehouse) -> DataFrame:
    """Read the logbook fact, enriched with each reporter's ``role`` and ``airport_code``."""
    reporters = warehouse.dimension(DIM_REPORTEUR).withColumnRenamed("type", "role")
    return lookup_join(warehouse.read(FACT_LOGBOOK), reporters, ["reporteur_id"])


def utilization(warehouse: Warehouse) -> DataFrame:
    """Compute the twelve utilization KPIs, grouped and sorted by manufacturer and year."""
    totals = _aggregate_manufacturer_years(
        warehouse,
        warehouse.read(FACT_FLIGHT_MONTHLY),
        _USAGE_MEASURES + _DOWNTIME_MEASURES + _DISRUPTION_MEASURES,
    )
    key_cols = ["manufacturer", "year"]
    return kpi.published(
        kpi.with_reliability(kpi.with_availability(totals)),
        key_cols,
        kpi.UTILIZATION_KPIS,
        10,
    ).sort(key_cols)


def _compute_yearly_report_rates(
    warehouse: Warehouse, logbook: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    report_totals = _aggregate_manufacturer_years(
        warehouse, logbook, ["logbook_entries"], group_cols
    )
    usage_totals = _aggregate_manufacturer_years(
        warehouse, warehouse.read(FACT_FLIGHT_MONTHLY), _USAGE_MEASURES
    )
    rates = kpi.with_report_rates(
        report_totals.join(usage_totals, ["manufacturer", "year"]), "logbook_entries"
    )
    key_cols = ["manufacturer", "year", *group_cols]
    return kpi.published(rates, key_cols, kpi.REPORT_RATE_KPIS, 10).sort(key_cols)


def reporting(warehouse: Warehouse) -> DataFrame:
    """Compute reports per 1,000 flight hours and per 100 cycles, grouped and sorted by manufacturer and year."""
    return _compute_yearly_report_rates(warehouse, warehouse.read(FACT_LOGBOOK), [])


def reporting_per_role(warehouse: Warehouse) -> DataFrame:
    """Compute report rates by reporter role, using total hours and cycles as the denominators for every role."""
    return _compute_yearly_report_rates(
        warehouse, read_logbook_with_reporters(warehouse), ["role"]
    )


def _format_usage_kpis(totals: DataFrame, period_col: str) -> DataFrame:
    hours_expr = "CAST(flight_hours AS DECIMAL(18, 2)) AS flight_hours"
    select_exprs = [
        *_ENTITY_COLUMNS,
        period_col,
        "aircraft",
        hours_expr,
        "CAST(flight_cycles AS BIGINT) AS flight_cycles",
    ]
    return kpi.published(kpi.with_usage(totals), select_exprs, kpi.USAGE_KPIS, 10)


def daily_usage(warehouse: Warehouse, levels: Sequence[str] = LEVELS) -> DataFrame:
    """Compute total and per-aircraft flight hours and take-offs by entity and day."""
    totals = _aggregate_by_entity(
        warehouse,
        warehouse.read(FACT_FLIGHT_DAILY),
        levels,
        _USAGE_MEASURES,
        ["date_code"],
    )
    return _format_usage_kpis(totals, "date_code")


def usage(
    warehouse: Warehouse,
    levels: Sequence[str] = LEVELS,
    periods: Sequence[str] = PERIODS,
) -> DataFrame:
    """Compute total and per-aircraft flight hours and take-offs by entity and month or year."""
    return _format_usage_kpis(
        _totals(
            warehouse,
            warehouse.read(FACT_FLIGHT_MONTHLY),
            _USAGE_MEASURES,
            levels,
            periods,
        ),
        "period",
    )


def availability(
    warehouse: Warehouse,
    levels: Sequence[str] = LEVELS,
    periods: Sequence[str] = PERIODS,
) -> DataFrame:
    """Compute days in and out of service, daily utilization and daily cycles per entity and month or year."""
    totals = _totals(
        warehouse,
        warehouse.read(FACT_FLIGHT_MONTHLY),
        _USAGE_MEASURES + _DOWNTIME_MEASURES,
        levels,
        periods,
    )
    period_days_expr = f"IF(contains(period, '-'), day(last_day(CAST(period AS DATE))), {kpi.DAYS_PER_YEAR})"
    return kpi.published(
        kpi.with_availability(totals, period_days_expr),
        [*_ENTITY_COLUMNS, "period"],
        kpi.AVAILABILITY_KPIS,
        10,
    )


def reliability(
    warehouse: Warehouse,
    levels: Sequence[str] = LEVELS,
    periods: Sequence[str] = PERIODS,
) -> DataFrame:
    """Compute delay and cancellation rates, dispatch reliability and mean delay per entity and period with flights."""
    months_with_flights = warehouse.read(FACT_FLIGHT_MONTHLY).filter(
        "flight_cycles > 0 OR cancellations > 0"
    )
    totals = _totals(
        warehouse,
        months_with_flights,
        ("flight_cycles", *_DISRUPTION_MEASURES),
        levels,
        periods,
    )
    return kpi.published(
        kpi.with_reliability(totals),
        [*_ENTITY_COLUMNS, "period"],
        kpi.RELIABILITY_KPIS,
        18,
    )


def report_rates(
    warehouse: Warehouse,
    levels: Sequence[str] = LEVELS,
    periods: Sequence[str] = PERIODS,
) -> DataFrame:
    """Compute overall, pilot (``p``) and maintenance (``m``) rates per entity and period with reports and cycles."""
    reports = read_logbook_with_reporters(warehouse).selectExpr(
        "aircraft_id",
        "month_code",
        "logbook_entries AS reports",
        f"IF(role = '{PILOT}', logbook_entries, 0) AS by_pilots",
        f"IF(role = '{MECHANIC}', logbook_entries, 0) AS by_mechanics",
    )
    count_cols = {"": "reports", "p": "by_pilots", "m": "by_mechanics"}
    monthly_df = stack([reports, warehouse.read(FACT_FLIGHT_MONTHLY)])
    rates = _totals(
        warehouse, monthly_df, (*count_cols.values(), *_USAGE_MEASURES), levels, periods
    )
    rates = rates.filter("reports > 0 AND flight_cycles > 0")
    for prefix, count_col in count_cols.items():
        rates = kpi.with_report_rates(rates, count_col, prefix)
    return kpi.published(
        rates,
        [*_ENTITY_COLUMNS, "period"],
        [p + rate for p in count_cols for rate in kpi.REPORT_RATE_KPIS],
        18,
    )


def maintenance_report_rates(
    warehouse: Warehouse, levels: Sequence[str] = LEVELS
) -> DataFrame:
    """Compute maintenance report rates per entity and reporter airport, over the entity's all-time hours and cycles."""
    logbook = read_logbook_with_reporters(warehouse).filter(f"role = '{MECHANIC}'")
    report_totals = summarize(
        logbook, ["aircraft_id", "airport_code"], reports="sum(logbook_entries)"
    )
    usage_totals = summarize(
        warehouse.read(FACT_FLIGHT_MONTHLY),
        ["aircraft_id"],
        **sum_aggregates(*_USAGE_MEASURES),
    )
    totals = _aggregate_by_entity(
        warehouse, report_totals, levels, ["reports"], ["airport_code"]
    ).join(
        _aggregate_by_entity(warehouse, usage_totals, levels, _USAGE_MEASURES, []),
        list(_ENTITY_COLUMNS),
        "left",
    )
    rates = kpi.with_report_rates(totals, prefix="m")
    return kpi.published(
        rates, [*_ENTITY_COLUMNS, "airport_code", "reports"], ["mrrh", "mrrc"], 18
    )
