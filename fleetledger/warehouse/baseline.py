"""The three main KPI queries computed directly from raw sources, as a baseline for validating the warehouse.

No rows are repaired or dropped, and delays have no upper limit. The measures are reimplemented here rather than
imported from the cleaning code, so that comparing the results is an independent test of that code.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, expr, year

from fleetledger.cleaning.fleet import rename_to_aircraft_id
from fleetledger.cleaning.flights import DELAY_THRESHOLD
from fleetledger.functions import kpi
from fleetledger.functions.clock import exact_total, micros_between
from fleetledger.operators.frames import stack, summarize, sum_aggregates
from fleetledger.warehouse.builders import FLIGHT_TOTALS, SLOT_TOTALS

# Aircraft from these manufacturers are grouped by manufacturer. Others are reported by registration so they stand out.
MAIN_MANUFACTURERS = ("Veltrane", "Korvanth")


def aggregate_yearly_flights(flights: DataFrame) -> DataFrame:
    """Return raw flight totals per registration and year."""
    flight_measures = rename_to_aircraft_id(flights).withColumns(
        {
            "year": year("scheduleddeparture"),
            "airborne": micros_between(
                "actualdeparture", "IF(cancelled, NULL, actualarrival)"
            ),
            "late": micros_between(
                "scheduledarrival", "IF(cancelled, NULL, actualarrival)"
            ),
        }
    )
    return summarize(
        flight_measures,
        ["aircraft_id", "year"],
        flight_micros=exact_total("airborne"),
        flight_cycles="count_if(NOT cancelled)",
        cancellations="count_if(cancelled)",
        delays=f"count_if(late > {DELAY_THRESHOLD})",
        delay_micros=exact_total(f"IF(late > {DELAY_THRESHOLD}, late, 0)"),
    )


def aggregate_aircraft_years(flights: DataFrame, slots: DataFrame) -> DataFrame:
    """Return raw flight and slot totals per registration and year, including null registrations."""
    slot_durations = rename_to_aircraft_id(slots).withColumns(
        {
            "year": year("scheduleddeparture"),
            "booked": micros_between("scheduleddeparture", "scheduledarrival"),
        }
    )
    yearly_slot_totals = summarize(
        slot_durations,
        ["aircraft_id", "year"],
        programmed_micros=exact_total("IF(programmed, booked, 0)"),
        unprogrammed_micros=exact_total("IF(programmed, 0, booked)"),
    )
    combined = stack([aggregate_yearly_flights(flights), yearly_slot_totals])
    return summarize(
        combined,
        ["aircraft_id", "year"],
        **sum_aggregates(*FLIGHT_TOTALS, *SLOT_TOTALS),
    )


def aggregate_yearly_reports(reports: DataFrame, per_role: bool) -> DataFrame:
    """Count raw ``reports`` per registration and year, and by each report's class (``role``) if ``per_role`` is set."""
    reports_with_year = rename_to_aircraft_id(reports).selectExpr(
        "aircraft_id", "year(reportingdate) AS year", "reporteurclass AS role"
    )
    grain = ["aircraft_id", "year", "role"] if per_role else ["aircraft_id", "year"]
    return summarize(
        reports_with_year.filter("year IS NOT NULL"), grain, reports="count(*)"
    )


def _with_group_labels(
    aircraft_totals: DataFrame, fleet: DataFrame, manufacturers: Sequence[str]
) -> DataFrame:
    manufacturer_lookup = fleet.filter(col("manufacturer").isin(list(manufacturers)))
    return aircraft_totals.join(manufacturer_lookup, "aircraft_id", "left").withColumns(
        {
            "manufacturer": coalesce("manufacturer", "aircraft_id"),
            "year": expr("CAST(year AS STRING)"),
        }
    )


def _format_sorted_kpis(
    df: DataFrame, group_columns: Sequence[str], kpis: Sequence[str]
) -> DataFrame:
    return kpi.published(df, group_columns, kpis, 18).orderBy(
        *map(asc_nulls_last, group_columns)
    )


def utilization(
    flights: DataFrame,
    slots: DataFrame,
    fleet: DataFrame,
    manufacturers: Sequence[str] = MAIN_MANUFACTURERS,
) -> DataFrame:
    """Return the twelve utilization KPIs, grouped and sorted by manufacturer and year."""
    group_columns = ["manufacturer", "year"]
    aircraft_totals = _with_group_labels(
        aggregate_aircraft_years(flights, slots), fleet, manufacturers
    )
    totals = summarize(
        aircraft_totals,
        group_columns,
        aircraft="count(aircraft_id)",
        **sum_aggregates(*FLIGHT_TOTALS, *SLOT_TOTALS),
    )
    return _format_sorted_kpis(
        kpi.with_reliability(kpi.with_availability(totals)),
        group_columns,
        kpi.UTILIZATION_KPIS,
    )


def reporting(
    flights: DataFrame,
    reports: DataFrame,
    fleet: DataFrame,
    manufacturers: Sequence[str] = MAIN_MANUFACTURERS,
    *,
    per_role: bool = False,
) -> DataFrame:
    """Return reports per 1,000 flight hours and per 100 cycles, grouped and sorted by manufacturer, year and optionally role."""
    join_keys = ["manufacturer", "year"]
    group_columns = [*join_keys, "role"] if per_role else join_keys
    report_counts = summarize(
        _with_group_labels(
            aggregate_yearly_reports(reports, per_role), fleet, manufacturers
        ),
        group_columns,
        **sum_aggregates("reports"),
    )
    flight_totals = _with_group_labels(
        aggregate_yearly_flights(flights), fleet, manufacturers
    )
    rates = kpi.with_report_rates(
        report_counts.join(
            summarize(
                flight_totals,
                join_keys,
                **sum_aggregates("flight_micros", "flight_cycles"),
            ),
            join_keys,
        )
    )
    return _format_sorted_kpis(rates, group_columns, kpi.REPORT_RATE_KPIS)
