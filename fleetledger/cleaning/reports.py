"""Post-flight report cleaning."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, expr, isnull, lit, when

from fleetledger.cleaning.fleet import rename_to_aircraft_id, join_fleet
from fleetledger.cleaning.flights import clean_flights, repaired_flights
from fleetledger.cleaning.rules import ALL_RULES, CleaningRules
from fleetledger.functions.clock import month_start
from fleetledger.operators.frames import summarize


class FlightDateRange(NamedTuple):
    """The first and last dates with a clean flight; both are ``None`` if there are no clean flights."""

    first_day: date | None
    last_day: date | None


def _get_clean_date_range(flights: DataFrame, rules: CleaningRules) -> FlightDateRange:
    return FlightDateRange(
        *clean_flights(flights, rules)
        .selectExpr("min(date_code)", "max(date_code)")
        .first()
    )


def _is_relevant_to_day(day: Row) -> Column:
    """Return a predicate matching a day's raw flights and any others that may depart while one of them is airborne."""
    time_bounds = [
        lit(time).cast("timestamp_ntz")
        for time in (day.first_departure, day.last_arrival)
    ]
    is_same_day = col("scheduleddeparture").cast("date") == lit(day.date_code)
    return (
        is_same_day
        | col("actualdeparture").between(*time_bounds)
        | col("actualarrival").between(*time_bounds)
    )


def flight_span(
    flights: DataFrame, rules: CleaningRules = ALL_RULES
) -> FlightDateRange:
    """Return the date range of the clean flights in the raw input.

    Only the first and last dates need validation. Cancelled flights are always clean, so one is enough to confirm its
    date; otherwise only the flights relevant to those dates are cleaned. A full sort is needed only if cleaning drops
    every flight on one of those dates.
    """
    daily_df = summarize(
        repaired_flights(flights, rules).filter(
            "date_code IS NOT NULL AND (cancelled OR completed)"
        ),
        ["date_code"],
        settled="bool_or(cancelled)",
        first_departure="string(min(departure))",
        last_arrival="string(max(arrival))",
    )
    first_day, last_day = daily_df.selectExpr(
        "min(struct(*))", "max(struct(*))"
    ).first()
    if first_day is None:
        return FlightDateRange(None, None)
    candidate_range = FlightDateRange(first_day.date_code, last_day.date_code)
    boundary_flights = flights.filter(
        _is_relevant_to_day(first_day) | _is_relevant_to_day(last_day)
    )
    if (first_day.settled and last_day.settled) or _get_clean_date_range(
        boundary_flights, rules
    ) == candidate_range:
        return candidate_range
    return _get_clean_date_range(flights, rules)


def find_unknown_aircraft_reports(reports: DataFrame, fleet: DataFrame) -> DataFrame:
    """Return reports whose registration is null or has no exact match in the fleet."""
    unmatched_df = join_fleet(rename_to_aircraft_id(reports), fleet, "left_anti")
    return unmatched_df.selectExpr(
        "reportid", "aircraft_id AS aircraftregistration", "reporteurid"
    )


def classify_report(span: FlightDateRange, rules: CleaningRules = ALL_RULES) -> Column:
    """Return the status of a report on a known aircraft: ``kept``, or the first applicable rejection reason.

    Reports outside the flight date range cannot be used for rates, as there are no hours or cycles to divide by.
    """
    status = when(isnull("reportingdate"), "no_date")
    if rules.limit_report_dates:
        is_in_range = col("reportingdate").between(
            lit(span.first_day), lit(span.last_day)
        )
        status = status.when(~is_in_range.eqNullSafe(True), "outside_flights")
    if rules.require_reporter:
        status = status.when(
            expr("reporteurid IS NULL OR reporteurclass IS NULL"), "no_reporter"
        )
    return status.otherwise("kept")


def count_valid_reports(
    reports: DataFrame,
    fleet: DataFrame,
    span: FlightDateRange,
    rules: CleaningRules = ALL_RULES,
) -> DataFrame:
    """Count valid reports as ``logbook_entries`` per aircraft, ``month``, reporter and ``reporteurclass``."""
    valid_df = rename_to_aircraft_id(reports).filter(
        classify_report(span, rules) == "kept"
    )
    grain = [
        "aircraft_id",
        month_start("reportingdate").alias("month"),
        "reporteurid",
        "reporteurclass",
    ]
    counts = summarize(valid_df, grain, logbook_entries="count(*)").withColumnRenamed(
        "reporteurid", "reporteur_id"
    )
    return join_fleet(counts, fleet, "left_semi", count_in=valid_df)
