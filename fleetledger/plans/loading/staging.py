"""Staging datasets: cleaned source data with derived metrics, before rounding and dimension validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fleetledger.cleaning.fleet import read_fleet
from fleetledger.cleaning.flights import clean_flights
from fleetledger.cleaning.reports import flight_span, count_valid_reports
from fleetledger.cleaning.rules import ALL_RULES, CleaningRules
from fleetledger.cleaning.slots import aggregate_slots_by_month
from fleetledger.functions.clock import DAY, HOUR, MINUTE, month_code
from fleetledger.operators.frames import summarize
from fleetledger.operators.skew import lookup_join
from fleetledger.sources import Sources, read_source
from fleetledger.storage.workspace import stage_as_parquet
from fleetledger.warehouse.builders import flight_totals


def stage_clean_flights(
    spark: SparkSession, sources: Sources, *, rules: CleaningRules = ALL_RULES
) -> DataFrame:
    """Return cleaned flights with date, month, flight hours and delay. All metrics are 0 for cancelled flights."""
    cleaned_flights = clean_flights(read_source(spark, sources, "flights"), rules)
    return cleaned_flights.withColumn("month_code", month_code("date_code")).selectExpr(
        "legid",
        "aircraft_id",
        "date_code",
        "month_code",
        f"coalesce(flight_micros, 0) / {HOUR} AS flight_hours",
        "CAST(completed AS INT) AS is_takeoff",
        "CAST(delayed AS INT) AS is_delayed",
        f"IF(delayed, late_micros, 0) / {MINUTE} AS delay_minutes",
    )


def stage_flight_days(
    spark: SparkSession, sources: Sources, *, rules: CleaningRules = ALL_RULES
) -> DataFrame:
    """Aggregate flight hours, cycles, cancellations and delays by aircraft and day.

    The daily fact table keeps only hours and cycles.
    """
    cleaned_flights = clean_flights(read_source(spark, sources, "flights"), rules)
    return flight_totals(cleaned_flights, ["date_code"], rules).selectExpr(
        "aircraft_id",
        "date_code",
        f"flight_micros / {HOUR}D AS flight_hours",
        "flight_cycles",
        "cancellations",
        "delays",
        f"delay_micros / {MINUTE}D AS delay_minutes",
    )


def stage_logbook_counts(
    spark: SparkSession, sources: Sources, *, rules: CleaningRules = ALL_RULES
) -> DataFrame:
    """Count valid reports by aircraft, month, reporter and reporter class as filed. The fact table drops the class."""
    flight_date_range = flight_span(read_source(spark, sources, "flights"), rules)
    reports = read_source(spark, sources, "postflight_reports")
    return count_valid_reports(
        reports, read_fleet(spark, sources), flight_date_range, rules
    ).select(
        "aircraft_id",
        month_code("month").alias("month_code"),
        "reporteur_id",
        "reporteurclass",
        "logbook_entries",
    )


def stage_maintenance_days(spark: SparkSession, sources: Sources) -> DataFrame:
    """Sum booked days out of service by aircraft and month, as scheduled (``adoss``) and unscheduled (``adosu``)."""
    return aggregate_slots_by_month(
        read_source(spark, sources, "maintenance_slots")
    ).select(
        "aircraft_id",
        month_code("month").alias("month_code"),
        "slots",
        expr(f"programmed_micros / {DAY}D AS adoss"),
        expr(f"unprogrammed_micros / {DAY}D AS adosu"),
    )


def fleet_roster(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return each fleet aircraft with its manufacturer's aircraft and model counts."""
    fleet = read_fleet(spark, sources)
    manufacturer_counts = stage_as_parquet(
        summarize(
            fleet, ["manufacturer"], aircraft="count(*)", models="count(DISTINCT model)"
        )
    )
    return lookup_join(fleet, manufacturer_counts, ["manufacturer"], counted="aircraft")


def fleet_by_manufacturer(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return the sorted registrations, aircraft count and model count for each manufacturer.

    A manufacturer's registrations form a single array that must fit in one task; ``fleet_roster`` has no such limit.
    """
    per_model = summarize(
        read_fleet(spark, sources),
        ["manufacturer", "model"],
        codes="collect_list(aircraft_id)",
    )
    return summarize(
        per_model,
        ["manufacturer"],
        aircraft="sum(size(codes))",
        models="count(*)",
        registrations="sort_array(flatten(collect_list(codes)))",
    )
