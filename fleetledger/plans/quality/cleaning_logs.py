"""Logs of source rows repaired or rejected during cleaning, and monthly row count reconciliations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit

from fleetledger.cleaning.fleet import rename_to_aircraft_id, read_fleet
from fleetledger.cleaning.flights import (
    DELAY_LIMIT,
    build_aircraft_timelines,
    get_completed_flights,
    annotate_flights,
    with_overlaps,
)
from fleetledger.cleaning.reports import (
    flight_span,
    classify_report,
    find_unknown_aircraft_reports,
)
from fleetledger.functions.clock import (
    HOUR,
    month_code,
    month_start,
    sum_duration,
    year_code,
)
from fleetledger.operators.frames import summarize, sum_aggregates
from fleetledger.operators.integrity import with_exists_flag
from fleetledger.operators.timeline import adjacent_value
from fleetledger.sources import Sources, read_source
from fleetledger.storage.tables import replace_table
from fleetledger.storage.workspace import resolve_output_folder
from fleetledger.warehouse.model import REJECTS_AIRCRAFT, REJECTS_OVERLAP


def swapped_time_repairs(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return flights whose actual departure and arrival were swapped, with the corrected times."""
    repaired_df = get_completed_flights(read_source(spark, sources, "flights")).filter(
        "swapped"
    )
    return repaired_df.selectExpr(
        "legid",
        "aircraft_id",
        "departure AS repaired_departure",
        "arrival AS repaired_arrival",
        f"flight_micros / {HOUR} AS flight_hours",
    )


def overlap_reject_log(
    spark: SparkSession, sources: Sources, output: str | None = None
) -> DataFrame:
    """Log every flight that is rejected because its aircraft's next flight departs before it arrives."""
    rejected_df = annotate_flights(read_source(spark, sources, "flights")).filter(
        "overlapped"
    )
    log_df = REJECTS_OVERLAP.typed(
        rejected_df.withColumnRenamed("departure", "removed_departure")
    )
    return replace_table(
        log_df, f"{resolve_output_folder(spark, output)}/{REJECTS_OVERLAP.name}"
    )


def unknown_aircraft_reject_log(
    spark: SparkSession, sources: Sources, output: str | None = None
) -> DataFrame:
    """Log every post-flight report whose registration is not in the aircraft lookup."""
    log_df = find_unknown_aircraft_reports(
        read_source(spark, sources, "postflight_reports"), read_fleet(spark, sources)
    )
    return replace_table(
        log_df, f"{resolve_output_folder(spark, output)}/{REJECTS_AIRCRAFT.name}"
    )


def flight_cleaning_summary(spark: SparkSession, sources: Sources) -> DataFrame:
    """Reconcile monthly flight counts: cancelled, incomplete, overlapped and flown rows sum to the raw row count."""
    summary_df = summarize(
        annotate_flights(read_source(spark, sources, "flights")),
        [month_start("date_code").alias("month_code")],
        raw_rows="count(*)",
        cancelled_rows="count_if(cancelled)",
        incomplete_rows="count_if(NOT cancelled AND NOT completed)",
        overlap_rows="count_if(overlapped)",
        flown_rows="count_if(completed AND NOT overlapped)",
        swapped_rows="count_if(swapped)",
        very_late_rows=f"count_if(NOT overlapped AND late_micros >= {DELAY_LIMIT})",
        overlap_hours=sum_duration(HOUR, "IF(overlapped, flight_micros, 0)"),
        flown_hours=sum_duration(HOUR, "IF(overlapped, 0, flight_micros)"),
    )
    return summary_df.withColumn("month_code", month_code("month_code"))


def overlap_losses_by_aircraft(spark: SparkSession, sources: Sources) -> DataFrame:
    """Summarize the flights and hours dropped by the overlap rule per aircraft and year.

    Dropping duplicate flights loses no data. A high share of other overlaps means that several aircraft share one
    registration, and that its KPIs understate actual usage.
    """
    flights = read_source(spark, sources, "flights")
    completed_df = get_completed_flights(flights)
    flagged_df = with_overlaps(
        completed_df,
        build_aircraft_timelines(flights),
        next_arrival=adjacent_value("arrival"),
    )
    losses_df = summarize(
        flagged_df,
        ["aircraft_id", year_code("date_code").alias("year")],
        completed="count(*)",
        overlapped="count_if(overlapped)",
        entered_twice="count_if(overlapped AND next_departure = departure AND next_arrival = arrival)",
        completed_hours=sum_duration(HOUR, "flight_micros"),
        overlapped_hours=sum_duration(HOUR, "IF(overlapped, flight_micros, 0)"),
    )
    return losses_df.filter("overlapped > 0").selectExpr(
        "*", "(overlapped - entered_twice) / completed AS conflict_share"
    )


def report_cleaning_summary(spark: SparkSession, sources: Sources) -> DataFrame:
    """Count all raw reports by month and cleaning outcome, including those that a load drops without logging."""
    span = flight_span(read_source(spark, sources, "flights"))
    per_aircraft_df = summarize(
        rename_to_aircraft_id(read_source(spark, sources, "postflight_reports")),
        [
            "aircraft_id",
            month_start("reportingdate").alias("month"),
            classify_report(span).alias("if_listed"),
        ],
        reports="count(*)",
    )
    classified_df = with_exists_flag(
        per_aircraft_df, "aircraft_id", read_fleet(spark, sources), "listed"
    ).withColumns(
        {
            "month_code": coalesce(month_code("month"), lit("unknown")),
            "outcome": expr("IF(listed, if_listed, 'unknown_aircraft')"),
        }
    )
    return summarize(
        classified_df, ["month_code", "outcome"], **sum_aggregates("reports")
    ).withColumns(
        {
            "first_flight_day": lit(span.first_day).cast("date"),
            "last_flight_day": lit(span.last_day).cast("date"),
        }
    )
