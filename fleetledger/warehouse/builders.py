"""Build dimension and fact rows from cleaned data. Measures are not rounded until a fact table is built."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, year

from fleetledger.cleaning.rules import ALL_RULES, CleaningRules
from fleetledger.functions.clock import DAY, HOUR, MINUTE, exact_total, month_code
from fleetledger.functions.rounding import round_to_hundredths, round_half_even
from fleetledger.operators.frames import summarize, sum_aggregates

FLIGHT_TOTALS = (
    "flight_micros",
    "flight_cycles",
    "cancellations",
    "delays",
    "delay_micros",
)
SLOT_TOTALS = ("programmed_micros", "unprogrammed_micros")


def flight_totals(
    flights: DataFrame,
    period_cols: Sequence[str | Column],
    rules: CleaningRules = ALL_RULES,
) -> DataFrame:
    """Aggregate cleaned flights into ``FLIGHT_TOTALS`` and first and last dates per aircraft and ``period_cols``."""
    # The total duration of non-overlapping flights is bounded by the date range, so it cannot overflow a bigint.
    sum_expr = (
        (lambda micros: f"coalesce(sum({micros}), 0)")
        if rules.drop_overlaps
        else exact_total
    )
    return summarize(
        flights,
        ["aircraft_id", *period_cols],
        flight_micros=sum_expr("flight_micros"),
        flight_cycles="count_if(completed)",
        cancellations="count_if(cancelled)",
        delays="count_if(delayed)",
        delay_micros=sum_expr("IF(delayed, late_micros, 0)"),
        first_day="min(date_code)",
        last_day="max(date_code)",
    )


def aircraft_months(
    flight_totals_df: DataFrame, slot_totals_df: DataFrame
) -> DataFrame:
    """Full outer join flight and slot totals per aircraft and ``month``, filling missing totals with zero."""
    join_keys = ["aircraft_id", "month"]
    joined = summarize(
        flight_totals_df, join_keys, **sum_aggregates(*FLIGHT_TOTALS)
    ).join(slot_totals_df, join_keys, "full")
    return joined.selectExpr(
        *join_keys,
        *(
            f"coalesce({measure}, 0) AS {measure}"
            for measure in FLIGHT_TOTALS + SLOT_TOTALS
        ),
    )


def build_month_dimension(totals: DataFrame) -> DataFrame:
    """Build the month dimension from months with at least one cleaned flight."""
    months = totals.select("month").distinct()
    return months.select(
        month_code("month").alias("month_code"), year("month").alias("year")
    )


def build_date_dimension(flight_days: DataFrame) -> DataFrame:
    """Build a sparse date dimension from dates with at least one cleaned flight, including cancelled flights."""
    return (
        flight_days.select("date_code")
        .distinct()
        .withColumn("month_code", month_code("date_code"))
    )


def build_reporter_dimension(
    report_counts: DataFrame, personnel: DataFrame
) -> DataFrame:
    """Build one row per reporter with a valid report, flagging ``several_classes`` and ``several_airports``.

    The role is derived from the reports, not the personnel file: it is the reporter's most frequent class, with ties
    broken by the lowest value. The airport is the lowest listed code, or an empty string if there is none.
    """
    class_counts = summarize(
        report_counts,
        ["reporteur_id", "reporteurclass"],
        entries="sum(logbook_entries)",
    )
    roles = summarize(
        class_counts,
        ["reporteur_id"],
        type="min_by(reporteurclass, struct(-entries, reporteurclass))",
        several_classes="count(*) > 1",
    )
    airports = summarize(
        personnel,
        [col("reporteurid").alias("reporteur_id")],
        airport_code="min(airport)",
        several_airports="min(airport) < max(airport)",
    )
    return roles.join(airports, "reporteur_id", "left").fillna(
        {"airport_code": "", "several_airports": False}
    )


def daily_fact(flight_days: DataFrame) -> DataFrame:
    return flight_days.withColumn(
        "flight_hours", round_to_hundredths("flight_micros", HOUR)
    )


def build_monthly_fact(monthly_totals: DataFrame) -> DataFrame:
    """Round the exact ``aircraft_months`` totals once; the result can differ from the sum of rounded daily values."""
    return monthly_totals.withColumns(
        {
            "month_code": month_code("month"),
            "flight_hours": round_to_hundredths("flight_micros", HOUR),
            "adoss": round_to_hundredths("programmed_micros", DAY),
            "adosu": round_to_hundredths("unprogrammed_micros", DAY),
            "total_delay_minutes": round_half_even("delay_micros", MINUTE),
        }
    )


def build_logbook_fact(report_counts: DataFrame) -> DataFrame:
    """Sum valid report counts per aircraft, month and reporter, across all reporter classes."""
    entries = summarize(
        report_counts,
        ["aircraft_id", "month", "reporteur_id"],
        **sum_aggregates("logbook_entries"),
    )
    return entries.withColumn("month_code", month_code("month"))
