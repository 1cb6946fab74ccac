"""Reliability monitoring based on logbook reports and defect-related operational interruptions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    explode,
    expr,
    stddev_samp,
    when,
)

from fleetledger.cleaning.fleet import (
    MODEL_COLUMNS,
    rename_to_aircraft_id,
    join_fleet,
    read_fleet,
)
from fleetledger.cleaning.flights import (
    build_aircraft_timelines,
    flown_flights,
    repaired_flights,
    with_measures,
)
from fleetledger.functions.clock import MINUTE, month_code, month_start, sum_duration
from fleetledger.functions.codes import ata_chapter, is_subsystem
from fleetledger.functions.sketches import distinct_estimate, distinct_sketch
from fleetledger.operators.frames import summarize, sum_aggregates
from fleetledger.operators.intervals import with_session_start
from fleetledger.operators.skew import lookup_join
from fleetledger.operators.timeline import Timelines, running_max
from fleetledger.plans.operations.utilization import aggregate_model_months
from fleetledger.sources import Sources, read_source
from fleetledger.storage.tables import replace_table
from fleetledger.storage.workspace import resolve_output_folder, stage_as_parquet

# Minimum number of monthly rates needed to compute an alert level, and the tolerance for floating-point error.
_MIN_BASELINE_MONTHS = 6
_ALERT_MARGIN = 1e-6


def _read_dated_reports(spark: SparkSession, sources: Sources) -> DataFrame:
    reports = rename_to_aircraft_id(read_source(spark, sources, "postflight_reports"))
    return reports.filter("aircraft_id IS NOT NULL AND reportingdate IS NOT NULL")


def reports_with_last_flight(spark: SparkSession, sources: Sources) -> DataFrame:
    """As-of join each report to its aircraft's latest flown flight that arrived on or before the reporting date."""
    flights = read_source(spark, sources, "flights")
    reports = _read_dated_reports(spark, sources)
    timelines = build_aircraft_timelines(flights, reports)
    arrival_date = expr("CAST(arrival AS DATE) AS day")
    last_flight_per_day = summarize(
        flown_flights(flights, timelines),
        ["aircraft_id", arrival_date],
        leg="max(struct(arrival, legid))",
    )
    reports = reports.select("reportid", "aircraft_id", "reportingdate").distinct()
    return timelines.as_of(
        reports,
        last_flight_per_day,
        "day",
        "<=",
        "reportingdate",
        leg=running_max("leg"),
    ).selectExpr(
        *reports.columns,
        "leg.legid",
        "leg.arrival",
        "datediff(reportingdate, CAST(leg.arrival AS DATE)) AS days_since",
    )


def repeat_defects(
    spark: SparkSession,
    sources: Sources,
    *,
    max_gap_days: int = 10,
    min_reports: int = 3,
) -> DataFrame:
    """Find recurring defects by sessionizing reports per aircraft and subsystem, allowing gaps of ``max_gap_days``."""
    defect_keys = ["aircraft_id", "subsystem"]
    reports = _read_dated_reports(spark, sources).filter(is_subsystem("subsystem"))
    reports = reports.select(*defect_keys, "reportingdate", "reportid", "reporteurid")

    def aggregate_sessions(df: DataFrame, timelines: Timelines) -> DataFrame:
        return summarize(
            with_session_start(
                df, timelines, "reportingdate", "reportingdate", f"{max_gap_days} DAYS"
            ),
            [*defect_keys, col("session_start").alias("first_day")],
            last_day="max(reportingdate)",
            reports="count(DISTINCT reportid)",
            reporters="count(DISTINCT reporteurid)",
        )

    sessions = Timelines(reports, *defect_keys).chain(reports, aggregate_sessions)
    fleet_aircraft_ids = read_fleet(spark, sources).select("aircraft_id")
    return sessions.filter(f"reports >= {min_reports}").join(
        fleet_aircraft_ids, "aircraft_id"
    )


def report_rate_alerts(spark: SparkSession, sources: Sources) -> DataFrame:
    """Compute reports per 100 flight cycles by model and month.

    Rates more than two standard deviations above the mean of the previous 12 months are flagged.
    """
    fleet = read_fleet(spark, sources)
    fleet_reports = join_fleet(_read_dated_reports(spark, sources), fleet)
    report_counts = summarize(
        fleet_reports,
        [*MODEL_COLUMNS, month_start("reportingdate").alias("month")],
        reports="count(DISTINCT reportid)",
    )
    monthly_totals = aggregate_model_months(
        read_source(spark, sources, "flights"), fleet
    ).join(report_counts, [*MODEL_COLUMNS, "month"], "left")
    baseline_window = (
        Window.partitionBy(*MODEL_COLUMNS).orderBy("month_number").rangeBetween(-12, -1)
    )
    alert_level = avg("rate").over(baseline_window) + 2 * stddev_samp("rate").over(
        baseline_window
    )
    return (
        monthly_totals.fillna({"reports": 0})
        .selectExpr("*", "100 * reports / flight_cycles AS rate")
        .withColumn(
            "alert_level",
            when(
                count("rate").over(baseline_window) >= _MIN_BASELINE_MONTHS, alert_level
            ),
        )
        .select(
            *MODEL_COLUMNS,
            month_code("month").alias("month_code"),
            "flight_cycles",
            "reports",
            "rate",
            "alert_level",
        )
        .selectExpr("*", f"(rate - alert_level > {_ALERT_MARGIN}) IS TRUE AS alert")
    )


def subsystem_interruption_impact(spark: SparkSession, sources: Sources) -> DataFrame:
    """Aggregate interrupted flights, cancellations, passengers and delay minutes by model and ATA chapter.

    Events and interruptions are pre-aggregated to one set of at most 100 chapters per flight ID, which prevents join
    fan-out even when IDs are reused.
    """
    events = read_source(spark, sources, "maintenance_events")
    event_chapters = summarize(
        events, ["maintenanceid"], chapters=collect_set(ata_chapter("subsystem"))
    )
    interruptions = read_source(spark, sources, "operation_interruptions").filter(
        "flightid IS NOT NULL"
    )
    flight_chapter_pairs = lookup_join(
        interruptions, event_chapters, ["maintenanceid"]
    ).selectExpr("flightid", "explode(chapters) AS chapter")
    flight_chapters = stage_as_parquet(
        summarize(
            flight_chapter_pairs,
            ["flightid"],
            chapters="sort_array(collect_set(chapter))",
        )
    )
    per_aircraft = summarize(
        with_measures(
            repaired_flights(
                lookup_join(
                    read_source(spark, sources, "flights"),
                    flight_chapters,
                    ["flightid"],
                )
            )
        ),
        ["aircraft_id", "chapters"],
        flights_hit="count(*)",
        cancellations="count_if(cancelled)",
        passengers="sum(passengers)",
        late_minutes=sum_duration(MINUTE, "greatest(late_micros, 0)"),
    )
    chapter_impact = per_aircraft.join(
        read_fleet(spark, sources), "aircraft_id"
    ).withColumn("chapter", explode("chapters"))
    return summarize(
        chapter_impact,
        [*MODEL_COLUMNS, "chapter"],
        **sum_aggregates("flights_hit", "cancellations", "passengers", "late_minutes"),
    )


def estimate_distinct_reporters(monthly_sketches: DataFrame) -> DataFrame:
    """Roll up monthly sketches into report counts and distinct reporter estimates per model by month, year and ``all``."""
    period_sketches = monthly_sketches.selectExpr(
        "*", "explode(array(month_code, left(month_code, 4), 'all')) AS period"
    )
    return summarize(
        period_sketches,
        [*MODEL_COLUMNS, "period"],
        **sum_aggregates("reports"),
        reporters_estimate=distinct_estimate("reporters"),
    )


def approx_distinct_reporters(
    spark: SparkSession, sources: Sources, output: str | None = None
) -> DataFrame:
    """Write a reporter sketch per model and month, then estimate distinct reporters per period from the sketches."""
    reports = _read_dated_reports(spark, sources).filter("reporteurid IS NOT NULL")
    monthly_sketches = summarize(
        join_fleet(reports, read_fleet(spark, sources)),
        [*MODEL_COLUMNS, month_start("reportingdate").alias("month_code")],
        reports="count(*)",
        reporters=distinct_sketch("reporteurid"),
    ).withColumn("month_code", month_code("month_code"))
    return estimate_distinct_reporters(
        replace_table(
            monthly_sketches,
            f"{resolve_output_folder(spark, output)}/reporter_sketches",
        )
    )
