"""Running counters over streamed flights and reports. All of them aggregate map-side before they shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, window

from fleetledger.cleaning.fleet import (
    MODEL_COLUMNS,
    rename_to_aircraft_id,
    join_fleet,
    read_fleet,
)
from fleetledger.cleaning.flights import (
    get_completed_flights,
    repaired_flights,
    with_measures,
)
from fleetledger.functions.clock import HOUR, exact_total, month_code
from fleetledger.operators.frames import summarize, sum_aggregates
from fleetledger.sources import Sources
from fleetledger.sources.schemas import to_ddl
from fleetledger.storage.tables import BatchLog, KeyedTable, replace_table
from fleetledger.storage.workspace import resolve_output_folder
from fleetledger.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    Sink,
    add_to_counters,
    open_stream,
    run_streams,
    build_upsert_sink,
)

_MODEL_DAY_SCHEMA = """manufacturer string, model string, date_code date, entered bigint, cancellations bigint,
                 flight_cycles bigint, delays bigint, flight_micros decimal(38,0)"""
_AIRPORT_WINDOW_SCHEMA = "airport string, window_start timestamp_ntz, scheduled bigint, cancellations bigint, delays bigint"
_AIRCRAFT_STATUS_SCHEMA = """aircraft_id string, last_legid bigint, last_arrival timestamp_ntz, last_airport string,
                      total_cycles bigint, total_hours double"""
_LOGBOOK_COUNT_SCHEMA = (
    "aircraft_id string, month_code string, role string, reports bigint"
)
_COUNTED_REPORT_SCHEMA = (
    "aircraft_id string, month_code string, role string, reportid bigint"
)


def stream_daily_model_counters(
    spark: SparkSession,
    sources: Sources,
    output: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Provisional counters per model and day, without the overlap rule; unlisted aircraft have an empty model.

    Each batch is totalled per aircraft before it meets the lookup, then added to the stored counters that it touches.
    """
    folder = resolve_output_folder(spark, output)
    fleet = read_fleet(spark, sources)
    key = [*MODEL_COLUMNS, "date_code"]
    table = KeyedTable(spark, f"{folder}/model_days", _MODEL_DAY_SCHEMA, key)
    counters = {
        "entered": "count(*)",
        "cancellations": "count_if(cancelled)",
        "flight_cycles": "count_if(completed)",
        "delays": "count_if(delayed)",
        "flight_micros": exact_total("flight_micros"),
    }

    def update_counters(batch_id: int, flights: DataFrame) -> None:
        per_aircraft = summarize(flights, ["aircraft_id", "date_code"], **counters)
        enriched = per_aircraft.join(fleet, "aircraft_id", "left").fillna(
            "", list(MODEL_COLUMNS)
        )
        add_to_counters(
            table,
            batch_id,
            summarize(enriched, key, **sum_aggregates(*counters)),
            "date_code",
        )

    flights = with_measures(
        repaired_flights(open_stream(spark, sources, "flights", pace))
    )
    flights = flights.select(
        "aircraft_id", "date_code", "cancelled", "completed", "delayed", "flight_micros"
    )
    run_streams(pace, Sink(flights, update_counters, table.path))
    return (
        table.read()
        .selectExpr("*", f"flight_micros / {HOUR}D AS flight_hours")
        .drop("flight_micros")
    )


def stream_airport_delay_windows(
    spark: SparkSession,
    sources: Sources,
    output: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count scheduled, cancelled and delayed departures per airport in six-hour windows sliding every three hours."""
    folder = resolve_output_folder(spark, output)
    table = KeyedTable(
        spark,
        f"{folder}/airport_windows",
        _AIRPORT_WINDOW_SCHEMA,
        ["airport", "window_start"],
    )
    flights = open_stream(spark, sources, "flights", pace).filter(
        "departureairport IS NOT NULL"
    )
    windows = summarize(
        with_measures(repaired_flights(flights)),
        [
            col("departureairport").alias("airport"),
            window("scheduleddeparture", "6 hours", "3 hours"),
        ],
        scheduled="count(*)",
        cancellations="count_if(cancelled)",
        delays="count_if(delayed)",
    ).withColumn("window_start", col("window.start"))
    run_streams(pace, build_upsert_sink(windows, table))
    return table.read()


def stream_aircraft_status(
    spark: SparkSession,
    sources: Sources,
    output: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track each aircraft's latest arrival, total cycles and hours. Late data never overwrites a newer arrival."""
    folder = resolve_output_folder(spark, output)
    table = KeyedTable(
        spark, f"{folder}/aircraft_status", _AIRCRAFT_STATUS_SCHEMA, ["aircraft_id"]
    )
    status = summarize(
        get_completed_flights(open_stream(spark, sources, "flights", pace)),
        ["aircraft_id"],
        position="max(struct(arrival AS last_arrival, legid AS last_legid, arrivalairport AS last_airport))",
        total_cycles="count(*)",
        micros=exact_total("flight_micros"),
    ).selectExpr(
        "aircraft_id", "position.*", "total_cycles", f"micros / {HOUR}D AS total_hours"
    )
    run_streams(pace, build_upsert_sink(status, table))
    return table.read()


def stream_logbook_counts(
    spark: SparkSession,
    sources: Sources,
    output: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Distinct reports per listed aircraft, month and class; unusable reports go to ``logbook_quarantine``.

    A resend may come at any time, so every counted report is remembered. That memory is a Parquet table sorted by
    month, of which a batch reads only the months that it has itself.
    """
    folder = resolve_output_folder(spark, output)
    key = ["aircraft_id", "month_code", "role"]
    reports = rename_to_aircraft_id(
        open_stream(spark, sources, "postflight_reports", pace)
    )
    known_aircraft = read_fleet(spark, sources).selectExpr(
        "aircraft_id", "true AS listed"
    )
    reject_reason = """CASE WHEN listed IS NULL THEN 'unknown_aircraft'
                      WHEN reportingdate IS NULL THEN 'no_date'
                      WHEN reporteurid IS NULL OR reporteurclass IS NULL THEN 'no_reporter' END"""
    counts = KeyedTable(spark, f"{folder}/logbook_counts", _LOGBOOK_COUNT_SCHEMA, key)
    dedup_log = BatchLog(
        spark, f"{folder}/logbook_counted", _COUNTED_REPORT_SCHEMA, sort_by="month_code"
    )
    quarantine = BatchLog(
        spark,
        f"{folder}/logbook_quarantine",
        to_ddl({**dict(reports.dtypes), "problem": "string"}),
    )

    def count_new_reports(batch_id: int, batch_df: DataFrame) -> None:
        batch_df = replace_table(batch_df, f"{counts.path}/arrived")
        validated = join_fleet(batch_df, known_aircraft, "left").withColumn(
            "problem", expr(reject_reason)
        )
        quarantine.append(batch_id, validated.filter("problem IS NOT NULL"))
        months = [
            month
            for (month,) in batch_df.select(month_code("reportingdate"))
            .dropna()
            .distinct()
            .collect()
        ]
        seen_reports = dedup_log.read_batches(
            dedup_log.batches(before=batch_id)
        ).filter(col("month_code").isin(months))
        valid_reports = validated.filter("problem IS NULL").select(
            "aircraft_id",
            month_code("reportingdate").alias("month_code"),
            expr("reporteurclass AS role"),
            "reportid",
        )
        new_reports = dedup_log.append(
            batch_id, valid_reports.distinct().exceptAll(seen_reports)
        )
        add_to_counters(
            counts,
            batch_id,
            summarize(new_reports, key, reports="count(*)"),
            "month_code",
        )

    run_streams(pace, Sink(reports, count_new_reports, counts.path))
    return counts.read()
