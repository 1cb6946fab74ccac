"""Streaming jobs that match new rows against unbounded history.

Per-aircraft state would put a busy registration's entire history in one task. These jobs store their history in Parquet
instead, and each micro-batch reads back only the ranges it affects.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, floor

from fleetledger.cleaning.flights import (
    build_aircraft_timelines,
    get_completed_flights,
    repaired_flights,
    with_measures,
)
from fleetledger.cleaning.overlap_ledger import LEDGER_COLUMNS, open_overlap_ledger
from fleetledger.functions.clock import HOUR, MINUTE, epoch_micros
from fleetledger.operators.frames import stack, summarize
from fleetledger.operators.history import IncrementalDetector, Proximity, AffectedRanges
from fleetledger.operators.intervals import with_session_start
from fleetledger.operators.skew import salted_join
from fleetledger.operators.timeline import Timelines
from fleetledger.sources import Sources
from fleetledger.storage.tables import KeyedTable, replace_table
from fleetledger.storage.workspace import resolve_output_folder
from fleetledger.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    Sink,
    open_stream,
    run_streams,
)

# Ground time after which an aircraft's next flight starts a new duty period.
DUTY_BREAK = "6 HOURS"

# An interruption matches flights with the same flight ID that were recorded within this many hours of it.
PAIRING_HOURS = 168
_PAIRING_INTERVAL = f"{PAIRING_HOURS} HOURS"

_DUTY_PERIOD_SCHEMA = """aircraft_id string, duty_start timestamp_ntz, duty_end timestamp_ntz, legs bigint,
                   flight_micros decimal(28,0), first_day date, last_day date"""
_PAIR_ENTRY_SCHEMA = """flightid string, recordedat timestamp_ntz, maintenanceid bigint, legid bigint,
                   aircraft_id string, cancelled boolean, late_minutes double"""


def stream_overlap_alerts(
    spark: SparkSession,
    sources: Sources,
    output: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Return one alert per overlapped flight, logged in the micro-batch that detects the overlap."""
    detector = open_overlap_ledger(
        spark, f"{resolve_output_folder(spark, output)}/overlap_alerts"
    )
    flights = get_completed_flights(
        open_stream(spark, sources, "flights", pace)
    ).select(*LEDGER_COLUMNS)
    run_streams(pace, Sink(flights, detector.record, detector.path))
    return detector.findings().select("legid", "aircraft_id", "departure", "arrival")


def _sessionize_duty_periods(spells: DataFrame, timelines: Timelines) -> DataFrame:
    """Merge intervals into duty periods, with a tombstone (null ``legs``) per stored period that now starts earlier."""
    sessionized = with_session_start(
        spells, timelines, "duty_start", "duty_end", DUTY_BREAK
    )
    start_times_expr = "IF(stored AND duty_start > session_start, array(session_start, duty_start), array(session_start))"
    return summarize(
        sessionized.withColumn("duty_start", expr(f"explode({start_times_expr})")),
        ["aircraft_id", "duty_start"],
        duty_end="max(duty_end)",
        legs="sum(legs) FILTER (WHERE duty_start = session_start)",
        flight_micros="sum(CAST(flight_micros AS DECIMAL(28, 0)))",
        first_day="CAST(duty_start AS DATE)",
        last_day="CAST(max(duty_end) AS DATE)",
    )


def _upsert_duty_periods(periods: KeyedTable, batch: int, flights: DataFrame) -> None:
    """Merge flights, each given as a single-leg period, with the stored periods that they extend or bridge."""
    if not periods.awaits(batch):
        return
    intervals = replace_table(flights, f"{periods.path}/incoming").selectExpr(
        "*", "false AS stored"
    )
    if periods.batches():
        affected_ranges = AffectedRanges(
            intervals,
            Proximity("aircraft_id", "duty_start", "duty_end", DUTY_BREAK),
            f"{periods.path}/reach",
        )
        intervals = stack(
            [
                affected_ranges.among(periods.read()).selectExpr("*", "true AS stored"),
                intervals,
            ]
        )
    periods.merge(
        batch,
        build_aircraft_timelines(intervals).chain(intervals, _sessionize_duty_periods),
        delete_if="legs IS NULL",
    )


def stream_duty_periods(
    spark: SparkSession,
    sources: Sources,
    output: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Return each aircraft's continuous duty periods. A late-arriving flight can merge two periods into one."""
    path = f"{resolve_output_folder(spark, output)}/duty_periods"
    periods = KeyedTable(
        spark,
        path,
        _DUTY_PERIOD_SCHEMA,
        ["aircraft_id", "duty_start"],
        sort_by="last_day",
    )
    flights = get_completed_flights(
        open_stream(spark, sources, "flights", pace)
    ).selectExpr(
        "aircraft_id",
        "departure AS duty_start",
        "arrival AS duty_end",
        "1L AS legs",
        "flight_micros",
    )
    run_streams(pace, Sink(flights, partial(_upsert_duty_periods, periods), path))
    return periods.read().selectExpr(
        *periods.key, "duty_end", "legs", f"flight_micros / {HOUR}D AS flight_hours"
    )


def _join_flights_to_interruptions(entries: DataFrame) -> DataFrame:
    """Return one row per matching flight and interruption.

    The join key includes the week recorded, so a heavily reused flight ID is only joined within adjacent weeks.
    Duplicates of an interruption within a week are first collapsed into a single time range.
    """
    entries = entries.withColumn(
        "week", floor(epoch_micros("recordedat") / (PAIRING_HOURS * HOUR))
    )
    interruptions = summarize(
        entries.filter("maintenanceid IS NOT NULL"),
        ["maintenanceid", "flightid", "week"],
        since=f"min(recordedat) - INTERVAL {_PAIRING_INTERVAL}",
        until=f"max(recordedat) + INTERVAL {_PAIRING_INTERVAL}",
    ).withColumn("week", expr("explode(sequence(week - 1, week + 1))"))
    flights = entries.filter("legid IS NOT NULL").drop("maintenanceid")
    joined = salted_join(flights, interruptions, ["flightid", "week"], row_id="legid")
    return (
        joined.filter("recordedat BETWEEN since AND until")
        .drop("week", "since", "until")
        .distinct()
    )


def stream_interruption_flights(
    spark: SparkSession,
    sources: Sources,
    output: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Join maintenance interruptions to the flights they disrupted, regardless of which record arrives first."""
    path = f"{resolve_output_folder(spark, output)}/interruption_flights"
    proximity = Proximity("flightid", "recordedat", "recordedat", _PAIRING_INTERVAL)
    detector = IncrementalDetector(
        spark,
        path,
        _PAIR_ENTRY_SCHEMA,
        proximity,
        _join_flights_to_interruptions,
        identity=["maintenanceid", "legid"],
    )
    flights = with_measures(
        repaired_flights(open_stream(spark, sources, "flights", pace))
    ).selectExpr(
        "flightid",
        "recordedat",
        "legid",
        "aircraft_id",
        "cancelled",
        f"late_micros / {MINUTE} AS late_minutes",
    )
    interruptions = open_stream(spark, sources, "operation_interruptions", pace)
    combined = stack(
        [flights, interruptions.select("flightid", "recordedat", "maintenanceid")]
    )
    run_streams(
        pace, Sink(combined.filter("flightid IS NOT NULL"), detector.record, path)
    )
    return detector.findings().select(
        "maintenanceid", "legid", "aircraft_id", "cancelled", "late_minutes"
    )
