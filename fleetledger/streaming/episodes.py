"""Sessionize maintenance events into episodes per aircraft and station.

An event is reported when it ends, so a long-running event can merge earlier episodes that appeared complete. Limiting
the allowed lateness makes it safe to watermark on start time: an episode is finalized, written once and evicted from
state as soon as no event within that limit could extend it.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    lit,
    make_interval,
    session_window,
    timestamp_micros,
    when,
)

from fleetledger.cleaning.fleet import rename_to_aircraft_id
from fleetledger.functions.clock import DAY, HOUR, SECOND, epoch_micros, micros_between
from fleetledger.operators.frames import stack, summarize
from fleetledger.operators.integrity import IntegrityError
from fleetledger.sources import Sources, read_source
from fleetledger.sources.schemas import SOURCE_COLUMNS, to_ddl
from fleetledger.storage.tables import BatchLog, replace_table
from fleetledger.storage.workspace import resolve_output_folder
from fleetledger.streaming.feed import OrderedFeed
from fleetledger.streaming.runner import (
    Sink,
    discard,
    read_stream_state,
    size_partitions_for_backlog,
)

# A gap between events longer than this starts a new episode.
EPISODE_GAP = 24 * HOUR

# Events reported more than this long after their start time are quarantined.
MAX_LATENESS = 31 * DAY

# Watermarks cannot be negative, so event time is measured from this long before the Unix epoch.
_CLOCK_ORIGIN = 2**22 * DAY

STATION_KEY = ["airport", "aircraft_id"]
_EPISODE_SCHEMA = "airport string, aircraft_id string, starttime timestamp_ntz, endtime timestamp_ntz, events bigint"
_QUARANTINE_SCHEMA = to_ddl(
    {**SOURCE_COLUMNS["maintenance_events"], "arrived": "timestamp_ntz"}
)

# Merge sessions within each partition before the shuffle. Episodes are a day apart, so a task emits at most one row
# per day even for a hot key, such as a registration shared by many aircraft.
_LOCAL_SESSION_MERGE_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def _classify_event() -> Column:
    """Return a column that classifies each event as ``invalid``, ``late`` or ``accepted``."""
    is_valid = expr(
        "(aircraftregistration IS NOT NULL AND trim(airport) != '' AND starttime <= endtime) IS TRUE"
    )
    is_late = micros_between("starttime", "arrived") > MAX_LATENESS
    return when(~is_valid, "invalid").when(is_late, "late").otherwise("accepted")


def _append_batch_if_absent(log: BatchLog, batch: int, episodes: DataFrame) -> None:
    if batch in log.batches():
        discard(episodes)
    else:
        log.append(batch, episodes)


class EpisodeTables:
    """Append-only tables of ``closed`` episodes and quarantined ``late`` and ``invalid`` events in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.closed = BatchLog(spark, f"{folder}/closed_episodes", _EPISODE_SCHEMA)
        self.late = BatchLog(spark, f"{folder}/late_events", _QUARANTINE_SCHEMA)
        self.invalid = BatchLog(spark, f"{folder}/invalid_events", _QUARANTINE_SCHEMA)

    def sinks(self, events: DataFrame) -> list[Sink]:
        """Build the sinks that update these tables from an event stream ordered by an ``arrived`` column."""
        accepted_events = rename_to_aircraft_id(
            events.filter(_classify_event() == "accepted")
        )
        timestamped_events = accepted_events.withColumn(
            "clock", timestamp_micros(epoch_micros("starttime") + _CLOCK_ORIGIN)
        )
        # The extra millisecond keeps a session ending exactly at the watermark open, as an event can still extend it.
        timestamped_events = timestamped_events.withWatermark(
            "clock", f"{MAX_LATENESS // 1000 + 1} milliseconds"
        )
        gap_seconds = (micros_between("starttime", "endtime") + EPISODE_GAP).cast(
            "decimal(19,0)"
        ) / SECOND
        episodes = summarize(
            timestamped_events,
            [*STATION_KEY, session_window("clock", make_interval(secs=gap_seconds))],
            starttime="min(starttime)",
            endtime="max(endtime)",
            events="count(*)",
        )
        return [
            Sink(
                episodes,
                partial(_append_batch_if_absent, self.closed),
                self.closed.path,
                settings=_LOCAL_SESSION_MERGE_SETTINGS,
            ),
            Sink(
                events.filter(_classify_event() != "accepted"),
                self._set_aside,
                self.late.path,
            ),
        ]

    def _set_aside(self, batch: int, events: DataFrame) -> None:
        self.late.append(batch, events.filter(_classify_event() == "late"))
        self.invalid.append(batch, events.filter(_classify_event() == "invalid"))

    def tracked(self) -> DataFrame:
        """Read the episodes still held in the state store."""
        if (state := read_stream_state(self._spark, self.closed.path)) is None:
            return self.closed.read_batches([])
        return (
            state.select("value.*")
            .select(*STATION_KEY, "min", "max", "count")
            .toDF(*self.closed.schema.names)
        )


def stream_maintenance_episodes(
    spark: SparkSession,
    sources: Sources,
    output: str | None = None,
    *,
    batch_days: int = 365,
) -> DataFrame:
    """Return ``closed`` and ``open`` maintenance episodes per aircraft and station, plus quarantined events.

    Events are processed in end-time order, ``batch_days`` at a time, and a gap of over 24 hours starts a new episode.
    An episode is closed once any accepted event starts more than 32 days after its end. An event is ``late`` if it is
    reported more than 31 days after its start, and ``invalid`` if it lacks an aircraft, an airport or a valid time
    range. Duplicate rows are each counted. A backdated event found by a later run is treated as reported at the
    stream's latest arrival time.

    Raises ``IntegrityError`` if the event counts across the four statuses do not reconcile with the ingested count.
    """
    folder = resolve_output_folder(spark, output)
    events = read_source(spark, sources, "maintenance_events")
    is_accepted = _classify_event() == "accepted"
    feed = OrderedFeed(
        events, f"{folder}/event_feed", "endtime", batch_days, trusted=is_accepted
    )
    tables = EpisodeTables(spark, folder)
    with size_partitions_for_backlog(events):
        feed.run(*tables.sinks(feed.stream()))

    # Watermarks have millisecond precision, so an episode that closed within the last millisecond is still in state.
    latest_start_micros = (
        feed.fed().filter(is_accepted).agg(F.max(epoch_micros("starttime"))).scalar()
    )
    is_closed = (
        latest_start_micros - epoch_micros("endtime") > MAX_LATENESS + EPISODE_GAP
    )
    tracked_episodes = replace_table(tables.tracked(), f"{folder}/open_episodes")
    status_dfs = [
        tables.closed.read().withColumn("status", lit("closed")),
        tracked_episodes.withColumn(
            "status", when(is_closed, "closed").otherwise("open")
        ),
        rename_to_aircraft_id(tables.late.read()).selectExpr(
            "*", "'late' AS status", "1L AS events"
        ),
        rename_to_aircraft_id(tables.invalid.read()).selectExpr(
            "*", "'invalid' AS status", "1L AS events"
        ),
    ]
    result = stack(df.select("status", *tracked_episodes.columns) for df in status_dfs)
    output_count = result.agg(F.sum("events")).first()[0] or 0
    input_count = feed.fed().count()
    if output_count != input_count:
        raise IntegrityError(
            f"the tables in {folder} account for {output_count} events, but {input_count} were fed"
        )
    return result
