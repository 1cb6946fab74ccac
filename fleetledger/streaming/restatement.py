"""Restate maintenance episodes to include late-arriving events.

The stream never reopens a closed episode, so consumers can treat it as final. This module computes corrections
separately: the affected episodes as they would have been if every event had arrived on time.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from fleetledger.functions.clock import HOUR, micros_between
from fleetledger.operators.frames import summarize, sum_aggregates
from fleetledger.sources import Sources
from fleetledger.streaming.episodes import (
    EPISODE_GAP,
    STATION_KEY,
    stream_maintenance_episodes,
)

_TIME_BOUND_AGGREGATES = {"starttime": "min(starttime)", "endtime": "max(endtime)"}


def compute_restated_episodes(stream_output: DataFrame) -> DataFrame:
    """Re-sessionize the stream's episodes and late events, and return the episodes that contain a late event.

    Rows that start on the same calendar day are always within the session gap, so they are merged before the shuffle.
    The rows a task holds per station and aircraft are therefore bounded by the number of days.
    """
    is_late = col("status") == "late"
    measures = {
        "late_events": when(is_late, col("events")),
        "replaced_episodes": when(~is_late, 1),
        "known_micros": when(~is_late, micros_between("starttime", "endtime")),
    }
    intervals = stream_output.filter("status != 'invalid'").withColumns(measures)
    aggregates = _TIME_BOUND_AGGREGATES | sum_aggregates("events", *measures)
    daily_totals = summarize(
        intervals,
        [*STATION_KEY, col("starttime").cast("date").alias("day")],
        **aggregates
    )

    running_window = Window.partitionBy(*STATION_KEY).orderBy("day")
    daily_totals = daily_totals.withColumn(
        "reach",
        F.max("endtime").over(
            running_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    daily_totals = daily_totals.withColumn(
        "episode",
        count_if(micros_between("reach", "starttime") > EPISODE_GAP).over(
            running_window
        ),
    )
    episodes = summarize(daily_totals, [*STATION_KEY, "episode"], **aggregates).filter(
        "late_events > 0"
    )
    added_hours = (micros_between("starttime", "endtime") - col("known_micros")) / HOUR
    return episodes.withColumn("added_hours", added_hours).drop(
        "episode", "known_micros"
    )


def restate_maintenance_episodes(
    spark: SparkSession,
    sources: Sources,
    output: str | None = None,
    *,
    batch_days: int = 365
) -> DataFrame:
    """Return the episodes that late events create, extend or merge, with the station hours the stream missed.

    Each row supersedes the closed or open episodes for its station and aircraft within its time range, counted in
    ``replaced_episodes``; all other episodes remain valid. Runs ``stream_maintenance_episodes`` first and makes no
    further changes to its tables.
    """
    return compute_restated_episodes(
        stream_maintenance_episodes(spark, sources, output, batch_days=batch_days)
    )
