"""Flight data cleaning.

Jobs distinguish three sets of flights:

completed: not cancelled and with both actual times, which are swapped if reversed.
flown: completed and not overlapped, i.e. the aircraft's next completed flight does not depart before this one arrives.
clean: flown or cancelled. These are the flights counted in the warehouse.

Each function preserves the source columns; Spark prunes those that a job does not use.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from fleetledger.cleaning.fleet import rename_to_aircraft_id
from fleetledger.cleaning.rules import ALL_RULES, CleaningRules
from fleetledger.functions.clock import MINUTE, micros_between
from fleetledger.operators.frames import stack
from fleetledger.operators.timeline import RunningAggregate, Timelines, adjacent_value

# A flight is delayed if it arrives more than 15 minutes and less than 6 hours after its scheduled arrival.
DELAY_THRESHOLD = 15 * MINUTE
DELAY_LIMIT = 360 * MINUTE

# Sort order for an aircraft's flights; legid breaks ties on departure time.
ROTATION_ORDER = ("departure", "legid")

# Sort order for sources without legid. Rows that tie on all of these columns are interchangeable.
_FALLBACK_ROTATION_ORDER = (
    "departure",
    "arrival",
    "scheduleddeparture",
    "scheduledarrival",
)

_HAS_ACTUAL_TIMES = (
    "NOT cancelled AND actualdeparture IS NOT NULL AND actualarrival IS NOT NULL"
)


def build_aircraft_timelines(*tables: DataFrame) -> Timelines:
    """Build timelines keyed by ``aircraft_id``, distributing the scans for keys that are skewed in these tables."""
    return Timelines(
        stack(rename_to_aircraft_id(table).select("aircraft_id") for table in tables),
        "aircraft_id",
    )


def repaired_flights(flights: DataFrame, rules: CleaningRules = ALL_RULES) -> DataFrame:
    """Add corrected ``departure`` and ``arrival`` times and the ``swapped`` and ``completed`` flags to every row.

    ``date_code`` is the scheduled departure date. The whole flight is attributed to it, regardless of actual times.
    """
    swap_condition = (
        "NOT cancelled AND actualdeparture > actualarrival"
        if rules.swap_reversed_times
        else "false"
    )
    return rename_to_aircraft_id(flights).selectExpr(
        "*",
        "CAST(scheduleddeparture AS DATE) AS date_code",
        f"IF({swap_condition}, actualarrival, actualdeparture) AS departure",
        f"IF({swap_condition}, actualdeparture, actualarrival) AS arrival",
        f"({swap_condition}) IS TRUE AS swapped",
        f"{_HAS_ACTUAL_TIMES if rules.drop_incomplete_flights else 'NOT cancelled'} AS completed",
    )


def with_measures(
    repaired_df: DataFrame, rules: CleaningRules = ALL_RULES
) -> DataFrame:
    """Add ``flight_micros`` and signed ``late_micros`` (both null unless completed), and the ``delayed`` flag."""
    is_completed = col("completed")
    limit_clause = f"AND late_micros < {DELAY_LIMIT}" if rules.limit_delays else ""
    return repaired_df.withColumns(
        {
            "flight_micros": when(is_completed, micros_between("departure", "arrival")),
            "late_micros": when(
                is_completed, micros_between("scheduledarrival", "arrival")
            ),
        }
    ).selectExpr(
        "*", f"(late_micros > {DELAY_THRESHOLD} {limit_clause}) IS TRUE AS delayed"
    )


def with_overlaps(
    completed: DataFrame,
    timelines: Timelines,
    order_by: Sequence[str] = ROTATION_ORDER,
    **extra_aggs: RunningAggregate,
) -> DataFrame:
    """Add ``next_legid`` and ``next_departure`` from the aircraft's next flight, and the ``overlapped`` flag.

    The next flight is used even if it is itself overlapped. It has the earliest departure of all later flights, so
    checking it is enough to detect any overlap. ``extra_aggs`` are computed over the later flights in the same scan.
    """
    lead_aggs = {
        "next_legid": adjacent_value("legid"),
        "next_departure": adjacent_value("departure"),
    }
    sequenced_df = timelines.look_ahead(completed, order_by, **lead_aggs, **extra_aggs)
    return sequenced_df.selectExpr(
        "*", "(next_departure < arrival) IS TRUE AS overlapped"
    )


def incomplete_flights(
    flights: DataFrame, rules: CleaningRules = ALL_RULES
) -> DataFrame:
    """Return the source rows rejected for a missing actual departure or arrival time."""
    return flights.filter(
        f"NOT cancelled AND NOT ({_HAS_ACTUAL_TIMES})"
        if rules.drop_incomplete_flights
        else "false"
    )


def get_completed_flights(flights: DataFrame) -> DataFrame:
    """Return completed flights with their measures. Requires no shuffle and supports streaming DataFrames."""
    return with_measures(repaired_flights(flights).filter("completed"))


def flown_flights(flights: DataFrame, timelines: Timelines | None = None) -> DataFrame:
    """Return flown flights with their measures. Pass ``timelines`` to reuse it across the job's other scans."""
    sequenced_df = with_overlaps(
        repaired_flights(flights).filter("completed"),
        timelines or build_aircraft_timelines(flights),
    )
    return with_measures(
        sequenced_df.filter("NOT overlapped").drop(
            "next_legid", "next_departure", "overlapped"
        )
    )


def annotate_flights(
    flights: DataFrame,
    rules: CleaningRules = ALL_RULES,
    timelines: Timelines | None = None,
) -> DataFrame:
    """Return all rows with corrected times, measures and the ``with_overlaps`` columns. ``legid`` is optional."""
    repaired_df = repaired_flights(flights, rules)
    order_by = ROTATION_ORDER
    if "legid" not in flights.columns:
        repaired_df = repaired_df.selectExpr("*", "CAST(NULL AS BIGINT) AS legid")
        order_by = _FALLBACK_ROTATION_ORDER
    unchecked_df = repaired_df.selectExpr(
        "*",
        "CAST(NULL AS BIGINT) AS next_legid",
        "CAST(NULL AS TIMESTAMP_NTZ) AS next_departure",
        "false AS overlapped",
    )
    if not rules.drop_overlaps:
        return with_measures(unchecked_df, rules)
    checked_df = with_overlaps(
        repaired_df.filter(_HAS_ACTUAL_TIMES),
        timelines or build_aircraft_timelines(flights),
        order_by,
    )
    return with_measures(
        checked_df.unionByName(unchecked_df.filter(f"NOT ({_HAS_ACTUAL_TIMES})")), rules
    )


def clean_flights(
    flights: DataFrame,
    rules: CleaningRules = ALL_RULES,
    timelines: Timelines | None = None,
) -> DataFrame:
    """Return clean (flown or cancelled) flights with their measures."""
    return annotate_flights(flights, rules, timelines).filter(
        "(cancelled OR completed) AND NOT overlapped"
    )
