"""Audits of business rules that the maintenance system should satisfy but does not enforce."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit, when

from fleetledger.cleaning.fleet import rename_to_aircraft_id
from fleetledger.cleaning.flights import build_aircraft_timelines
from fleetledger.functions.clock import DAY, HOUR, MINUTE, micros_between
from fleetledger.functions.codes import (
    MECHANIC,
    PILOT,
    REPAIR_DAYS,
    is_delay_code,
    is_subsystem,
)
from fleetledger.operators.frames import stack, summarize
from fleetledger.operators.skew import lookup_join
from fleetledger.operators.timeline import running_max, running_min
from fleetledger.sources import Sources, read_source
from fleetledger.storage.workspace import stage_as_parquet

ID_COLUMNS = {
    "work_packages": "workpackageid",
    "work_orders": "workorderid",
    "maintenance_events": "maintenanceid",
    "operation_interruptions": "maintenanceid",
    "attachments": "filename",
}

# Inclusive (min, max) duration in microseconds for each event kind; None means unbounded.
EVENT_DURATION_BOUNDS = {
    "Delay": (1, HOUR),
    "Safety": (1, None),
    "AircraftOnGround": (HOUR, DAY),
    "Maintenance": (HOUR, DAY),
    "Revision": (DAY, 31 * DAY),
}


def audit_source_identifiers(spark: SparkSession, sources: Sources) -> DataFrame:
    """Find duplicate identifiers; ``distinct_rows`` is 1 for exact duplicates and higher for conflicting records."""

    def find_duplicate_ids(table: str, id_column: str) -> DataFrame:
        df = read_source(spark, sources, table)
        distinct_df = summarize(df, df.columns, copies="count(*)")
        id_counts = summarize(
            distinct_df, [id_column], row_count="sum(copies)", distinct_rows="count(*)"
        )
        return id_counts.filter("row_count > 1").selectExpr(
            f"'{table}' AS table_name",
            f"CAST({id_column} AS STRING) AS identifier",
            "row_count",
            "distinct_rows",
        )

    return stack(
        find_duplicate_ids(table, id_column) for table, id_column in ID_COLUMNS.items()
    )


def audit_orphan_attachments(spark: SparkSession, sources: Sources) -> DataFrame:
    """Find attachments whose ``maintenanceid`` is null or matches no maintenance event."""
    events = (
        read_source(spark, sources, "maintenance_events")
        .select("maintenanceid")
        .distinct()
    )
    orphans = lookup_join(
        read_source(spark, sources, "attachments"),
        events,
        ["maintenanceid"],
        "left_anti",
    )
    problem_sql = "IF(maintenanceid IS NULL, 'no_reference', 'unknown_event')"
    return summarize(
        orphans,
        ["filename", "maintenanceid"],
        problem=problem_sql,
        row_count="count(*)",
    )


def audit_code_domains(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return each value that violates a domain or required-field rule, with its count and the total rows checked."""
    events = read_source(spark, sources, "maintenance_events")
    logbook_orders = read_source(spark, sources, "work_orders").filter(
        "kind = 'TechnicalLogBook'"
    )
    reports = read_source(spark, sources, "postflight_reports")
    rules = {
        "subsystem": (events, is_subsystem("subsystem")),
        "delaycode": (
            read_source(spark, sources, "operation_interruptions"),
            is_delay_code("delaycode"),
        ),
        "reporteurclass": (reports, col("reporteurclass").isin(PILOT, MECHANIC)),
        "melcategory": (logbook_orders, col("melcategory").isin(*REPAIR_DAYS)),
        "airport": (events, col("airport").rlike("[^ ]")),
    }
    checked_df = stack(
        df.select(lit(column), column, is_valid.eqNullSafe(True)).toDF(
            "rule_name", "bad_value", "passes"
        )
        for column, (df, is_valid) in rules.items()
    )
    value_counts = summarize(checked_df, checked_df.columns, row_count="count(*)")
    rule_totals = summarize(value_counts, ["rule_name"], checked_rows="sum(row_count)")
    return (
        value_counts.filter("NOT passes")
        .drop("passes")
        .join(broadcast(rule_totals), "rule_name")
    )


def audit_interruption_dates(spark: SparkSession, sources: Sources) -> DataFrame:
    """Find interruptions whose departure date does not match the date prefix of their flight ID."""
    has_date_prefix = col("flightid").rlike(r"\A(?!0000)[0-9]{8}-")
    flight_date = expr(
        "try_cast(concat_ws('-', left(flightid, 4), substr(flightid, 5, 2), substr(flightid, 7, 2)) AS DATE)"
    )
    problem_sql = """CASE WHEN flight_day IS NULL THEN 'unreadable_flightid'
                      WHEN departure IS NULL THEN 'no_departure'
                      WHEN departure != flight_day THEN 'date_differs' END"""
    return (
        read_source(spark, sources, "operation_interruptions")
        .select(
            "maintenanceid",
            "flightid",
            "departure",
            when(has_date_prefix, flight_date).alias("flight_day"),
        )
        .withColumn("problem", expr(problem_sql))
        .filter("problem IS NOT NULL")
    )


def audit_interruption_flights(spark: SparkSession, sources: Sources) -> DataFrame:
    """Find interruptions that match no flight on flight ID and delay code."""
    interruptions = read_source(spark, sources, "operation_interruptions")
    flights = read_source(spark, sources, "flights").filter("flightid IS NOT NULL")
    interrupted_ids = stage_as_parquet(interruptions.select("flightid").distinct())
    # Counting every join key would cost as much as the join. Both sides are plain tables, so AQE handles any skew.
    matched_flights = flights.select("flightid", "delaycode").join(
        interrupted_ids, "flightid", "left_semi"
    )
    code_counts = stage_as_parquet(
        summarize(
            stage_as_parquet(matched_flights),
            ["flightid", "delaycode"],
            legs="count(*)",
        )
    )
    per_flight_df = summarize(
        code_counts,
        ["flightid"],
        flight_rows="sum(legs)",
        delayed="count(delaycode) > 0",
    )
    unmatched_df = lookup_join(
        interruptions, code_counts, ["flightid", "delaycode"], "left_anti"
    )
    return lookup_join(
        unmatched_df, per_flight_df, ["flightid"], "left", count_in=interruptions
    ).selectExpr(
        "maintenanceid",
        "flightid",
        "delaycode",
        "coalesce(flight_rows, 0) AS flight_rows",
        "IF(delayed IS NULL, 'flight_missing', IF(delayed, 'code_differs', 'flight_not_delayed')) AS problem",
    )


def audit_revision_containment(spark: SparkSession, sources: Sources) -> DataFrame:
    """Flag maintenance tasks contained in a revision, contained in one at another airport, or partly overlapping one.

    Avoids a pairwise join of tasks and revisions. A task is contained if the latest end of the revisions begun by its
    start is at or after its end. A partial overlap means that some revision starts or ends strictly inside the task.
    """
    events = rename_to_aircraft_id(read_source(spark, sources, "maintenance_events"))
    events = events.filter(
        "aircraft_id IS NOT NULL AND starttime < endtime AND kind IN ('Maintenance', 'Revision')"
    )
    timelines = build_aircraft_timelines(events)
    revisions = events.filter("kind = 'Revision'")
    tasks = events.filter("kind = 'Maintenance'")

    # The latest-ending revision with a non-null airport may be at the task's own airport. A conflict then requires a
    # second airport, so also track the latest time at which two revisions at different airports are both active.
    latest_ending_revision = running_max(
        "IF(airport IS NULL, NULL, struct(endtime, airport))"
    )
    tasks = timelines.as_of(
        tasks,
        timelines.look_back(revisions, ["starttime"], rival=latest_ending_revision),
        "starttime",
        "<=",
        "starttime",
        held_until=running_max("endtime"),
        longest=latest_ending_revision,
        contested_until=running_max(
            "IF(airport != rival.airport, least(endtime, rival.endtime), NULL)"
        ),
    )
    revision_bounds = revisions.selectExpr(
        "aircraft_id", "explode(array(starttime, endtime)) AS bound"
    )
    airport_conflict_sql = "contested_until >= endtime OR (longest.endtime >= endtime AND longest.airport != airport)"
    return timelines.as_of(
        tasks,
        revision_bounds,
        "bound",
        ">",
        "starttime",
        next_bound=running_min("bound"),
    ).selectExpr(
        "maintenanceid",
        "aircraft_id",
        "starttime",
        "(held_until >= endtime) IS TRUE AS inside_revision",
        f"airport IS NOT NULL AND ({airport_conflict_sql}) IS TRUE AS airport_conflict",
        "(next_bound < endtime) IS TRUE AS partial_overlap",
    )


def audit_event_durations(spark: SparkSession, sources: Sources) -> DataFrame:
    """Find maintenance events with an unknown kind, or a duration that is missing or out of bounds for their kind."""
    min_cases = " ".join(
        f"WHEN '{kind}' THEN {limit}"
        for kind, (limit, _) in EVENT_DURATION_BOUNDS.items()
    )
    max_cases = " ".join(
        f"WHEN '{kind}' THEN {limit}"
        for kind, (_, limit) in EVENT_DURATION_BOUNDS.items()
        if limit
    )
    problem_sql = """CASE WHEN shortest IS NULL THEN 'unknown_kind'
                      WHEN micros IS NULL THEN 'no_duration'
                      WHEN micros < shortest THEN 'too_short'
                      WHEN micros > longest THEN 'too_long' END"""
    return (
        read_source(spark, sources, "maintenance_events")
        .withColumn("micros", micros_between("starttime", "endtime"))
        .selectExpr(
            "*",
            f"CASE kind {min_cases} END AS shortest",
            f"CASE kind {max_cases} END AS longest",
        )
        .selectExpr(
            "maintenanceid",
            "kind",
            f"micros / {MINUTE} AS duration_minutes",
            f"{problem_sql} AS problem",
        )
        .filter("problem IS NOT NULL")
    )
