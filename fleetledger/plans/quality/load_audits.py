"""Pre-load audits that find violations that would fail a strict load and suggest fixes for rejected reports."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, translate

from fleetledger.cleaning.fleet import rename_to_aircraft_id, read_fleet
from fleetledger.functions.codes import MECHANIC, PILOT
from fleetledger.operators.frames import stack, summarize
from fleetledger.operators.integrity import (
    find_missing_references,
    require_no_violations,
    with_exists_flag,
)
from fleetledger.operators.near_match import find_closest_matches
from fleetledger.sources import Sources, read_source
from fleetledger.warehouse.audit import find_conflicting_keys, find_dangling_references
from fleetledger.warehouse.staging import Staging


def audit_warehouse_keys(
    spark: SparkSession, sources: Sources, *, strict: bool = False
) -> DataFrame:
    """Find duplicate or null keys that a load would produce in the seven tables; ``strict`` raises if any exist."""
    conflicts = find_conflicting_keys(Staging(spark, sources))
    if strict:
        require_no_violations(conflicts, "the sources repeat keys")
    report_df = conflicts.select(
        "table_name", "reporteur_id", "aircraft_id", "month_code", "candidate_rows"
    )
    return report_df.fillna("", ["aircraft_id", "month_code"])


def audit_warehouse_references(
    spark: SparkSession, sources: Sources, *, strict: bool = False
) -> DataFrame:
    """Find foreign keys in staged fact rows with no matching dimension row; ``strict`` raises if any exist."""
    dangling_df = find_dangling_references(Staging(spark, sources).candidates)
    if strict:
        require_no_violations(dangling_df, "fact rows refer to missing dimension rows")
    return dangling_df


def audit_reporter_roles(spark: SparkSession, sources: Sources) -> DataFrame:
    """Find reporters whose stated role contradicts the personnel file, which lists maintenance staff but not pilots."""
    per_class_df = summarize(
        read_source(spark, sources, "postflight_reports").filter(
            "reporteurid IS NOT NULL"
        ),
        ["reporteurid", "reporteurclass"],
        filed="count(*)",
        earliest="min(reportingdate)",
        latest="max(reportingdate)",
    )
    staff = (
        read_source(spark, sources, "maintenance_personnel")
        .select("reporteurid")
        .distinct()
    )
    flagged_df = with_exists_flag(
        per_class_df, "reporteurid", staff, "listed"
    ).selectExpr(
        "*",
        f"IF(listed, '{MECHANIC}', '{PILOT}') AS expected_class",
        "reporteurclass IS DISTINCT FROM expected_class AS contradicts",
    )
    return summarize(
        flagged_df,
        [col("reporteurid").alias("reporteur_id"), "expected_class"],
        reports="sum(filed)",
        contradicting="sum(filed) FILTER (WHERE contradicts)",
        first_day="min(earliest) FILTER (WHERE contradicts)",
        last_day="max(latest) FILTER (WHERE contradicts)",
    ).filter("contradicting > 0")


def audit_fleet_coverage(spark: SparkSession, sources: Sources) -> DataFrame:
    """Find fleet mismatches between the aircraft lookup and the flight system.

    An ``unlisted`` aircraft has flights or slots, which every KPI excludes until it is added to the lookup; an
    ``idle`` one is in the lookup but has neither.
    """
    dfs_by_kind = {
        "flight": rename_to_aircraft_id(read_source(spark, sources, "flights")),
        "slot": rename_to_aircraft_id(read_source(spark, sources, "maintenance_slots")),
        "listing": read_fleet(spark, sources),
    }
    return summarize(
        stack(df.withColumn(kind, lit(True)) for kind, df in dfs_by_kind.items()),
        ["aircraft_id"],
        problem="CASE WHEN count(listing) = 0 THEN 'unlisted' WHEN count(flight) + count(slot) = 0 THEN 'idle' END",
        flights="count(flight)",
        slots="count(slot)",
        first_day="CAST(min(scheduleddeparture) AS DATE)",
        last_day="CAST(max(scheduleddeparture) AS DATE)",
    ).dropna(subset=["aircraft_id", "problem"])


def _normalize_registration(column: str) -> Column:
    """Remove spaces and hyphens, and convert ASCII letters to uppercase."""
    return translate(column, f"{ascii_lowercase} -", ascii_uppercase)


def suggest_registration_fixes(spark: SparkSession, sources: Sources) -> DataFrame:
    """Fuzzy-match unknown registrations in the reports to the aircraft lookup, within an edit distance of one.

    ``suggestion`` is null unless there is exactly one closest match.
    """
    lookup_df = read_fleet(spark, sources).selectExpr(
        "aircraft_id AS aircraftregistration", "aircraft_id AS entry"
    )
    reports = read_source(spark, sources, "postflight_reports").filter(
        "aircraftregistration IS NOT NULL"
    )
    unmatched_df = find_missing_references(reports, "aircraftregistration", lookup_df)
    unmatched_df = unmatched_df.withColumn(
        "word", _normalize_registration("aircraftregistration")
    )
    closest_matches = find_closest_matches(
        unmatched_df,
        lookup_df.select("entry", _normalize_registration("entry").alias("word")),
    )
    return unmatched_df.join(closest_matches, "word", "left").selectExpr(
        "aircraftregistration",
        "row_count AS reports",
        "distance",
        "coalesce(candidates, 0) AS candidates",
        "IF(candidates = 1, entry, NULL) AS suggestion",
    )
