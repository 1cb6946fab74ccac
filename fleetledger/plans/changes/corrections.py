"""Apply the flight system's change log, diff the corrected flights, and restate the affected measures."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fleetledger.cleaning.fleet import rename_to_aircraft_id, read_fleet
from fleetledger.cleaning.flights import clean_flights, repaired_flights
from fleetledger.functions.clock import HOUR, month_code
from fleetledger.functions.rounding import round_to_hundredths
from fleetledger.operators.frames import stack, summarize
from fleetledger.operators.skew import lookup_join
from fleetledger.session import run_concurrently
from fleetledger.sources import Sources, read_source
from fleetledger.sources.schemas import SOURCE_COLUMNS, to_ddl
from fleetledger.storage.copies import StoredCopy, compare_copies
from fleetledger.storage.tables import KeyedTable, replace_table
from fleetledger.storage.workspace import resolve_output_folder, stage_as_parquet
from fleetledger.warehouse.builders import flight_totals
from fleetledger.warehouse.model import FACT_FLIGHT_MONTHLY

_VALUE_COLUMNS = (
    "aircraftregistration",
    "scheduleddeparture",
    "scheduledarrival",
    "actualdeparture",
    "actualarrival",
    "cancelled",
    "delaycode",
)

# A correction must either be a delete or populate all required flight columns.
_VALID_CORRECTION_SQL = """deleted OR (aircraftregistration IS NOT NULL AND cancelled IS NOT NULL
                         AND scheduleddeparture IS NOT NULL AND scheduledarrival IS NOT NULL)"""

_MONTH_KEY = list(FACT_FLIGHT_MONTHLY.key)

# Monthly fact measures that corrections can change, mapped to their short names in the report.
_MEASURES = {
    "flight_hours": "hours",
    "flight_cycles": "cycles",
    "cancellations": "cancellations",
}
_MONTH_COLUMNS = {
    column: FACT_FLIGHT_MONTHLY.columns[column] for column in (*_MONTH_KEY, *_MEASURES)
}
_MONTH_SUMMARY_COLUMNS = {
    "checksum": "bigint",
    "since": "timestamp_ntz",
    "until": "timestamp_ntz",
}


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest valid correction for each flight, tolerating duplicate and out-of-order deliveries."""
    change_columns = ", ".join(["changedat", "changeid", "deleted", *_VALUE_COLUMNS])
    return summarize(
        corrections.filter(_VALID_CORRECTION_SQL),
        ["legid"],
        latest=f"max(struct({change_columns}))",
    ).select("legid", "latest.*")


def merge_flight_corrections(
    spark: SparkSession, sources: Sources, output: str | None = None
) -> DataFrame:
    """Merge the change log into a stored copy of the flights and return the corrected flights.

    Each run writes only new and corrected flights. Every row, including soft deletes, records the change that produced
    it, so replayed changes and those older than the stored one have no effect. Invalid corrections are written to
    ``ignored_corrections``.
    """
    folder = resolve_output_folder(spark, output)
    corrections = read_source(spark, sources, "flight_corrections")
    replace_table(
        corrections.filter(f"NOT ({_VALID_CORRECTION_SQL})"),
        f"{folder}/ignored_corrections",
    )

    target_table = KeyedTable(
        spark,
        f"{folder}/corrected_flights",
        to_ddl(SOURCE_COLUMNS["flight_corrections"]),
        ["legid"],
    )
    new_flights = read_source(spark, sources, "flights").join(
        target_table.read(), "legid", "left_anti"
    )
    target_table.merge(
        target_table.next_batch(),
        new_flights.selectExpr(
            "*", "NULL AS changeid", "NULL AS changedat", "false AS deleted"
        ),
    )

    applied = (
        target_table.read()
        .filter("changeid IS NOT NULL")
        .selectExpr("legid", "struct(changedat, changeid) AS applied")
    )
    latest_corrections = get_latest_corrections(corrections).join(
        applied, "legid", "left"
    )
    target_table.merge(
        target_table.next_batch(),
        latest_corrections.filter(
            "applied IS NULL OR applied < struct(changedat, changeid)"
        ),
    )
    return (
        target_table.read()
        .filter("NOT deleted")
        .select("legid", *_VALUE_COLUMNS, "changeid")
    )


def diff_flight_copies(
    spark: SparkSession, sources: Sources, output: str | None = None
) -> DataFrame:
    """Store copies of the original and corrected flights and return the rows that differ.

    The copies are written to ``old`` and ``new`` and compared by checksum, without the change log. A flight is
    ``added``, ``removed`` or ``changed`` (one row per side). ``comparison`` records how much data was scanned.
    """
    folder = resolve_output_folder(spark, output)
    flights = read_source(spark, sources, "flights").select("legid", *_VALUE_COLUMNS)
    latest_corrections = stage_as_parquet(
        get_latest_corrections(read_source(spark, sources, "flight_corrections"))
    )
    corrected = flights.join(latest_corrections, "legid", "left_anti").union(
        latest_corrections.filter("NOT deleted").select(flights.columns)
    )
    sides = {"old": flights, "new": corrected}
    writes = [
        partial(StoredCopy.store, df, f"{folder}/{side}", "legid")
        for side, df in sides.items()
    ]
    comparison = compare_copies(*run_concurrently(spark, writes))
    replace_table(comparison.account, f"{folder}/comparison")
    return comparison.differences


def get_measures_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of hours, cycles and cancellations per aircraft-month maintained by ``restate_monthly_fact``."""
    return KeyedTable(
        spark, f"{folder}/monthly_measures", to_ddl(_MONTH_COLUMNS), _MONTH_KEY
    )


def _with_month_key(flights: DataFrame) -> DataFrame:
    return rename_to_aircraft_id(flights).withColumn(
        "month_code", month_code("scheduleddeparture")
    )


def _summarize_months(flights: DataFrame) -> DataFrame:
    """Compute each aircraft-month's flight checksum and the time range of its completed flights, without sorting."""
    return summarize(
        repaired_flights(flights),
        _MONTH_KEY,
        checksum="bit_xor(xxhash64(legid, cancelled, departure, arrival))",
        since="min(IF(completed, departure, NULL))",
        until="max(IF(completed, arrival, NULL))",
    )


def _expand_to_overlapping_months(months: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return the summaries of ``months`` and any that overlap them. Join fan-out is bounded by months per aircraft."""
    overlap_condition = expr(
        """own.aircraft_id = other.aircraft_id
        AND (own.month_code = other.month_code OR own.since <= other.until AND other.since <= own.until)"""
    )
    return stage_as_parquet(
        summaries.alias("own").join(
            months.alias("other"), overlap_condition, "left_semi"
        )
    )


def _with_measures(months: DataFrame, flights: DataFrame) -> DataFrame:
    """Add the measures to ``months``. ``flights`` must include those months' flights and all that overlap them."""
    totals = flight_totals(clean_flights(flights), ["month_code"])
    totals = totals.withColumn(
        "flight_hours", round_to_hundredths("flight_micros", HOUR)
    )
    measures = totals.selectExpr(
        *(
            f"CAST({column} AS {data_type}) AS {column}"
            for column, data_type in _MONTH_COLUMNS.items()
        )
    )
    return months.join(measures, _MONTH_KEY, "left").fillna(0, list(_MEASURES))


def _recompute_affected_months(
    changed_months: DataFrame,
    summaries: DataFrame,
    get_flights: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Recompute measures for the changed months and for overlapping months, which the flight overlap rule can affect."""
    affected_months = _expand_to_overlapping_months(changed_months, summaries)
    input_months = _expand_to_overlapping_months(affected_months, summaries).select(
        *_MONTH_KEY
    )
    return _with_measures(affected_months, stage_as_parquet(get_flights(input_months)))


def _diff_measures(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return ``old_`` and ``new_`` measures for the aircraft-months where any differs. Missing rows count as 0."""
    joined = old.alias("old").join(new.alias("new"), _MONTH_KEY, "full")
    measure_exprs = (
        f"{side}.{column} AS {side}_{name}"
        for column, name in _MEASURES.items()
        for side in ("old", "new")
    )
    has_changed = " OR ".join(
        f"old_{name} != new_{name}" for name in _MEASURES.values()
    )
    return joined.selectExpr(*_MONTH_KEY, *measure_exprs).fillna(0).filter(has_changed)


def restate_monthly_fact(
    spark: SparkSession, sources: Sources, output: str | None = None
) -> DataFrame:
    """Restate the stored monthly measures and return the aircraft-months changed by corrections.

    The flights and the change log may both grow between runs; old and new values always reflect the current flights.
    After the first run, only months with changed or corrected flights, and their overlapping neighbours, are sorted.
    """
    folder = resolve_output_folder(spark, output)
    fleet = read_fleet(spark, sources)
    flights = _with_month_key(
        read_source(spark, sources, "flights")
        .select("legid", *_VALUE_COLUMNS)
        .drop("delaycode")
    )
    latest_corrections = stage_as_parquet(
        get_latest_corrections(read_source(spark, sources, "flight_corrections"))
    )
    replacements = _with_month_key(latest_corrections.filter("NOT deleted")).select(
        *flights.columns
    )

    def get_original_flights(months: DataFrame) -> DataFrame:
        return lookup_join(flights, months, _MONTH_KEY, "left_semi")

    def get_corrected_flights(months: DataFrame) -> DataFrame:
        return (
            get_original_flights(months)
            .join(latest_corrections, "legid", "left_anti")
            .unionByName(replacements)
        )

    summaries = stage_as_parquet(_summarize_months(flights))
    original_table = KeyedTable(
        spark,
        f"{folder}/original_measures",
        to_ddl(_MONTH_COLUMNS | _MONTH_SUMMARY_COLUMNS),
        _MONTH_KEY,
    )
    if not original_table.batches():
        original_table.merge(0, _with_measures(summaries, flights))
    else:
        stored_summaries = original_table.read().select(*summaries.columns)
        join_keys = [*_MONTH_KEY, "checksum"]
        changed_months = stage_as_parquet(
            summaries.join(stored_summaries, join_keys, "left_anti").union(
                stored_summaries.join(summaries, join_keys, "left_anti")
            )
        )
        if not changed_months.isEmpty():
            deleted_months = changed_months.join(summaries, _MONTH_KEY, "left_anti")
            updates = stack(
                [
                    _recompute_affected_months(
                        changed_months, summaries, get_original_flights
                    ),
                    deleted_months,
                ]
            )
            original_table.merge(
                original_table.next_batch(), updates, delete_if="flight_cycles IS NULL"
            )

    corrected_months = stage_as_parquet(
        _summarize_months(
            flights.join(latest_corrections, "legid", "left_semi").unionByName(
                replacements
            )
        )
    )
    combined_ranges = summarize(
        summaries.union(corrected_months),
        _MONTH_KEY,
        since="min(since)",
        until="max(until)",
    )
    restated = stage_as_parquet(
        _recompute_affected_months(
            corrected_months, combined_ranges, get_corrected_flights
        ).join(fleet, "aircraft_id", "left_semi")
    )

    original_measures = original_table.read().join(fleet, "aircraft_id", "left_semi")
    target_table = get_measures_table(spark, folder)
    changes = _diff_measures(
        target_table.read(),
        stack([original_measures.join(restated, _MONTH_KEY, "left_anti"), restated]),
    )
    changes = changes.withColumnsRenamed(
        {f"new_{name}": column for column, name in _MEASURES.items()}
    )
    target_table.merge(
        target_table.next_batch(),
        changes,
        delete_if="flight_cycles = 0 AND cancellations = 0",
    )
    return _diff_measures(
        original_measures.join(restated, _MONTH_KEY, "left_semi"), restated
    )
