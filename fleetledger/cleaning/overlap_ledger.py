"""Incremental overlap detection for flights ingested in batches."""

from pyspark.sql import DataFrame, SparkSession

from fleetledger.cleaning.flights import build_aircraft_timelines, with_overlaps
from fleetledger.operators.history import IncrementalDetector, Proximity
from fleetledger.sources.schemas import to_ddl

LEDGER_COLUMNS = {
    "legid": "bigint",
    "aircraft_id": "string",
    "date_code": "date",
    "departure": "timestamp_ntz",
    "arrival": "timestamp_ntz",
}


def _find_overlapped_flights(completed: DataFrame) -> DataFrame:
    return with_overlaps(completed, build_aircraft_timelines(completed)).filter(
        "overlapped"
    )


def open_overlap_ledger(
    spark: SparkSession, path: str, **extra_columns: str
) -> IncrementalDetector:
    """Open a detector that stores completed flights and finds overlapped ones in both new and earlier batches.

    Overlapping flights have intersecting time ranges, and later data cannot undo an overlap.
    """
    proximity = Proximity("aircraft_id", "departure", "arrival")
    return IncrementalDetector(
        spark,
        path,
        to_ddl(LEDGER_COLUMNS | extra_columns),
        proximity,
        _find_overlapped_flights,
        identity=["legid"],
    )
