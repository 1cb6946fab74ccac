"""Helpers for building small source tables. All aircraft, people, airports and text in the tests are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fleetledger.operators.frames import create_literal_df
from fleetledger.sources.schemas import SOURCE_COLUMNS, to_ddl

START = datetime(2024, 3, 1)

_ARROW_TYPE = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(hours: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from ``START`` (2024-03-01 00:00)."""
    return START + timedelta(hours=hours, **timedelta_kwargs)


def day(days: int = 0) -> date:
    return at(days=days).date()


def flight(
    legid: int, departure: datetime, arrival: datetime, aircraft: str = "A", **overrides
) -> dict:
    """Build an on-schedule flight record. ``overrides`` adds or replaces fields."""
    return {
        "legid": legid,
        "aircraftregistration": aircraft,
        "scheduleddeparture": min(departure, arrival),
        "scheduledarrival": max(departure, arrival),
        "actualdeparture": departure,
        "actualarrival": arrival,
        "cancelled": False,
        "recordedat": max(departure, arrival),
        **overrides,
    }


def slot(
    start: datetime, end: datetime, programmed: bool | None, aircraft: str | None = "A"
) -> dict:
    time_fields = {
        "scheduleddeparture": start,
        "scheduledarrival": end,
        "recordedat": start,
    }
    return {"aircraftregistration": aircraft, "programmed": programmed, **time_fields}


def report(
    report_date: date | None,
    reporter_id: int | None,
    role: str | None,
    aircraft: str | None = "A",
    **overrides,
) -> dict:
    reporter_fields = {"reporteurid": reporter_id, "reporteurclass": role}
    time_fields = {"reportingdate": report_date, "recordedat": START}
    return {
        "reportid": 1,
        "aircraftregistration": aircraft,
        **reporter_fields,
        **time_fields,
        **overrides,
    }


def listed(aircraft: str, model: str = "0880", manufacturer: str = "Korvanth") -> dict:
    return dict(
        zip(
            SOURCE_COLUMNS["aircraft_lookup"],
            (aircraft, "S/1", model, manufacturer),
            strict=True,
        )
    )


def make_file_lines(
    file_kind: str, delivery_date: date, lines: Iterable[str], first_id: int = 0
) -> list[dict]:
    """Build the line records of a delivered CSV file: a header followed by ``lines``."""
    file_metadata = {
        "filename": f"{file_kind}_{delivery_date}.csv",
        "filekind": file_kind,
        "delivered": delivery_date,
    }
    return [
        {
            "lineid": first_id + line_number,
            "lineno": line_number,
            "linetext": line,
            **file_metadata,
        }
        for line_number, line in enumerate(["header,line", *lines], start=1)
    ]


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        [(column, _ARROW_TYPE[dtype]) for column, dtype in SOURCE_COLUMNS[name].items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_sources(folder: Path, tables: Mapping[str, Iterable[dict]]) -> Path:
    """Write all source tables as Parquet files. Sources missing from ``tables`` are written as empty tables."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SOURCE_COLUMNS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return folder


def sources(spark: SparkSession, **tables: Iterable[dict]) -> dict[str, DataFrame]:
    """Return the given source tables as DataFrames, keyed by name."""
    return {
        name: spark.createDataFrame(
            make_arrow_table(name, rows), to_ddl(SOURCE_COLUMNS[name])
        )
        for name, rows in tables.items()
    }


def create_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame like ``createDataFrame``, but via Arrow to avoid starting Python workers."""
    return create_literal_df(spark, rows, schema)
