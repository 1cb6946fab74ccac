"""Ingest delivered lookup files, writing valid lines to a typed table and quarantining the rest."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetledger.operators.frames import stack, summarize
from fleetledger.operators.integrity import require_no_violations
from fleetledger.operators.skew import lookup_join
from fleetledger.session import run_concurrently
from fleetledger.sources import Sources, read_source
from fleetledger.sources.deliveries import parse_aircraft_lines, parse_personnel_lines
from fleetledger.storage.tables import replace_table
from fleetledger.storage.workspace import resolve_output_folder

_LINE_COLUMNS = ("lineid", "delivered", "status")
_LINEAGE_COLUMNS = ("filename", "lineno", "linetext")


def _write_parsed_lines(
    parsed: DataFrame, value_columns: Sequence[str], path: str
) -> tuple[DataFrame, DataFrame]:
    accepted = parsed.filter("status = 'ok'").select(*_LINE_COLUMNS, *value_columns)
    rejected = parsed.filter("status != 'ok'").select(*_LINE_COLUMNS, *_LINEAGE_COLUMNS)
    write_tasks = [
        partial(replace_table, accepted, path),
        partial(replace_table, rejected, f"{path}_quarantine"),
    ]
    accepted, rejected = run_concurrently(parsed.sparkSession, write_tasks)
    return accepted, rejected.select(*_LINE_COLUMNS)


def ingest_aircraft_csv(
    spark: SparkSession, sources: Sources, output: str | None = None
) -> DataFrame:
    """Parse the delivered aircraft files and return every line with its status and values."""
    parsed = parse_aircraft_lines(read_source(spark, sources, "lookup_lines"))
    value_columns = ("aircraft_id", "serial_number", "model", "manufacturer")
    return stack(
        _write_parsed_lines(
            parsed, value_columns, f"{resolve_output_folder(spark, output)}/aircraft"
        )
    )


def ingest_personnel_csv(
    spark: SparkSession,
    sources: Sources,
    output: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Parse the personnel files and return every line, flagging duplicate IDs within a delivery as ``repeated``.

    With ``strict``, a non-integer ID raises ``IntegrityError`` before anything is written.
    """
    parsed = parse_personnel_lines(read_source(spark, sources, "lookup_lines"))
    if strict:
        require_no_violations(
            parsed.filter("status = 'bad_id'").select(*_LINEAGE_COLUMNS),
            "personnel ids are not integers",
        )
    accepted, rejected = _write_parsed_lines(
        parsed,
        ("reporteur_id", "airport"),
        f"{resolve_output_folder(spark, output)}/personnel",
    )
    key_columns = ["delivered", "reporteur_id"]
    flagged = lookup_join(
        accepted, summarize(accepted, key_columns, repeated="count(*) > 1"), key_columns
    )
    return stack([flagged.select(*accepted.columns, "repeated"), rejected])
