"""Checks for primary-key and foreign-key constraints, which Parquet does not enforce."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fleetledger.operators.frames import summarize
from fleetledger.operators.skew import fits_broadcast
from fleetledger.storage.tables import replace_table
from fleetledger.storage.workspace import new_scratch_folder, stage_as_parquet

_MAX_EXAMPLES = 20


class IntegrityError(ValueError):
    """The data violates a constraint set to fail the job. ``offenders`` is the Parquet path of all violating rows."""

    def __init__(self, message: str, offenders: str | None = None):
        super().__init__(message)
        self.offenders = offenders


def find_key_violations(
    df: DataFrame,
    key_cols: Sequence[str],
    required_cols: Sequence[str] = (),
    weight: str = "1",
) -> DataFrame:
    """Return keys that are duplicated or have a null in ``key_cols`` or ``required_cols``, with their ``row_count``.

    Each input row counts as ``weight`` rows.
    """
    has_null = " OR ".join(
        f"{column} IS NULL" for column in (*key_cols, *required_cols)
    )
    key_counts = summarize(
        df, key_cols, row_count=f"sum({weight})", has_null=f"bool_or({has_null})"
    )
    return key_counts.filter("row_count > 1 OR has_null")


def find_missing_references(df: DataFrame, column: str, target: DataFrame) -> DataFrame:
    """Return the values of ``column`` that are missing from the same column in ``target``, with their ``row_count``."""
    return summarize(df, [column], row_count="count(*)").join(
        target, column, "left_anti"
    )


def find_orphans(df: DataFrame, column: str, target: DataFrame) -> DataFrame:
    """Return the rows whose ``column`` is null or has no match in the same column of ``target``.

    If the target is too large to broadcast, the missing keys are computed first. There are usually few enough to
    broadcast, which still avoids shuffling the matched rows.
    """
    target_keys = target.select(column)
    if fits_broadcast(target_keys):
        return df.join(target_keys, column, "left_anti").select(*df.columns)
    missing_keys = stage_as_parquet(
        find_missing_references(df, column, target_keys).selectExpr(
            f"{column} AS _missing"
        )
    )
    return df.join(missing_keys, expr(f"{column} <=> _missing"), "left_semi")


def with_exists_flag(
    df: DataFrame, column: str, target: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` for whether ``column`` has a match in ``target``, where it must be unique."""
    joined = df.join(target.selectExpr(column, "true AS _present"), column, "left")
    return joined.selectExpr(*df.columns, f"_present IS NOT NULL AS {flag_col}")


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise ``IntegrityError`` if there are violations, reporting a few examples and the path to the full set."""
    if violations.isEmpty():
        return
    path = new_scratch_folder(violations.sparkSession)
    stored = replace_table(violations, path)
    examples = [
        ", ".join(f"{name}={value!r}" for name, value in row.asDict().items())
        for row in stored.take(_MAX_EXAMPLES)
    ]
    raise IntegrityError(
        "\n  ".join(
            [f"{message}:", *examples, f"{stored.count()} in all, listed in {path}"]
        ),
        path,
    )
