"""Sessionization and splitting of time intervals without pairwise comparisons."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fleetledger.operators.timeline import Timelines, running_max


def with_session_start(
    rows: DataFrame, timelines: Timelines, start: str, end: str, gap: str
) -> DataFrame:
    """Add ``session_start``, the earliest start in each row's session.

    An interval starts a new session if it begins more than ``gap`` (a SQL interval such as ``6 HOURS``) after the
    latest end of all preceding intervals for its key. No interval may end before it starts.
    """
    with_max_end = timelines.look_back(rows, [start], _reach=running_max(end))
    flagged = with_max_end.withColumn(
        "_follows", expr(f"({start} <= _reach + INTERVAL {gap}) IS TRUE")
    )
    # Among rows with the same start, the one that opens the session must sort first.
    with_prev_start = timelines.look_back(
        flagged,
        [start, "_follows"],
        _opened=running_max(f"IF(_follows, NULL, {start})"),
    )
    sessions = with_prev_start.withColumn(
        "session_start", expr(f"IF(_follows, _opened, {start})")
    )
    return sessions.drop("_reach", "_follows", "_opened")


def split_by_calendar(rows: DataFrame, start: str, end: str, unit: str) -> DataFrame:
    """Split half-open intervals of positive length at ``day`` or ``month`` boundaries.

    Each output row keeps the input columns, with ``start`` and ``end`` clipped to its period, and adds the period's
    first day as ``period``.
    """
    to_period = {
        "day": "CAST({} AS DATE)",
        "month": "trunc(CAST({} AS DATE), 'month')",
    }[unit].format
    add_func, diff_func = {
        "day": ("date_add", "datediff"),
        "month": ("add_months", "months_between"),
    }[unit]
    first_period = to_period(start)
    last_period = to_period(f"{end} - INTERVAL 1 MICROSECOND")
    return (
        rows.withColumn(
            "period",
            expr(
                f"explode(sequence(0, CAST({diff_func}({last_period}, {first_period}) AS INT)))"
            ),
        )
        .withColumn("period", expr(f"{add_func}({first_period}, period)"))
        .withColumns(
            {
                start: expr(f"greatest({start}, CAST(period AS TIMESTAMP_NTZ))"),
                end: expr(
                    f"least({end}, CAST({add_func}(period, 1) AS TIMESTAMP_NTZ))"
                ),
            }
        )
    )
