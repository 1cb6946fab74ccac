"""Durations and calendar periods.

All timestamps are ``timestamp_ntz`` with a common time reference. Durations are kept as integer microseconds and only
converted to hours or days at the end, so totals are exact and independent of row order and the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def micros_between(start: str, end: str) -> Column:
    """Return signed microseconds from ``start`` to ``end``; ``timestampdiff`` would shift times in a DST gap."""
    return expr(f"(({end}) - ({start})) div INTERVAL 1 MICROSECOND")


def epoch_micros(timestamp: str) -> Column:
    """Convert a date or timestamp to microseconds since 1970-01-01, without time zone conversion."""
    return micros_between(
        "TIMESTAMP_NTZ '1970-01-01 00:00:00'", f"CAST({timestamp} AS TIMESTAMP_NTZ)"
    )


def month_start(timestamp: str) -> Column:
    """Return the first day of the month, which is cheaper to group by than a formatted string."""
    return expr(f"trunc(CAST({timestamp} AS DATE), 'month')")


def month_number(timestamp: str) -> Column:
    """Return the number of months since year 0, for windows that span calendar months."""
    return expr(f"12 * year({timestamp}) + month({timestamp}) - 1")


def month_code(timestamp: str) -> Column:
    """Format the month as ``yyyy-MM``."""
    return expr(f"date_format(CAST({timestamp} AS DATE), 'yyyy-MM')")


def year_code(timestamp: str) -> Column:
    """Return the calendar year as a string."""
    return expr(f"CAST(year({timestamp}) AS STRING)")


def exact_total(micros: str) -> Column:
    """Aggregate function: return the sum of ``micros`` as a decimal, or 0 if there are no values.

    Fleet-wide microsecond totals overflow a bigint and summing decimals is slow, so whole seconds and their remainders
    are summed separately and combined once per group.
    """
    seconds = f"sum(({micros}) div {SECOND})"
    remainder_micros = f"sum(({micros}) % {SECOND})"
    return expr(f"coalesce({seconds} * {SECOND}BD + {remainder_micros}, 0)")


def sum_duration(unit: int, micros: str) -> Column:
    """Aggregate function: return the unrounded sum of ``micros`` in ``unit`` (e.g. ``HOUR``), or 0 for no values."""
    return expr(f"coalesce(sum(CAST({micros} AS DOUBLE)), 0) / {unit}")
