"""Codes used by the flight and maintenance systems."""

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull, lit, regexp_like, substring, when

# Reporter classes: pilots and maintenance staff.
PILOT = "PIREP"
MECHANIC = "MAREP"

# Repair deadline in days for each minimum equipment list (MEL) category.
REPAIR_DAYS = {"A": 3, "B": 10, "C": 30, "D": 120}


def is_full_match(column: str, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``. Unlike ``$``, this does not allow a trailing newline."""
    return regexp_like(column, lit(rf"\A(?:{pattern})\z"))


def is_subsystem(column: str) -> Column:
    """Check whether the value is an ATA subsystem code: exactly four ASCII digits."""
    return is_full_match(column, "[0-9]{4}")


def is_delay_code(column: str) -> Column:
    """Check whether the value is an IATA delay code: exactly two ASCII digits."""
    return is_full_match(column, "[0-9]{2}")


def delay_cause(column: str) -> Column:
    """Return the delay code if valid, ``none`` if null, and ``invalid`` otherwise."""
    return (
        when(isnull(column), "none")
        .when(is_delay_code(column), col(column))
        .otherwise("invalid")
    )


def ata_chapter(subsystem: str) -> Column:
    """Return the ATA chapter (the subsystem code's first two digits), or null for a malformed code."""
    return when(is_subsystem(subsystem), substring(subsystem, 1, 2))
