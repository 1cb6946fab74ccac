"""Exact rounding of quotients.

Neither double nor Spark decimal division is exact, so results near a tie can round in the wrong direction. Integer
division with one extra digit of precision avoids this. All operands must be whole numbers, of an integer or decimal
type.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def rounded_ratio(numerator: str, denominator: str | int, places: int = 2) -> Column:
    """Return the quotient as a decimal, rounding half away from zero, or null if the denominator is 0."""
    scale = 10 ** (places + 1)
    # Decimal division is much slower, so it is only a fallback for operands that overflow a bigint.
    bigint_div = f"try_multiply(try_cast({numerator} AS BIGINT), {scale}) div nullif(try_cast({denominator} AS BIGINT), 0)"
    decimal_div = (
        f"CAST({numerator} AS DECIMAL(32, 0)) * {scale} div nullif({denominator}, 0)"
    )
    return expr(
        f"round(coalesce({bigint_div}, {decimal_div}) * 1E-{places + 1}BD, {places})"
    )


def round_to_hundredths(micros: str, unit: int) -> Column:
    """Convert a duration to ``unit`` with two decimal places, rounding half away from zero."""
    return rounded_ratio(micros, unit)


def round_half_even(micros: str, unit: int) -> Column:
    """Convert a non-negative duration to a whole number of ``unit``, rounding half to even."""
    quotient = f"({micros}) div {unit}"
    twice_remainder = f"2 * (({micros}) % {unit})"
    return expr(f"{quotient} + IF({twice_remainder} + ({quotient}) % 2 > {unit}, 1, 0)")
