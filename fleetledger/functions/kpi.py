"""KPI formulas shared by the warehouse and the raw source queries.

Every KPI is a mean per aircraft or a ratio of sums, never a mean of ratios. They are computed from per-group totals:
``aircraft``, ``flight_cycles``, ``delays``, ``cancellations``, and the durations ``flight_micros``, ``delay_micros``,
``programmed_micros`` and ``unprogrammed_micros``.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from fleetledger.functions.clock import DAY, HOUR, MINUTE
from fleetledger.functions.rounding import rounded_ratio

# Leap years are also treated as 365 days to keep yearly figures comparable.
DAYS_PER_YEAR = 365

USAGE_KPIS = ("fh", "takeoff")
AVAILABILITY_KPIS = ("adoss", "adosu", "ados", "adis", "du", "dc")
RELIABILITY_KPIS = ("dyr", "cnr", "tdr", "add")
UTILIZATION_KPIS = USAGE_KPIS + AVAILABILITY_KPIS + RELIABILITY_KPIS
REPORT_RATE_KPIS = ("rrh", "rrc")

# Decimal scale of published KPIs; the default is 2.
_DECIMAL_PLACES = {"dyr": 4, "cnr": 4, "rrh": 3, "prrh": 3, "mrrh": 3}


def with_usage(totals: DataFrame) -> DataFrame:
    """Add flight hours (``fh``) and take-offs per aircraft."""
    return totals.withColumns(
        {
            "fh": rounded_ratio("flight_micros", f"aircraft * {HOUR}BD"),
            "takeoff": rounded_ratio("flight_cycles", "aircraft"),
        }
    )


def with_availability(
    totals: DataFrame, period_days: str | int = DAYS_PER_YEAR
) -> DataFrame:
    """Add usage KPIs and per-aircraft days out of service (scheduled, unscheduled, total) and in service (``adis``).

    Daily utilization (``du``) and daily cycles (``dc``) are derived from those rounded values, so they can be
    reproduced from the published figures.
    """
    aircraft_day_micros = f"aircraft * {DAY}BD"
    return (
        with_usage(totals)
        .withColumns(
            {
                "adoss": rounded_ratio("programmed_micros", aircraft_day_micros),
                "adosu": rounded_ratio("unprogrammed_micros", aircraft_day_micros),
                "ados": rounded_ratio(
                    "programmed_micros + unprogrammed_micros", aircraft_day_micros
                ),
            }
        )
        .withColumn("adis", expr(f"{period_days} - ados"))
        .withColumn("du", rounded_ratio("100 * fh", "100 * 24 * adis"))
        .withColumn("dc", rounded_ratio("100 * takeoff", "100 * adis"))
    )


def dispatch_reliability(disruptions: str) -> Column:
    """Return technical dispatch reliability: 100 minus the disruptions per 100 flight cycles."""
    return 100 - rounded_ratio(f"100 * ({disruptions})", "flight_cycles")


def with_reliability(totals: DataFrame) -> DataFrame:
    """Add delays (``dyr``) and cancellations (``cnr``) per 100 flight cycles, ``tdr`` and the average delay duration.

    The average delay duration (``add``) is published as minutes per 100 delays.
    """
    return totals.withColumns(
        {
            "dyr": rounded_ratio("100 * delays", "flight_cycles"),
            "cnr": rounded_ratio("100 * cancellations", "flight_cycles"),
            "tdr": dispatch_reliability("delays + cancellations"),
            "add": 100 * rounded_ratio("delay_micros", f"delays * {MINUTE}BD"),
        }
    )


def with_report_rates(
    totals: DataFrame, reports_col: str = "reports", prefix: str = ""
) -> DataFrame:
    """Add report rates per 1,000 flight hours (``{prefix}rrh``) and per 100 cycles (``{prefix}rrc``)."""
    return totals.withColumns(
        {
            f"{prefix}rrh": 1000
            * rounded_ratio(f"{reports_col} * {HOUR}BD", "flight_micros", 3),
            f"{prefix}rrc": 100 * rounded_ratio(reports_col, "flight_cycles"),
        }
    )


def published(
    df: DataFrame, dimension_cols: Iterable[str], kpis: Iterable[str], precision: int
) -> DataFrame:
    """Select ``dimension_cols``, followed by ``kpis`` cast to decimals of the given precision."""
    casts = [
        f"CAST(`{kpi}` AS DECIMAL({precision}, {_DECIMAL_PLACES.get(kpi, 2)})) AS `{kpi}`"
        for kpi in kpis
    ]
    return df.selectExpr(*dimension_cols, *casts)
