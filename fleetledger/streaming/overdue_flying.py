"""Report flights operated while a repair was overdue, for airworthiness audits of missed deadlines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from fleetledger.cleaning.flights import flown_flights
from fleetledger.functions.clock import HOUR, sum_duration
from fleetledger.operators.frames import stack, summarize, sum_aggregates
from fleetledger.sources import Sources, read_source
from fleetledger.streaming.deadlines import stream_repair_deadline_alerts


def compute_overdue_periods(alerts: DataFrame, flights: DataFrame) -> DataFrame:
    """Return each aircraft's periods of consecutive days with open ``alerts``, with flight totals per period.

    Instead of being joined, alerts and flights are aggregated per aircraft and day and scanned with a running total.
    Each aircraft's window partition is therefore bounded by the number of days, regardless of alert and flight volume.
    """
    alert_deltas = alerts.selectExpr(
        "aircraft_id", "stack(2, deadline + 1, 1, cleared_on, -1) AS (date_code, step)"
    ).dropna()
    daily_totals = summarize(
        stack(
            [
                alert_deltas,
                flights.selectExpr(
                    "aircraft_id", "date_code", "flight_micros", "1 AS flights"
                ),
            ]
        ),
        ["aircraft_id", "date_code"],
        **sum_aggregates("step", "flights", "flight_micros"),
    )
    running_window = Window.partitionBy("aircraft_id").orderBy("date_code")
    daily_totals = daily_totals.withColumn(
        "standing", F.sum("step").over(running_window)
    ).filter("standing > 0 OR step < 0")
    daily_totals = daily_totals.withColumn(
        "spell", count_if(col("standing") == col("step")).over(running_window)
    )
    periods = summarize(
        daily_totals,
        ["aircraft_id", "spell"],
        first_day="min(date_code)",
        cleared_on="max(IF(standing = 0, date_code, NULL))",
        most_overdue="max(standing)",
        flights="sum(IF(standing > 0, flights, 0))",
        flight_hours=sum_duration(HOUR, "IF(standing > 0, flight_micros, 0)"),
    )
    return periods.drop("spell")


def flights_with_overdue_repairs(
    spark: SparkSession,
    sources: Sources,
    output: str | None = None,
    *,
    batch_days: int = 365
) -> DataFrame:
    """Return each period in which an aircraft had an overdue repair, with its flight count and flight hours.

    A repair is overdue from the day after its deadline through the day before its completion. Flights on the completion
    date are excluded because dates cannot show which came first. Overlapping and adjacent alerts merge into one period,
    in which each flight counts once; ``most_overdue`` is the peak daily number of open alerts. ``cleared_on`` is null
    while the period is ongoing. Runs ``stream_repair_deadline_alerts`` first to refresh the alerts.
    """
    alerts = stream_repair_deadline_alerts(
        spark, sources, output, batch_days=batch_days
    )
    return compute_overdue_periods(
        alerts, flown_flights(read_source(spark, sources, "flights"))
    )
