"""Aircraft utilization reports: rolling totals, year-over-year usage, usage between checks and turnaround times."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, try_divide, unix_date, when, year

from fleetledger.cleaning.fleet import (
    MODEL_COLUMNS,
    rename_to_aircraft_id,
    join_fleet,
    read_fleet,
)
from fleetledger.cleaning.flights import (
    ROTATION_ORDER,
    build_aircraft_timelines,
    flown_flights,
)
from fleetledger.cleaning.slots import get_booked_slots
from fleetledger.functions.clock import (
    HOUR,
    MINUTE,
    micros_between,
    month_code,
    month_number,
    month_start,
    sum_duration,
)
from fleetledger.operators.frames import stack, summarize
from fleetledger.operators.quantiles import get_values_at_ranks
from fleetledger.operators.timeline import Timelines, adjacent_value, running_max
from fleetledger.sources import Sources, read_source
from fleetledger.storage.tables import export_csv
from fleetledger.storage.workspace import (
    checkpoint_df,
    resolve_output_folder,
    stage_as_parquet,
)

# Ground time above this threshold counts as parking rather than a turnaround.
MAX_TURNAROUND = 360 * MINUTE


def rolling_utilization(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return rolling 28-day and cumulative flight cycles and hours for each aircraft and day flown.

    The windows run over daily aggregates, so their size is bounded by the number of days, not the number of flights.
    """
    flown_df = flown_flights(read_source(spark, sources, "flights"))
    daily_df = summarize(
        flown_df,
        ["aircraft_id", "date_code"],
        cycles="count(*)",
        micros="sum(flight_micros)",
    )
    cumulative_window = Window.partitionBy("aircraft_id").orderBy("day_number")
    rolling_28d_window = cumulative_window.rangeBetween(-27, 0)
    return daily_df.withColumn("day_number", unix_date("date_code")).select(
        "aircraft_id",
        "date_code",
        F.sum("cycles").over(rolling_28d_window).alias("cycles_28d"),
        (F.sum("micros").over(rolling_28d_window) / HOUR).alias("hours_28d"),
        F.sum("cycles").over(cumulative_window).alias("cycles_to_date"),
        (F.sum("micros").over(cumulative_window) / HOUR).alias("hours_to_date"),
    )


def aggregate_model_months(flights: DataFrame, fleet: DataFrame) -> DataFrame:
    """Aggregate flown ``flight_cycles`` and ``flight_hours`` by model and ``month``, and add ``month_number``."""
    grain = ["aircraft_id", month_start("date_code").alias("month")]
    per_aircraft_df = summarize(
        flown_flights(flights), grain, cycles="count(*)", micros="sum(flight_micros)"
    )
    joined_df = per_aircraft_df.join(fleet, "aircraft_id")
    monthly_df = summarize(
        joined_df,
        [*MODEL_COLUMNS, "month"],
        flight_cycles="sum(cycles)",
        flight_hours=sum_duration(HOUR, "micros"),
    )
    return monthly_df.withColumn("month_number", month_number("month"))


def year_over_year_usage(
    spark: SparkSession, sources: Sources, output: str | None = None
) -> DataFrame:
    """Compare each model's monthly flight hours year over year, and export the report as CSV partitioned by year."""
    monthly_df = aggregate_model_months(
        read_source(spark, sources, "flights"), read_fleet(spark, sources)
    )
    prior_year_window = (
        Window.partitionBy(*MODEL_COLUMNS)
        .orderBy("month_number")
        .rangeBetween(-12, -12)
    )
    ytd_window = Window.partitionBy(*MODEL_COLUMNS, year("month")).orderBy(
        "month_number"
    )
    report_df = checkpoint_df(
        monthly_df.withColumn(
            "prior_year_hours", F.max("flight_hours").over(prior_year_window)
        ).select(
            *MODEL_COLUMNS,
            month_code("month").alias("month_code"),
            "flight_hours",
            F.sum("flight_hours").over(ytd_window).alias("year_to_date_hours"),
            "prior_year_hours",
            try_divide("flight_hours", "prior_year_hours").alias("prior_year_ratio"),
        )
    )
    export_df = report_df.selectExpr("*", "left(month_code, 4) AS year")
    export_csv(
        export_df,
        f"{resolve_output_folder(spark, output)}/year_over_year_usage",
        ["year"],
    )
    return report_df


def usage_between_checks(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return each aircraft's flight cycles and hours between consecutive scheduled maintenance checks."""
    flights = read_source(spark, sources, "flights")
    slots = get_booked_slots(read_source(spark, sources, "maintenance_slots")).filter(
        "programmed"
    )
    timelines = build_aircraft_timelines(flights, slots)
    checks = slots.selectExpr(
        "aircraft_id", "slot_start AS moment", "false AS is_flight"
    ).distinct()
    legs = flown_flights(flights, timelines).selectExpr(
        "aircraft_id", "departure AS moment", "true AS is_flight", "flight_micros"
    )
    # A check and the flights leading up to it share the same previous_check, which serves as the grouping key.
    history_df = timelines.look_back(
        stack([checks, legs]),
        ["moment", "is_flight"],
        previous_check=running_max("IF(is_flight, NULL, moment)"),
    )
    intervals = summarize(
        history_df,
        ["aircraft_id", "previous_check"],
        check_start="max(moment) FILTER (WHERE NOT is_flight)",
        flight_cycles="count_if(is_flight)",
        flight_hours=sum_duration(HOUR, "flight_micros"),
    )
    completed_intervals = intervals.filter("check_start IS NOT NULL")
    return completed_intervals.select(
        "aircraft_id", "check_start", "previous_check", "flight_cycles", "flight_hours"
    )


def _compute_ground_stops(flights: DataFrame, timelines: Timelines) -> DataFrame:
    """Return turnarounds and rotation breaks; ``ground`` is the ground time in microseconds, or null for a break."""
    next_flight_cols = {
        "next_departure": adjacent_value("departure"),
        "next_airport": adjacent_value("departureairport"),
    }
    stops = timelines.look_ahead(
        flown_flights(flights, timelines), ROTATION_ORDER, **next_flight_cols
    ).select(
        "aircraft_id",
        expr("arrivalairport AS airport"),
        expr("arrivalairport != next_airport AS broken"),
        when(
            expr("arrivalairport = next_airport"),
            micros_between("arrival", "next_departure"),
        ).alias("ground"),
    )
    return stops.filter(f"broken OR ground <= {MAX_TURNAROUND}")


def turnaround_times(spark: SparkSession, sources: Sources) -> DataFrame:
    """Summarize ground time between an aircraft's consecutive flights by airport and model.

    A pair of flights is a rotation break if the second departs from an airport other than the first's arrival airport.
    """
    flights = rename_to_aircraft_id(read_source(spark, sources, "flights"))
    group_cols = ["airport", *MODEL_COLUMNS]
    stops = build_aircraft_timelines(flights).chain(flights, _compute_ground_stops)
    stops = stage_as_parquet(
        join_fleet(stops, read_fleet(spark, sources), count_in=flights).select(
            *group_cols, "ground"
        )
    )
    stats_df = summarize(
        stops,
        group_cols,
        turnarounds="count(ground)",
        breaks="count_if(ground IS NULL)",
        mean="avg(ground)",
    )
    median_bounds_df = get_values_at_ranks(
        stops,
        group_cols,
        "ground",
        MINUTE // 4,
        lower="(n + 1) div 2",
        upper="n div 2 + 1",
    )
    return stats_df.join(median_bounds_df, group_cols, "left").selectExpr(
        *group_cols,
        "turnarounds",
        "breaks",
        f"mean / {MINUTE} AS mean_minutes",
        f"(lower + upper) / {2 * MINUTE} AS median_minutes",
    )
