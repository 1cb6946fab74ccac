"""Monthly per-aircraft predictions for maintenance planning."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_union,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
    log1p,
    month,
)

from fleetledger.cleaning.fleet import rename_to_aircraft_id, read_fleet
from fleetledger.cleaning.flights import flown_flights
from fleetledger.functions.clock import (
    HOUR,
    month_code,
    month_number,
    month_start,
    sum_duration,
)
from fleetledger.models.training import (
    TRAINING_CUTOFF,
    month_range,
    train_risk_model,
    with_risk,
)
from fleetledger.operators.frames import stack, summarize
from fleetledger.sources import Sources, read_source
from fleetledger.sources.schemas import DATE_COLUMN_BY_SOURCE
from fleetledger.storage.tables import replace_table
from fleetledger.storage.workspace import resolve_output_folder, stage_as_parquet

# Activity counts per aircraft and month: metric name -> (source table, filter condition).
_ACTIVITY = {
    "cycles": ("flights", "NOT cancelled"),
    "unscheduled": ("maintenance_slots", "programmed IS NOT TRUE"),
    "checks": ("maintenance_slots", "programmed"),
    "reports": ("postflight_reports", "reportingdate IS NOT NULL"),
}

# Window start offsets in months. Features average monthly activity from that offset through the previous month.
_LOOKBACK_WINDOWS = {"month": -1, "quarter": -3, "ever": Window.unboundedPreceding}

# Forecast settings: the exponential decay per month, and the idle months after which an aircraft is considered retired.
_MONTHLY_DECAY = 0.85
_RETIRED_AFTER_MONTHS = 2


def _build_activity_panel(
    spark: SparkSession, sources: Sources, forecast_months: list[date]
) -> DataFrame:
    """Count ``_ACTIVITY`` metrics for every fleet aircraft in each forecast month and earlier month with activity."""
    events_df = stack(
        rename_to_aircraft_id(read_source(spark, sources, table))
        .filter(condition)
        .select(
            "aircraft_id",
            month_start(DATE_COLUMN_BY_SOURCE[table]).alias("month"),
            lit(True).alias(metric),
        )
        for metric, (table, condition) in _ACTIVITY.items()
    )
    count_exprs = {metric: f"count({metric})" for metric in _ACTIVITY}
    activity_df = stage_as_parquet(
        summarize(
            events_df.filter(f"month <= DATE '{forecast_months[-1]}'"),
            ["aircraft_id", "month"],
            **count_exprs,
        )
    )
    months = array_union(
        activity_df.agg(collect_set("month")).scalar(), lit(forecast_months)
    )
    spine_df = (
        read_fleet(spark, sources)
        .withColumn("months", months)
        .selectExpr("aircraft_id", "explode(months) AS month")
    )
    return spine_df.join(activity_df, ["aircraft_id", "month"], "left").fillna(0)


def unscheduled_maintenance_risk(
    spark: SparkSession,
    sources: Sources,
    output: str | None = None,
    *,
    cutoff: date = TRAINING_CUTOFF,
    months: int = 6,
) -> DataFrame:
    """Predict each fleet aircraft's monthly unscheduled maintenance risk from ``cutoff``, using only prior months."""
    path = f"{resolve_output_folder(spark, output)}/unscheduled_maintenance_model"
    aircraft_window = Window.partitionBy("aircraft_id").orderBy("number")
    features = {
        f"{metric}_{lookback}": log1p(
            avg(metric).over(aircraft_window.rangeBetween(start, -1))
        )
        for metric in _ACTIVITY
        for lookback, start in _LOOKBACK_WINDOWS.items()
    }
    panel_df = _build_activity_panel(
        spark, sources, month_range(cutoff, months)
    ).withColumn("number", month_number("month"))
    panel_df = stage_as_parquet(
        panel_df.withColumns(features).selectExpr(
            "*", "unscheduled > 0 AS had_unscheduled"
        )
    )
    train_risk_model(
        panel_df.filter(f"month < DATE '{cutoff}'").dropna(),
        "had_unscheduled",
        list(features),
        path,
    )
    scored_df = with_risk(panel_df.filter(f"month >= DATE '{cutoff}'").fillna(0), path)
    return scored_df.select(
        "aircraft_id",
        month_code("month").alias("month_code"),
        "had_unscheduled",
        "risk",
    )


def _compute_aircraft_levels(
    history_df: DataFrame, fleet_avg_df: DataFrame
) -> DataFrame:
    """Compute each aircraft's ``level``: weighted hours over the fleet average since entering service; 0 if retired."""
    aircraft_stats_df = summarize(
        history_df,
        ["aircraft_id"],
        oldest="max(age)",
        active=f"min(age) <= {_RETIRED_AFTER_MONTHS}",
        flown=f"sum(pow({_MONTHLY_DECAY}, age) * hours)",
    )
    baseline_df = fleet_avg_df.selectExpr(
        f"collect_list(struct(age, pow({_MONTHLY_DECAY}, age) * typical AS weighted))"
    )
    expected_hours_expr = "aggregate(filter(calendar, m -> m.age <= oldest), 0D, (so_far, m) -> so_far + m.weighted)"
    level_expr = f"IF(active, try_divide(flown, {expected_hours_expr}), 0) AS level"
    return aircraft_stats_df.withColumn("calendar", baseline_df.scalar()).selectExpr(
        "aircraft_id", level_expr
    )


def forecast_hours(monthly_df: DataFrame, forecast_months: list[date]) -> DataFrame:
    """Compute ``forecast_hours`` per aircraft and ``month`` from its ``hours`` before the first forecast month.

    The forecast is the average hours per active aircraft in the same calendar month of prior years, multiplied by the
    aircraft's level, which is exponentially weighted toward recent months.
    """
    history_df = monthly_df.selectExpr(
        "*", f"months_between(DATE '{forecast_months[0]}', month) AS age"
    ).filter("age > 0")
    fleet_avg_df = summarize(
        history_df, ["age", month("month").alias("season")], typical="avg(hours)"
    )
    seasonal_df = summarize(fleet_avg_df, ["season"], seasonal="avg(typical)")
    baseline_hours = coalesce("seasonal", fleet_avg_df.agg(avg("typical")).scalar())
    return (
        _compute_aircraft_levels(history_df, fleet_avg_df)
        .withColumn("month", explode(lit(forecast_months)))
        .join(broadcast(seasonal_df), expr("season = month(month)"), "left")
        .select(
            "aircraft_id",
            "month",
            (col("level") * baseline_hours).alias("forecast_hours"),
        )
    )


def flight_hours_forecast(
    spark: SparkSession,
    sources: Sources,
    output: str | None = None,
    *,
    cutoff: date = TRAINING_CUTOFF,
    months: int = 6,
) -> DataFrame:
    """Forecast each fleet aircraft's monthly flight hours from ``cutoff`` onward and save the result.

    The output also includes the actual hours and a ``naive_hours`` baseline taken from the month before the cutoff.
    """
    fleet_df = read_fleet(spark, sources).select("aircraft_id")
    forecast_months = month_range(cutoff, months)
    flights_df = flown_flights(read_source(spark, sources, "flights")).withColumn(
        "month", month_start("date_code")
    )
    key_columns = ["aircraft_id", "month"]
    monthly_df = stage_as_parquet(
        summarize(
            flights_df, key_columns, hours=sum_duration(HOUR, "flight_micros")
        ).join(fleet_df, "aircraft_id")
    )
    last_month_df = monthly_df.filter(f"month = add_months(DATE '{cutoff}', -1)")
    forecast_df = (
        fleet_df.join(
            last_month_df.selectExpr("aircraft_id", "hours AS naive_hours"),
            "aircraft_id",
            "left",
        )
        .withColumn("month", explode(lit(forecast_months)))
        .join(
            monthly_df.withColumnRenamed("hours", "actual_hours"), key_columns, "left"
        )
        .join(forecast_hours(monthly_df, forecast_months), key_columns, "left")
        .select(
            "aircraft_id",
            month_code("month").alias("month_code"),
            "actual_hours",
            "naive_hours",
            "forecast_hours",
        )
    )
    return replace_table(
        forecast_df.fillna(0),
        f"{resolve_output_folder(spark, output)}/flight_hours_forecast",
    )
