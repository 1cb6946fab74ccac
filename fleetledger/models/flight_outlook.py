"""Per-flight delay and duration predictions based only on schedule data."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import exp

from fleetledger.cleaning.flights import get_completed_flights
from fleetledger.functions.clock import MINUTE, micros_between
from fleetledger.models.training import TRAINING_CUTOFF
from fleetledger.operators.frames import summarize
from fleetledger.operators.skew import lookup_join
from fleetledger.session import run_concurrently
from fleetledger.sources import Sources, read_source
from fleetledger.storage.tables import replace_table
from fleetledger.storage.workspace import checkpoint_df, resolve_output_folder

# Nearly independent delay predictors. Route and aircraft model would be largely redundant with these.
_DELAY_FACTORS = {
    "hour": "CAST(hour(scheduleddeparture) AS STRING)",
    "season": "CAST(month(scheduleddeparture) AS STRING)",
    "origin": "departureairport",
    "destination": "arrivalairport",
    "aircraft": "aircraft_id",
}

# Pseudo-count, in flights, for smoothing each factor value's delay rate toward the overall rate.
_PRIOR_WEIGHT = 100

_ROUTE_KEY = ["departureairport", "arrivalairport"]

# Pseudo-count, in flights, for smoothing each route's duration factor toward the network-wide factor.
_NETWORK_WEIGHT = 1


def train_delay_model(flights_df: DataFrame, path: str) -> None:
    """Fit naive Bayes to completed flights, and save the overall log-odds of a delay and each value's ``effect``.

    The model only needs counts, so unlike a regression it trains in one pass with map-side aggregation. It is stored
    as tables, so per-aircraft effects scale to any fleet size.
    """
    stack_args = ", ".join(
        f"'{factor}', {expr}" for factor, expr in _DELAY_FACTORS.items()
    )
    unpivoted_df = flights_df.selectExpr(
        "delayed", f"stack({len(_DELAY_FACTORS)}, {stack_args}) AS (factor, value)"
    )
    counts_df = checkpoint_df(
        summarize(
            unpivoted_df,
            ["factor", "value"],
            late="count_if(delayed)",
            fine="count_if(NOT delayed)",
        )
    )
    prior_df = counts_df.selectExpr(
        "coalesce((sum(late) + 1) / (sum(late + fine) + 2), 0.5) AS rate"
    )
    odds_expr = (
        f"(late + {_PRIOR_WEIGHT} * rate) / (fine + {_PRIOR_WEIGHT} * (1 - rate))"
    )
    effects_df = counts_df.withColumn("rate", prior_df.scalar()).selectExpr(
        "*", f"ln({odds_expr} * (1 - rate) / rate) AS effect"
    )
    tables = {
        factor: effects_df.filter(f"factor = '{factor}'").select("value", "effect")
        for factor in _DELAY_FACTORS
    }
    tables["overall"] = prior_df.selectExpr("ln(rate / (1 - rate)) AS log_odds")
    writes = [
        partial(replace_table, df, f"{path}/{name}") for name, df in tables.items()
    ]
    run_concurrently(flights_df.sparkSession, writes)


def with_delay_risk(flights_df: DataFrame, path: str) -> DataFrame:
    """Add each flight's delay ``risk`` using the model saved at ``path``. Null and unseen values have no effect."""
    spark = flights_df.sparkSession
    columns = flights_df.columns
    prior_log_odds = (
        spark.read.schema("log_odds double").parquet(f"{path}/overall").scalar()
    )
    scored_df = flights_df.withColumns(
        {factor: F.expr(expr) for factor, expr in _DELAY_FACTORS.items()}
    )
    for factor in _DELAY_FACTORS:
        effects_df = spark.read.schema("value string, effect double").parquet(
            f"{path}/{factor}"
        )
        scored_df = lookup_join(
            scored_df, effects_df.toDF(factor, f"{factor}_effect"), [factor], "left"
        )
    log_odds = prior_log_odds + F.expr(
        " + ".join(f"coalesce({factor}_effect, 0)" for factor in _DELAY_FACTORS)
    )
    return scored_df.select(*columns, (1 / (1 + exp(-log_odds))).alias("risk"))


def delay_risk_model(
    spark: SparkSession,
    sources: Sources,
    output: str | None = None,
    *,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on completed flights before ``cutoff`` and predict arrival delay risk for those on or after it."""
    path = f"{resolve_output_folder(spark, output)}/delay_risk_model"
    flights_df = get_completed_flights(read_source(spark, sources, "flights"))
    train_delay_model(flights_df.filter(f"date_code < DATE '{cutoff}'"), path)
    return with_delay_risk(
        flights_df.filter(f"date_code >= DATE '{cutoff}'"), path
    ).select("legid", "delayed", "risk")


def fit_duration_factors(flights_df: DataFrame) -> DataFrame:
    """Compute the median actual-to-scheduled duration ratio per route, plus a network-wide row with null airports.

    Medians are robust to arrival times entered with the wrong date. They are computed from a histogram with 0.1% bins,
    which stays small for any range of ratios and is independent of row order and partitioning.
    """
    valid_df = flights_df.filter("scheduled_minutes > 0").dropna(subset=_ROUTE_KEY)
    bin_expr = (
        "coalesce(exp(rint(1000 * ln(actual_minutes / scheduled_minutes)) / 1000), 0)"
    )
    ratios_df = valid_df.selectExpr(*_ROUTE_KEY, f"{bin_expr} AS ratio")
    histogram_df = ratios_df.groupingSets(
        [[*_ROUTE_KEY, "ratio"], ["ratio"]], *_ROUTE_KEY, "ratio"
    ).count()
    route_window = Window.partitionBy(*_ROUTE_KEY)
    flight_count = F.sum("count")
    cumulative_df = histogram_df.withColumns(
        {
            "seen": flight_count.over(route_window),
            "up_to": flight_count.over(route_window.orderBy("ratio")),
        }
    )
    return summarize(
        cumulative_df.filter("2 * up_to >= seen"),
        [*_ROUTE_KEY, "seen"],
        factor="min(ratio)",
    )


def with_predicted_minutes(flights_df: DataFrame, factors_df: DataFrame) -> DataFrame:
    """Scale ``scheduled_minutes`` by the route's factor, falling back to the network-wide factor for unseen routes."""
    network_factor = (
        factors_df.filter("departureairport IS NULL")
        .selectExpr("coalesce(max(factor), 1)")
        .scalar()
    )
    smoothed_expr = (
        f"(seen * factor + {_NETWORK_WEIGHT} * network) / (seen + {_NETWORK_WEIGHT})"
    )
    prediction_expr = f"greatest(scheduled_minutes * coalesce({smoothed_expr}, network), 0) AS predicted_minutes"
    joined_df = lookup_join(flights_df, factors_df, _ROUTE_KEY, "left").withColumn(
        "network", network_factor
    )
    return joined_df.selectExpr(*flights_df.columns, prediction_expr)


def flight_duration_model(
    spark: SparkSession,
    sources: Sources,
    output: str | None = None,
    *,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on completed flights before ``cutoff`` and predict the actual duration of those on or after it."""
    flights_df = get_completed_flights(
        read_source(spark, sources, "flights")
    ).withColumns(
        {
            "scheduled_minutes": micros_between(
                "scheduleddeparture", "scheduledarrival"
            )
            / MINUTE,
            "actual_minutes": F.expr(f"flight_micros / {MINUTE}"),
        }
    )
    fitted_df = fit_duration_factors(flights_df.filter(f"date_code < DATE '{cutoff}'"))
    factors_df = replace_table(
        fitted_df, f"{resolve_output_folder(spark, output)}/flight_duration_model"
    )
    predictions_df = with_predicted_minutes(
        flights_df.filter(f"date_code >= DATE '{cutoff}'"), factors_df
    )
    return predictions_df.select(
        "legid", "scheduled_minutes", "actual_minutes", "predicted_minutes"
    )
