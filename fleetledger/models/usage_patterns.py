"""Cluster aircraft by usage and detect anomalous aircraft-months."""

from collections.abc import Collection

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col, expr, lit

from fleetledger.cleaning.fleet import MODEL_COLUMNS, read_fleet
from fleetledger.cleaning.flights import flown_flights
from fleetledger.functions.clock import DAY, HOUR, month_code
from fleetledger.models import training
from fleetledger.operators.frames import summarize
from fleetledger.operators.skew import lookup_join
from fleetledger.sources import Sources, read_source
from fleetledger.storage.tables import replace_table
from fleetledger.storage.workspace import (
    checkpoint_df,
    resolve_output_folder,
    stage_as_parquet,
)
from fleetledger.warehouse.model import DIM_MONTH, FACT_FLIGHT_MONTHLY, FACT_LOGBOOK
from fleetledger.warehouse.staging import Staging

_USAGE_FEATURES = ("active_days", "cycles_per_day", "hours_per_cycle")

# Features per aircraft-month. Totals are log-scaled, and rates are smoothed with five extra cycles so that a month with
# very few flights is not flagged by chance.
_FEATURE_EXPRS = {
    "hours": "asinh(flight_hours)",
    "cycles": "asinh(flight_cycles)",
    "scheduled_downtime": "asinh(adoss)",
    "unscheduled_downtime": "asinh(adosu)",
    "disruption_rate": "sqrt(disruptions / (flight_cycles + 5))",
    "report_rate": "sqrt(reports / (flight_cycles + 5))",
}

# Downtime is naturally long-tailed: low in most months, weeks long in a few. Its standard deviation is therefore
# estimated from the tail, by matching a normal distribution with the same 99.5th percentile (z-score 2.576).
_LONG_TAILED_FEATURES = ("scheduled_downtime", "unscheduled_downtime")
_TAIL_SHARE, _TAIL_DEVIATIONS = 0.995, 2.576

# Added to each variance to keep the covariance matrix invertible for aircraft models with few or identical months.
_VARIANCE_FLOOR = 1e-3

# Squared Mahalanobis distance exceeded by 0.1% of normally distributed months (chi-squared, six degrees of freedom).
ANOMALY_THRESHOLD = 22.46

# Gauss-Jordan elimination; a positive definite matrix needs no pivoting.
_INVERSE_COVARIANCE_SQL = """aggregate(sequence(0, size(covariance) - 1), covariance, (m, p) ->
    transform(m, (line, i) -> transform(line, (cell, j) ->
        CASE WHEN i = p THEN IF(j = p, 1, cell) / m[p][p]
             WHEN j = p THEN -cell / m[p][p]
             ELSE cell - line[p] * m[p][j] / m[p][p] END)))"""


def aircraft_usage_clusters(
    spark: SparkSession, sources: Sources, output: str | None = None, *, groups: int = 4
) -> DataFrame:
    """Cluster fleet aircraft with k-means on standardized usage features, and save the cluster centroids."""
    flights_df = flown_flights(read_source(spark, sources, "flights"))
    usage_df = summarize(
        summarize(
            flights_df,
            ["aircraft_id", "date_code"],
            cycles="count(*)",
            micros="sum(flight_micros)",
        ),
        ["aircraft_id"],
        active_days="count(*)",
        cycles_per_day="avg(cycles)",
        hours_per_cycle=f"sum(micros) / sum(cycles) / {HOUR}",
    )
    usage_df = checkpoint_df(
        usage_df.join(read_fleet(spark, sources), "aircraft_id", "left_semi")
    )
    stats = usage_df.selectExpr(
        "count(*)",
        *(f"struct(avg({name}), stddev_pop({name}))" for name in _USAGE_FEATURES),
    ).first()
    clustered_df = usage_df.withColumn("cluster_id", lit(0))
    if stats[0] > 1:
        standardized = (
            (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, (mean, stddev) in zip(_USAGE_FEATURES, stats[1:], strict=True)
        )
        features_df = usage_df.withColumn(
            "features", array_to_vector(array(*standardized))
        )
        model = KMeans(
            k=groups, predictionCol="cluster_id", maxIter=training.MOST_PASSES, seed=1
        ).fit(features_df)
        training.require_converged(model.summary.numIter, "k-means")
        clustered_df = model.transform(features_df).drop("features")
    centroids_df = summarize(
        clustered_df,
        ["cluster_id"],
        aircraft="count(*)",
        **{name: f"avg({name})" for name in _USAGE_FEATURES},
    )
    replace_table(
        centroids_df, f"{resolve_output_folder(spark, output)}/usage_cluster_centres"
    )
    return clustered_df


def fit_month_profiles(
    monthly_df: DataFrame, long_tailed_features: Collection[str] = ()
) -> DataFrame:
    """Compute the mean vector (``centre``) and inverse covariance (``inverse``) of ``traits`` per aircraft model.

    Each of the ``long_tailed_features`` uses the larger of its observed variance and an estimate from its upper tail.
    """
    feature_indices = range(len(_FEATURE_EXPRS))

    def build_covariance_expr(i: int, j: int) -> str:
        covariance_expr = f"covar_pop(traits[{min(i, j)}], traits[{max(i, j)}])"
        if i == j and list(_FEATURE_EXPRS)[i] in long_tailed_features:
            # Rounding limits the number of distinct values the exact percentile has to track.
            tail_expr = f"percentile(rint(100 * traits[{i}]), {_TAIL_SHARE}) / 100 - avg(traits[{i}])"
            covariance_expr = f"greatest({covariance_expr}, pow(({tail_expr}) / {_TAIL_DEVIATIONS}, 2))"
        return f"{covariance_expr} + {_VARIANCE_FLOOR if i == j else 0}"

    def build_array_expr(items) -> str:
        return f"array({', '.join(items)})"

    moments_df = summarize(
        monthly_df,
        MODEL_COLUMNS,
        centre=build_array_expr(f"avg(traits[{i}])" for i in feature_indices),
        covariance=build_array_expr(
            build_array_expr(build_covariance_expr(i, j) for j in feature_indices)
            for i in feature_indices
        ),
    )
    return moments_df.selectExpr(
        *MODEL_COLUMNS, "centre", f"{_INVERSE_COVARIANCE_SQL} AS inverse"
    )


def score_months(monthly_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Add ``score`` (squared Mahalanobis distance from the aircraft model's mean) and ``reason`` (top contributor)."""
    deviations = [
        f"(traits[{index}] - centre[{index}])" for index in range(len(_FEATURE_EXPRS))
    ]
    contributions, reasons = {}, []
    for i, (feature, deviation) in enumerate(
        zip(_FEATURE_EXPRS, deviations, strict=True)
    ):
        dot_product = " + ".join(
            f"inverse[{i}][{j}] * {other}" for j, other in enumerate(deviations)
        )
        contributions[f"{feature}_part"] = expr(f"{deviation} * ({dot_product})")
        reasons.append(
            f"struct({feature}_part AS part, IF({deviation} > 0, 'high {feature}', 'low {feature}') AS why)"
        )
    scored_df = lookup_join(monthly_df, profiles_df, MODEL_COLUMNS).withColumns(
        contributions
    )
    reason_expr = f"greatest({', '.join(reasons)}).why AS reason"
    return scored_df.selectExpr(
        *monthly_df.columns, f"{' + '.join(contributions)} AS score", reason_expr
    )


def unusual_aircraft_months(
    spark: SparkSession,
    sources: Sources,
    output: str | None = None,
    *,
    min_score: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Return aircraft-months with an anomalous mix of usage, downtime, disruptions and reports for the aircraft model.

    The Mahalanobis distance accounts for correlations: high flight hours are normal with many cycles, but not with few.
    """
    staging = Staging(spark, sources, [FACT_FLIGHT_MONTHLY, FACT_LOGBOOK])
    reports_df = summarize(
        staging.report_counts, ["aircraft_id", "month"], reports="sum(logbook_entries)"
    )
    dim_month_df = broadcast(staging.candidates(DIM_MONTH))
    monthly_df = stage_as_parquet(
        staging.aircraft_months.join(reports_df, ["aircraft_id", "month"], "full")
        .fillna(0)
        .withColumn("month_code", month_code("month"))
        .join(dim_month_df, "month_code")
        .join(staging.fleet, "aircraft_id")
        .selectExpr(
            *MODEL_COLUMNS,
            "aircraft_id",
            "month_code",
            f"flight_micros / {HOUR}D AS flight_hours",
            "flight_cycles",
            f"programmed_micros / {DAY}D AS adoss",
            f"unprogrammed_micros / {DAY}D AS adosu",
            "delays + cancellations AS disruptions",
            "reports",
            f"array({', '.join(_FEATURE_EXPRS.values())}) AS traits",
        )
    )
    profiles_df = fit_month_profiles(monthly_df, _LONG_TAILED_FEATURES)
    profiles_df = replace_table(
        profiles_df, f"{resolve_output_folder(spark, output)}/month_profiles"
    )
    return (
        score_months(monthly_df, profiles_df)
        .filter(col("score") > min_score)
        .drop("traits")
    )
