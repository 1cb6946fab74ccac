"""Delay and cancellation analysis: hotspots, causes and propagation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, expr, lit, row_number

from fleetledger.cleaning.fleet import (
    MODEL_COLUMNS,
    rename_to_aircraft_id,
    join_fleet,
    read_fleet,
)
from fleetledger.cleaning.flights import (
    ROTATION_ORDER,
    build_aircraft_timelines,
    clean_flights,
    get_completed_flights,
    flown_flights,
)
from fleetledger.functions.clock import (
    MINUTE,
    exact_total,
    month_code,
    sum_duration,
    year_code,
)
from fleetledger.functions.codes import delay_cause
from fleetledger.functions.kpi import dispatch_reliability
from fleetledger.operators.cube import iceberg_cube
from fleetledger.operators.frames import summarize
from fleetledger.operators.quantiles import percentile_rank, get_values_at_ranks
from fleetledger.operators.timeline import Timelines, adjacent_value, running_max
from fleetledger.sources import Sources, read_source
from fleetledger.storage.workspace import stage_as_parquet

# Minimum ground time an aircraft needs to depart on schedule.
MIN_TURNAROUND = "30 MINUTES"

# Accuracy for percentile_approx; the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def least_reliable_aircraft(
    spark: SparkSession, sources: Sources, *, places: int = 5, min_cycles: int = 20
) -> DataFrame:
    """Return the aircraft with the lowest dispatch reliability per model and year, excluding any below ``min_cycles``."""
    yearly_totals = summarize(
        clean_flights(read_source(spark, sources, "flights")),
        ["aircraft_id", year_code("date_code").alias("year")],
        flight_cycles="count_if(completed)",
        disruptions="count_if(cancelled OR delayed)",
    )
    rank_window = Window.partitionBy(*MODEL_COLUMNS, "year").orderBy(
        "tdr", "aircraft_id"
    )
    # Spark applies the row number limit in each task before the shuffle, so no task receives all rows for a model.
    return (
        yearly_totals.filter(f"flight_cycles >= {min_cycles}")
        .join(read_fleet(spark, sources), "aircraft_id")
        .withColumn("tdr", dispatch_reliability("disruptions").cast("decimal(18,2)"))
        .withColumn("place", row_number().over(rank_window))
        .filter(f"place <= {places}")
        .select(
            *MODEL_COLUMNS,
            "year",
            "place",
            "aircraft_id",
            "flight_cycles",
            "disruptions",
            "tdr",
        )
    )


def delay_cause_pareto(spark: SparkSession, sources: Sources) -> DataFrame:
    """Rank delay causes by total delay minutes per manufacturer and year, with their cumulative share."""
    delayed_flights = flown_flights(read_source(spark, sources, "flights")).filter(
        "delayed"
    )
    group_cols = [
        "aircraft_id",
        year_code("date_code").alias("year"),
        delay_cause("delaycode").alias("cause"),
    ]
    per_aircraft = summarize(
        delayed_flights, group_cols, delays="count(*)", micros="sum(late_micros)"
    )
    fleet_delays = per_aircraft.join(read_fleet(spark, sources), "aircraft_id")
    cause_totals = summarize(
        fleet_delays,
        ["manufacturer", "year", "cause"],
        delays="sum(delays)",
        micros=exact_total("micros"),
    )
    year_window = Window.partitionBy("manufacturer", "year")
    rank_window = year_window.orderBy(desc("micros"), "cause")
    return cause_totals.withColumns(
        {
            "delay_minutes": expr(f"micros / {MINUTE}D"),
            "place": row_number().over(rank_window),
            "cumulative_share": F.sum("micros").over(rank_window).cast("double")
            / F.sum("micros").over(year_window),
        }
    ).drop("micros")


def delay_hotspot_cube(
    spark: SparkSession, sources: Sources, *, min_delays: int = 5, one_in: int = 2000
) -> DataFrame:
    """Build an iceberg cube of delays by model, departure airport, cause and month.

    Rolled-up dimensions are null, and a missing airport is an empty string. A cell is included only if it has at least
    ``min_delays`` delays and accounts for at least 1 / ``one_in`` of the fleet's delayed flights.
    """
    delayed_flights = flown_flights(read_source(spark, sources, "flights")).filter(
        "delayed"
    )
    dimensions = {
        "airport": coalesce("departureairport", lit("")),
        "cause": delay_cause("delaycode"),
        "month_code": month_code("date_code"),
    }
    group_cols = [
        "aircraft_id",
        *(column.alias(name) for name, column in dimensions.items()),
    ]
    per_aircraft = stage_as_parquet(
        summarize(
            delayed_flights,
            group_cols,
            delays="count(*)",
            late_micros="sum(late_micros)",
        )
    )
    cube = iceberg_cube(
        stage_as_parquet(join_fleet(per_aircraft, read_fleet(spark, sources))),
        [MODEL_COLUMNS, *([name] for name in dimensions)],
        "delays",
        at_least=min_delays,
        one_in=one_in,
        aircraft="count(DISTINCT aircraft_id)",
        delay_minutes=exact_total("late_micros").cast("double") / MINUTE,
    )
    return cube.drop("fixed")


def route_punctuality(spark: SparkSession, sources: Sources) -> DataFrame:
    """Compute cycles, cancellations, delays and exact p50 and p90 lateness per route and year."""
    route_year_keys = ["departureairport", "arrivalairport", "year"]
    cleaned_flights = clean_flights(read_source(spark, sources, "flights")).withColumn(
        "year", year_code("date_code")
    )
    legs = stage_as_parquet(
        cleaned_flights.dropna(subset=route_year_keys).select(
            *route_year_keys, "cancelled", "delayed", "late_micros"
        )
    )
    counts = summarize(
        legs,
        route_year_keys,
        flight_cycles="count(late_micros)",
        cancellations="count_if(cancelled)",
        delays="count_if(delayed)",
    )
    ranks = {"p50": percentile_rank(50), "p90": percentile_rank(90)}
    return counts.join(
        get_values_at_ranks(legs, route_year_keys, "late_micros", MINUTE // 4, **ranks),
        route_year_keys,
        "left",
    ).selectExpr(
        *counts.columns,
        f"p50 / {MINUTE} AS p50_minutes",
        f"p90 / {MINUTE} AS p90_minutes",
    )


def approx_lateness_quantiles(spark: SparkSession, sources: Sources) -> DataFrame:
    """Estimate p50, p90 and p99 lateness of completed flights per model and year, using mergeable quantile sketches."""
    completed_flights = get_completed_flights(read_source(spark, sources, "flights"))
    arrivals = completed_flights.select(
        "aircraft_id", year_code("date_code").alias("year"), "late_micros"
    )
    quantiles = summarize(
        join_fleet(arrivals, read_fleet(spark, sources)),
        [*MODEL_COLUMNS, "year"],
        completed="count(*)",
        minutes=f"percentile_approx(late_micros / {MINUTE}, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})",
    )
    quantile_exprs = (
        "minutes[0] AS p50_minutes",
        "minutes[1] AS p90_minutes",
        "minutes[2] AS p99_minutes",
    )
    return quantiles.selectExpr(*MODEL_COLUMNS, "year", "completed", *quantile_exprs)


def _build_delay_chains(flights: DataFrame, timelines: Timelines) -> DataFrame:
    flown_legs = flown_flights(flights, timelines)
    legs = timelines.look_back(
        flown_legs, ROTATION_ORDER, late_in=adjacent_value("IF(delayed, arrival, NULL)")
    )
    delayed_legs = legs.filter("delayed").selectExpr(
        "aircraft_id",
        *ROTATION_ORDER,
        "late_micros",
        f"(late_in > scheduleddeparture - INTERVAL {MIN_TURNAROUND}) IS TRUE AS inherits",
    )
    legs_with_root = timelines.look_back(
        delayed_legs,
        ROTATION_ORDER,
        root=running_max("IF(inherits, NULL, struct(departure, legid))"),
    )
    return summarize(
        legs_with_root,
        [expr("IF(inherits, root.legid, legid) AS root_legid"), "aircraft_id"],
        last_legid="max_by(legid, struct(departure, legid))",
        inherited_flights="count_if(inherits)",
        root_minutes=sum_duration(MINUTE, "IF(inherits, 0, late_micros)"),
        inherited_minutes=sum_duration(MINUTE, "IF(inherits, late_micros, 0)"),
    ).filter("inherited_flights > 0")


def delay_propagation_chains(spark: SparkSession, sources: Sources) -> DataFrame:
    """Find chains of propagated delays in each aircraft's rotation, with the root flight of each chain.

    A delay counts as inherited if the previous flight was delayed and arrived too late for the minimum turnaround.
    """
    flights = rename_to_aircraft_id(read_source(spark, sources, "flights"))
    return build_aircraft_timelines(flights).chain(flights, _build_delay_chains)
