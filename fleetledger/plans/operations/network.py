"""Route network analysis. Flights are aggregated to routes map-side, so high-traffic routes do not cause skew."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.functions.clock import MINUTE, micros_between
from fleetledger.operators.frames import summarize, sum_aggregates
from fleetledger.operators.graph import find_nearest_goal, get_nodes, page_rank
from fleetledger.sources import Sources, read_source
from fleetledger.storage.workspace import checkpoint_df, stage_as_parquet


def _build_route_edges(flights: DataFrame) -> DataFrame:
    """Return non-cancelled flights between different airports as edges from ``source`` to ``target``."""
    legs = flights.filter("NOT cancelled AND departureairport != arrivalairport")
    return legs.withColumnsRenamed(
        {"departureairport": "source", "arrivalairport": "target"}
    )


def airport_importance_rank(spark: SparkSession, sources: Sources) -> DataFrame:
    """Compute each airport's traffic and PageRank in the route network, to help allocate maintenance staff and spares."""
    routes = stage_as_parquet(
        summarize(
            _build_route_edges(read_source(spark, sources, "flights")),
            ["source", "target"],
            weight="count(*)",
        )
    )
    endpoints = routes.selectExpr(
        "stack(2, source, weight, 0L, target, 0L, weight) AS (airport, departures, arrivals)"
    )
    traffic = summarize(
        endpoints, ["airport"], **sum_aggregates("departures", "arrivals")
    )
    return traffic.join(page_rank(routes).toDF("airport", "importance"), "airport")


def ferry_time_to_base(spark: SparkSession, sources: Sources) -> DataFrame:
    """Find each airport's nearest revision base and shortest ferry time over flown routes; null if none is reachable.

    Each route is weighted by its minimum scheduled duration, rounded up to whole minutes.
    """
    edges = _build_route_edges(read_source(spark, sources, "flights")).filter(
        "scheduledarrival > scheduleddeparture"
    )
    edges = edges.withColumn(
        "micros", micros_between("scheduleddeparture", "scheduledarrival")
    )
    routes = stage_as_parquet(
        summarize(
            edges,
            ["source", "target"],
            length=f"(min(micros) + {MINUTE - 1}) div {MINUTE}",
        )
    )
    revisions = read_source(spark, sources, "maintenance_events").filter(
        "kind = 'Revision' AND airport IS NOT NULL"
    )
    nearest_bases = get_nodes(routes).join(
        find_nearest_goal(routes, revisions.selectExpr("airport AS node")),
        "node",
        "left",
    )
    return nearest_bases.selectExpr(
        "node AS airport", "goal AS nearest_base", "cost AS ferry_minutes"
    )


def approx_busiest_routes(
    spark: SparkSession, sources: Sources, *, per_mille: int = 5
) -> DataFrame:
    """Return routes that account for at least ``per_mille`` / 1000 of all non-cancelled flights.

    Counts are only guaranteed to within 0.1% of total flights. The current implementation is exact: route cardinality
    is low enough for each task to count every route, so a frequent-items sketch would offer no benefit.
    """
    route_keys = ["departureairport", "arrivalairport"]
    flights = (
        read_source(spark, sources, "flights")
        .filter("NOT cancelled")
        .dropna(subset=route_keys)
    )
    routes = checkpoint_df(summarize(flights, route_keys, flights_estimate="count(*)"))
    routes = routes.withColumn(
        "total_flights", routes.agg(F.sum("flights_estimate")).scalar()
    )
    return routes.filter(f"1000 * flights_estimate >= {per_mille} * total_flights")
