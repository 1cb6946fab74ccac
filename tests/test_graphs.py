"""Tests that compare the graph jobs with dense, single-machine reference implementations."""

import math
from itertools import product

import numpy as np
import pytest

from fleetledger.operators.graph import find_roots
from fleetledger.plans.operations.network import (
    airport_importance_rank,
    ferry_time_to_base,
)
from tests.building import at, flight, create_dataframe, write_sources
from tests.checking import assert_same_rows, query, collect_rows

# Covers a multi-hop path faster than the direct route, two bases equidistant from T, a sink node
# and a disconnected component without a base.
ROUTES = [
    ("A", "B", 10),
    ("A", "B", 9.01),
    ("B", "C", 10),
    ("C", "D", 10),
    ("D", "Y", 10),
    ("A", "Y", 41),
    ("Y", "A", 5),
    ("T", "Y", 30),
    ("T", "U", 10),
    ("U", "X", 20),
    ("X", "END", 5),
    ("I", "i", 5),
    ("i", "I", 5),
    ("A", "A", 1),
    ("A", None, 1),
    ("B", "X", 0),
]


@pytest.fixture(scope="module", params=["hand-made", "sample"])
def network(request, tmp_path_factory, data_dir):
    if request.param == "sample":
        return data_dir / "sf0.001"
    flights = [
        flight(
            legid,
            at(),
            at(minutes=minutes),
            departureairport=origin,
            arrivalairport=destination,
        )
        for legid, (origin, destination, minutes) in enumerate(ROUTES)
    ]
    flights.append(
        flight(
            99, at(), at(1), departureairport="I", arrivalairport="X", cancelled=True
        )
    )
    events = [
        {"maintenanceid": 1, "kind": "Revision", "airport": base}
        for base in ("X", "Y", "Y", "NOWHERE", None)
    ]
    return write_sources(
        tmp_path_factory.mktemp("network"),
        {"flights": flights, "maintenance_events": events},
    )


def query_route_edges(source_dir) -> list[tuple]:
    minutes_expr = "(epoch_us(scheduledarrival) - epoch_us(scheduleddeparture)) / 6e7"
    route_filter = "NOT cancelled AND departureairport != arrivalairport"
    return query(
        source_dir,
        f"SELECT departureairport, arrivalairport, {minutes_expr} FROM flights WHERE {route_filter}",
    )


def test_airport_importance_matches_exact_pagerank(spark, network):
    edges = query_route_edges(network)
    airports = sorted({airport for edge in edges for airport in edge[:2]})
    num_airports = len(airports)
    adjacency = np.zeros((num_airports, num_airports), dtype=int)
    for origin, destination, _ in edges:
        adjacency[airports.index(origin), airports.index(destination)] += 1
    transition_matrix = np.array(
        [
            row / row.sum() if row.any() else np.full(num_airports, 1 / num_airports)
            for row in adjacency
        ]
    )
    pagerank = np.linalg.solve(
        np.eye(num_airports) - 0.85 * transition_matrix.T,
        np.full(num_airports, 0.15 / num_airports),
    )
    expected = zip(
        airports,
        adjacency.sum(axis=1).tolist(),
        adjacency.sum(axis=0).tolist(),
        pagerank.tolist(),
        strict=True,
    )
    assert_same_rows(airport_importance_rank(spark, network), expected)


def test_ferry_times_match_floyd_warshall_shortest_paths(spark, network):
    edges = [edge for edge in query_route_edges(network) if edge[2] > 0]
    airports = {airport for edge in edges for airport in edge[:2]}
    cost = {(a, b): 0 if a == b else math.inf for a, b in product(airports, repeat=2)}
    for origin, destination, minutes in edges:
        cost[origin, destination] = min(cost[origin, destination], math.ceil(minutes))
    for via, a, b in product(airports, repeat=3):
        cost[a, b] = min(cost[a, b], cost[a, via] + cost[via, b])
    revisions = query(
        network, "SELECT airport FROM maintenance_events WHERE kind = 'Revision'"
    )
    bases = airports & {base for (base,) in revisions}
    nearest_bases = {
        airport: min((cost[airport, base], base) for base in bases)
        for airport in airports
    }
    expected = [
        (a, base, minutes) if minutes < math.inf else (a, None, None)
        for a, (minutes, base) in nearest_bases.items()
    ]
    assert_same_rows(ferry_time_to_base(spark, network), expected)


@pytest.mark.parametrize("job", [airport_importance_rank, ferry_time_to_base])
def test_empty_network_returns_no_airports(spark, empty_dir, job):
    assert collect_rows(job(spark, empty_dir)) == []


def test_find_roots_resolves_long_chains_and_returns_null_for_cycles(spark):
    chain = [(node, node - 1 if node else None) for node in range(1025)]
    cycle_with_tail = [(node, node + 1) for node in range(2000, 2100)] + [
        (2100, 2093),
        (3000, 3000),
    ]
    assert_same_rows(
        find_roots(
            create_dataframe(
                spark, chain + cycle_with_tail, "node bigint, parent bigint"
            )
        ),
        [(node, 0, node) for node, _ in chain]
        + [(node, None, None) for node, _ in cycle_with_tail],
    )
