"""Iterative graph algorithms built on joins and aggregations. Each materializes every pass and runs to convergence."""

from itertools import count, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from fleetledger.operators.frames import stack, summarize
from fleetledger.operators.skew import lookup_join
from fleetledger.storage.workspace import checkpoint_df, stage_as_parquet

# Ranks before and after each step of a pass: enough steps to amortize a checkpoint, few enough to keep the plan small.
_RANK_STEP_COLUMNS = [f"rank_{step}" for step in range(9)]

# Extrapolation usually converges in a few passes. After this many, fall back to power iteration: slower but guaranteed.
_EXTRAPOLATED_PASSES = 10


def get_nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct ``source`` and ``target`` values as ``node``."""
    return edges.selectExpr("explode(array(source, target)) AS node").distinct()


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Build the random walk's transition probabilities (``chance``), plus a self-loop per node flagged ``stays``.

    Teleportation goes through a virtual null node with edges to and from every node. Each step is then a single join
    and sum, with no separate total for dangling nodes.
    """
    links = edges.join(nodes, "source").selectExpr(
        "source", "target", f"{damping}D * weight / outgoing AS chance"
    )
    to_virtual = nodes.selectExpr(
        "source", f"IF(outgoing > 0, 1 - {damping}D, 1) AS chance"
    )
    from_virtual = nodes.selectExpr(
        "source AS target", f"{damping}D / {node_count} AS chance"
    )
    self_loops = nodes.selectExpr(
        "source", "source AS target", "0D AS chance", "true AS stays"
    )
    # A self-loop on the virtual node prevents oscillation between it and dangling nodes.
    virtual_self_loop = edges.sparkSession.sql(
        f"SELECT 1 - {damping}D AS chance, true AS stays"
    )
    return stack([links, to_virtual, from_virtual, self_loops, virtual_self_loop])


def _extrapolated_rank_sql(gram_matrix: list[list[float]]) -> str:
    """Return SQL for the combination of a pass's ranks that minimizes the residual (reduced rank extrapolation)."""
    normalized = np.array(gram_matrix) / np.trace(gram_matrix)
    weights = np.linalg.solve(
        normalized + 1e-12 * np.eye(len(normalized)), np.ones(len(normalized))
    )
    return " + ".join(
        f"{weight / weights.sum()}D * {rank}"
        for weight, rank in zip(weights, _RANK_STEP_COLUMNS[1:], strict=True)
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute PageRank (``node``, ``rank``) from edges with a ``source``, a ``target`` and a positive ``weight``.

    The ranks sum to 1, with a total error of at most roughly ``tolerance``.
    """
    endpoints = edges.selectExpr(
        "stack(2, source, weight, target, 0 * weight) AS (source, weight)"
    )
    nodes = checkpoint_df(summarize(endpoints, ["source"], outgoing="sum(weight)"))
    node_count = max(nodes.count(), 1)
    transitions = stage_as_parquet(
        _build_transitions(edges, nodes, node_count, damping).hint("rebalance")
    )
    deltas = [
        f"({next_col} - {prev_col})"
        for prev_col, next_col in pairwise(_RANK_STEP_COLUMNS)
    ]
    gram_exprs = [
        f"array({', '.join(f'sum({left} * {right})' for right in deltas)})"
        for left in deltas
    ]

    state = nodes.selectExpr(
        "source AS node", f"1D / {node_count} AS {_RANK_STEP_COLUMNS[0]}"
    )
    for pass_index in count():
        for step, (prev_col, next_col) in enumerate(pairwise(_RANK_STEP_COLUMNS)):
            prev_rank_aggs = {
                rank: f"sum(IF(stays, {rank}, 0))"
                for rank in _RANK_STEP_COLUMNS[: step + 1]
            }
            joined = state.join(transitions, expr("node <=> source"))
            state = summarize(
                joined,
                [expr("target AS node")],
                **prev_rank_aggs,
                **{next_col: f"sum({prev_col} * chance)"},
            )
        state = checkpoint_df(state)
        residual, *gram_matrix = state.selectExpr(
            f"sum(abs{deltas[-1]})", *gram_exprs
        ).first()
        if not residual or residual < tolerance * (1 - damping):
            break
        restart_expr = (
            _extrapolated_rank_sql(gram_matrix)
            if pass_index < _EXTRAPOLATED_PASSES
            else _RANK_STEP_COLUMNS[-1]
        )
        state = state.selectExpr("node", f"{restart_expr} AS {_RANK_STEP_COLUMNS[0]}")
    ranks = state.filter("node IS NOT NULL").selectExpr(
        "node", f"{_RANK_STEP_COLUMNS[-1]} AS rank"
    )
    return ranks.withColumn("rank", col("rank") / ranks.agg(F.sum("rank")).scalar())


def find_nearest_goal(edges: DataFrame, goals: DataFrame) -> DataFrame:
    """Return the nearest ``goal`` and its path ``cost`` for each node that can reach ``goals`` (column ``node``).

    Edges have a ``source``, a ``target`` and a positive integer ``length``. Ties go to the smallest goal. Each pass
    extends only the paths that improved in the previous pass.
    """
    best = checkpoint_df(
        goals.distinct().selectExpr(
            "node", "0L AS cost", "node AS goal", "true AS improved"
        )
    )
    while not (frontier := best.filter("improved")).isEmpty():
        extended = frontier.join(edges, expr("node = target")).selectExpr(
            "source", "cost + length", "goal", "true"
        )
        candidates = best.selectExpr("node", "cost", "goal", "false AS improved").union(
            extended
        )
        shortest = summarize(
            candidates, ["node"], offer="min(struct(cost, goal, improved))"
        )
        best = checkpoint_df(shortest.select("node", "offer.*"))
    return best.drop("improved")


def find_roots(parents: DataFrame) -> DataFrame:
    """Resolve each ``node``'s ``root`` and ``depth`` by following ``parent`` (null, or another row's node).

    Both are null for nodes in or leading into a cycle. Pointer jumping doubles the distance covered in each pass, so a
    chain of a million edges takes twenty passes. Once a pass resolves no nodes, only cycles remain.
    """
    # Stage each pass as Parquet: a checkpoint would inherit its plan's size estimate, which every self-join squares.
    state = stage_as_parquet(
        parents.selectExpr(
            "node",
            "coalesce(parent, node) AS root",
            "IF(parent IS NULL, 0L, 1L) AS depth",
            "parent IS NULL AS settled",
        )
    )
    resolved = [state.filter("settled")]
    pending = state.filter("NOT settled")
    while True:
        pointers = stack([*resolved, pending]).toDF(
            "root", "next_root", "next_depth", "next_settled"
        )
        advanced = lookup_join(pending, pointers, ["root"])
        advanced = advanced.selectExpr(
            "node", "next_root", "depth + next_depth", "next_settled"
        )
        state = stage_as_parquet(advanced.toDF(*state.columns))
        resolved.append(state.filter("settled"))
        pending = state.filter("NOT settled")
        resolved_count, pending_count = state.selectExpr(
            "count_if(settled)", "count_if(NOT settled)"
        ).first()
        if not resolved_count or not pending_count:
            return stack([*resolved, pending.select("node")]).drop("settled")
