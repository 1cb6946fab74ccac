"""Iceberg cube: compute the cells that meet a threshold without materializing the full cube.

A full cube shuffles every cell, even though nearly all are tiny. Since a cell is never larger than its parent cells,
the cube is computed level by level from the grand total, adding one dimension at a time. A cell is pruned before
aggregation unless all its parents meet the threshold.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetledger.operators.frames import stack, summarize
from fleetledger.operators.skew import lookup_join
from fleetledger.storage.workspace import stage_as_parquet

Dimensions = Sequence[Sequence[str]]


def _mask(grouping_set: Sequence[int]) -> int:
    return sum(1 << dimension for dimension in grouping_set)


def _cell_hash_sql(dimensions: Dimensions, grouping_set: Sequence[int]) -> str:
    """Return SQL for a cell's hash, used only for pruning. A collision causes extra work but never changes results."""
    return f"xxhash64({', '.join([str(_mask(grouping_set)), *(column for i in grouping_set for column in dimensions[i])])})"


def generate_candidate_cells(
    df: DataFrame, dimensions: Dimensions, level: int, parents: DataFrame | None
) -> DataFrame:
    """Explode each row into its cells of ``level`` dimensions, keeping cells whose parents are all in ``parents``.

    Sets the columns of the other dimensions to null and adds ``fixed`` and ``fingerprint``.
    """
    cell_structs = []
    for grouping_set in combinations(range(len(dimensions)), level):
        dimension_exprs = [
            f"IF({i in grouping_set}, {name}, NULL) AS {name}"
            for i, dimension in enumerate(dimensions)
            for name in dimension
        ]
        parent_exprs = [
            f"{_cell_hash_sql(dimensions, grouping_set[:n] + grouping_set[n + 1 :])} AS parent_{n}"
            for n in range(level)
        ]
        id_exprs = [
            f"{_mask(grouping_set)} AS fixed",
            f"{_cell_hash_sql(dimensions, grouping_set)} AS fingerprint",
        ]
        cell_structs.append(
            f"struct({', '.join(dimension_exprs + id_exprs + parent_exprs)})"
        )
    measures = [
        column
        for column in df.columns
        if not any(column in dimension for dimension in dimensions)
    ]
    candidates = df.selectExpr(*measures, f"inline(array({', '.join(cell_structs)}))")
    for parent_col in (f"parent_{n}" for n in range(level)):
        parent_hashes = parents.selectExpr(f"fingerprint AS {parent_col}")
        candidates = lookup_join(
            candidates, parent_hashes, [parent_col], "left_semi"
        ).drop(parent_col)
    return candidates


def iceberg_cube(
    df: DataFrame,
    dimensions: Dimensions,
    weight_col: str,
    *,
    at_least: int = 1,
    one_in: int | None = None,
    **aggregates: str | Column,
) -> DataFrame:
    """Return the cells whose sum of ``weight_col`` reaches both ``at_least`` and ``1 / one_in`` of the grand total.

    A dimension is one or more columns that are grouped together. Weights must be non-negative integers. Each cell has
    the dimension columns, its total weight, the ``aggregates`` and the bitmask ``fixed``. Bit ``n`` is set if the cell
    groups by dimension ``n``, which distinguishes a null value from a rolled-up dimension. ``df`` is scanned once per
    level, so materialize it first. If ``one_in`` is set, each grouping set has at most that many cells.
    """
    total = df.agg(F.sum(weight_col)).first()[0] or 0
    threshold = max(at_least, -(-total // one_in) if one_in else 0)
    group_cols = [
        *(column for dimension in dimensions for column in dimension),
        "fixed",
        "fingerprint",
    ]
    levels, parents = [], None
    for level in range(len(dimensions) + 1):
        candidates = generate_candidate_cells(df, dimensions, level, parents)
        aggregated = summarize(
            candidates, group_cols, **{weight_col: f"sum({weight_col})"}, **aggregates
        )
        levels.append(
            parents := stage_as_parquet(aggregated.filter(col(weight_col) >= threshold))
        )
        if parents.isEmpty():
            break
    return stack(levels).drop("fingerprint")
