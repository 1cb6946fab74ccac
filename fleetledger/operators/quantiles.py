"""Exact order statistics per group, without sorting or collecting a group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.operators.frames import summarize
from fleetledger.operators.skew import lookup_join
from fleetledger.storage.workspace import stage_as_parquet


def percentile_rank(percent: int) -> str:
    """Return SQL for a percentile's rank among ``n`` values by the nearest-rank method: ``ceil(n * percent / 100)``."""
    return f"(n * {percent} + 99) div 100"


def get_values_at_ranks(
    rows: DataFrame, keys: Sequence[str], value_col: str, bin_width: int, **ranks: str
) -> DataFrame:
    """Return the integer ``value_col`` at each of the ``ranks``, as one row per group that has non-null values.

    Ranks are one-based SQL expressions in ``n``, the group's count of non-null values. Keys must not be null. The first
    pass builds a histogram to locate each rank's bin, and the second counts each distinct value in only those bins.
    Both aggregate before the shuffle, so no task sees more than ``bin_width`` values per bin. ``rows`` is scanned
    twice, so materialize it first if it is expensive to compute.
    """
    binned = rows.filter(f"{value_col} IS NOT NULL").selectExpr(
        *keys, value_col, f"{value_col} div {bin_width} AS _bin"
    )
    window = Window.partitionBy(*keys)
    rank_entries = ", ".join(
        f"'{name}', CAST({rank} AS BIGINT)" for name, rank in ranks.items()
    )
    target_bins = (
        summarize(binned, [*keys, "_bin"], _in_bin="count(*)")
        .withColumns(
            {
                "n": F.sum("_in_bin").over(window),
                "_up_to": F.sum("_in_bin").over(window.orderBy("_bin")),
            }
        )
        .selectExpr("*", f"explode(map({rank_entries})) AS (_name, _rank)")
        .filter("_rank > _up_to - _in_bin AND _rank <= _up_to")
        .selectExpr(*keys, "_bin", "_name", "_rank - (_up_to - _in_bin) AS _rank")
    )
    candidates = lookup_join(binned, stage_as_parquet(target_bins), [*keys, "_bin"])
    at_or_above_rank = (
        summarize(candidates, [*keys, "_name", "_rank", value_col], _equal="count(*)")
        .withColumn(
            "_up_to",
            F.sum("_equal").over(Window.partitionBy(*keys, "_name").orderBy(value_col)),
        )
        .filter("_up_to >= _rank")
    )
    return summarize(
        at_or_above_rank,
        keys,
        **{name: f"min({value_col}) FILTER (WHERE _name = '{name}')" for name in ranks},
    )
