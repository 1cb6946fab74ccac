"""Ordered scans per key (lag/lead, running aggregates, as-of join) that stay parallel under skew.

A window partitioned by aircraft sorts each aircraft in one task, and a registration shared by all hired aircraft can
account for a third of the table. ``Timelines`` splits such hot keys into time slices, aggregates each slice to one
summary row, scans the summaries, and adds a seed row to each slice that carries the aggregate of all preceding slices.
The window then runs per slice and gives exactly the unsliced result. Other keys are never split, and without hot keys
the plan is a plain window.
"""

import copy
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    count,
    desc_nulls_first,
    expr,
    floor,
    lag,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from fleetledger.functions.clock import DAY, epoch_micros
from fleetledger.operators.skew import (
    get_hot_key_threshold,
    find_hot_keys,
    get_shuffle_partitions,
)
from fleetledger.storage.workspace import checkpoint_df

# A slice is skewed when it exceeds this multiple of the row count expected from a uniform distribution over one year.
_SKEW_FACTOR = 20

# As-of operator -> (whether to scan backwards, whether a probe sorts before (-1) or after (1) events at the same time).
_AS_OF_OPERATORS = {
    "<": (False, -1),
    "<=": (False, 1),
    ">=": (True, -1),
    ">": (True, 1),
}


@dataclass(frozen=True)
class RunningAggregate:
    """An associative ``aggregate`` of ``value`` over the preceding rows, or the previous row's value if none is given."""

    value: str
    aggregate: Callable[[str], Column] | None = None

    def before_each_row(self, column: str, window: WindowSpec) -> Column:
        if self.aggregate is None:
            return lag(column).over(window)
        return self.aggregate(column).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def of_whole_slice(
        self, column: str, order_by: Sequence[str], backwards: bool
    ) -> Column:
        if self.aggregate is None:
            return (min_by if backwards else max_by)(column, struct(*order_by))
        return self.aggregate(column)


def adjacent_value(value: str) -> RunningAggregate:
    """Take ``value`` from the adjacent row, like ``lag`` or ``lead``."""
    return RunningAggregate(value)


def running_max(value: str) -> RunningAggregate:
    return RunningAggregate(value, F.max)


def running_min(value: str) -> RunningAggregate:
    return RunningAggregate(value, F.min)


def total(value: str) -> RunningAggregate:
    return RunningAggregate(value, F.sum)


class Timelines:
    """Skew-aware window operations over each key's time-ordered rows.

    ``source_df`` is only counted to detect hot keys. The scans accept any DataFrame with the same key columns, so one
    count of a source serves every step derived from it. ``order_by`` lists non-null columns, starting with a date or
    timestamp; the order of tied rows is nondeterministic.
    """

    def __init__(self, source_df: DataFrame, *keys: str):
        self.keys = keys
        self._busy = find_hot_keys(source_df, keys)

    def look_back(
        self, rows: DataFrame, order_by: Sequence[str], **aggregates: RunningAggregate
    ) -> DataFrame:
        """Add a column per aggregate over the key's preceding rows, excluding the current row; null if there are none."""
        return self._scan(rows, order_by, aggregates, backwards=False)

    def look_ahead(
        self, rows: DataFrame, order_by: Sequence[str], **aggregates: RunningAggregate
    ) -> DataFrame:
        """Add a column per aggregate over the key's following rows, excluding the current row; null if there are none."""
        return self._scan(rows, order_by, aggregates, backwards=True)

    def as_of(
        self,
        probes: DataFrame,
        events: DataFrame,
        event_time: str,
        comparison: str,
        probe_time: str,
        **aggregates: RunningAggregate,
    ) -> DataFrame:
        """For each probe row, aggregate its key's events with a time ``<``, ``<=``, ``>=`` or ``>`` the probe time.

        Both inputs are unioned into one timeline, so the cost is one sort regardless of how many events a probe matches.
        """
        if any(agg.aggregate is None for agg in aggregates.values()):
            raise ValueError(
                "as_of needs aggregates; take the largest of a struct that starts with the event time"
            )
        backwards, probe_tiebreaker = _AS_OF_OPERATORS[comparison]
        value_exprs = (f"{agg.value} AS {name}" for name, agg in aggregates.items())
        events = events.selectExpr(
            *self.keys, f"{event_time} AS _time", "0 AS _turn", *value_exprs
        )
        probes = probes.selectExpr(
            "*", f"{probe_time} AS _time", f"{probe_tiebreaker} AS _turn"
        )
        merged = probes.unionByName(events, allowMissingColumns=True)
        aggregates = {
            name: RunningAggregate(name, agg.aggregate)
            for name, agg in aggregates.items()
        }
        return (
            self._scan(merged, ["_time", "_turn"], aggregates, backwards)
            .filter("_turn != 0")
            .drop("_time", "_turn")
        )

    def chain(
        self, rows: DataFrame, transform: Callable[[DataFrame, "Timelines"], DataFrame]
    ) -> DataFrame:
        """Apply a chain of per-key scans and aggregations to hot and non-hot keys separately, then union the results.

        Each sliced scan needs its own shuffle, whereas plain windows and aggregations by key share one. Splitting the
        input limits that overhead to the rows of hot keys.
        """
        if self._busy is None:
            return transform(rows, self)
        unsliced = copy.copy(self)
        unsliced._busy = None
        non_hot_result = transform(rows.filter(f"NOT {self._busy.condition}"), unsliced)
        return non_hot_result.unionByName(
            transform(rows.filter(self._busy.condition), self)
        )

    def _scan(
        self,
        rows: DataFrame,
        order_by: Sequence[str],
        aggregates: Mapping[str, RunningAggregate],
        backwards: bool,
    ) -> DataFrame:
        direction = desc_nulls_first if backwards else asc_nulls_first

        def apply_window(
            df: DataFrame, partition_by: Sequence[str], sort_by: Sequence[str]
        ) -> DataFrame:
            window = Window.partitionBy(*partition_by).orderBy(*map(direction, sort_by))
            return df.withColumns(
                {
                    name: agg.before_each_row(name, window)
                    for name, agg in aggregates.items()
                }
            )

        rows = rows.withColumns(
            {name: expr(agg.value) for name, agg in aggregates.items()}
        )
        if self._busy is None:
            return apply_window(rows, self.keys, order_by)
        slice_aggs = [
            agg.of_whole_slice(name, order_by, backwards).alias(name)
            for name, agg in aggregates.items()
        ]
        sliced, summaries = self._cut(rows, order_by, slice_aggs)
        # Seed rows have null ordering columns, so each sorts first in its slice.
        seed_rows = apply_window(summaries, self.keys, ["_slice"]).withColumn(
            "_stand_in", lit(True)
        )
        scanned = apply_window(
            sliced.unionByName(seed_rows, allowMissingColumns=True),
            ["_slice", *self.keys],
            order_by,
        )
        return scanned.filter("_stand_in IS NULL").select(*rows.columns)

    def _cut(
        self, rows: DataFrame, order_by: Sequence[str], slice_aggs: Sequence[Column]
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows with a ``_slice`` ID, non-decreasing along ``order_by``, and a summary of each hot-key slice."""
        is_hot_key = self._busy.condition

        def summarize_slices(sliced: DataFrame) -> DataFrame:
            groups = sliced.filter(is_hot_key).groupBy(*self.keys, "_slice")
            return checkpoint_df(groups.agg(count("*").alias("_rows"), *slice_aggs))

        # The square root balances the rows per slice against the number of summaries that one task scans.
        slices_per_year = math.isqrt(self._busy.most_rows)
        time_bucket = floor(epoch_micros(order_by[0]) / (365 * DAY // slices_per_year))
        # Any constant works for a non-hot key; its hash lets the sort distinguish keys without string comparisons.
        sliced = rows.withColumn(
            "_slice", when(expr(is_hot_key), time_bucket).otherwise(F.hash(*self.keys))
        )
        summaries = summarize_slices(sliced)
        max_slice_rows = max(
            get_hot_key_threshold(rows.sparkSession), _SKEW_FACTOR * slices_per_year
        )
        if summaries.filter(f"_rows > {max_slice_rows}").isEmpty():
            return sliced, summaries

        # Bursts and duplicates skew the time buckets. Range partitioning can split even identical rows, but needs two
        # checkpoints to freeze nondeterministic IDs that would change if a lost executor's partitions were recomputed.
        with_row_ids = checkpoint_df(
            rows.filter(is_hot_key).withColumn("_slice", monotonically_increasing_id())
        )
        repartitioned = with_row_ids.repartitionByRange(
            get_shuffle_partitions(rows.sparkSession), *self.keys, *order_by, "_slice"
        )
        repartitioned = checkpoint_df(
            repartitioned.withColumn("_slice", spark_partition_id().cast("bigint"))
        )
        return sliced.filter(f"NOT {is_hot_key}").unionByName(
            repartitioned
        ), summarize_slices(repartitioned)
