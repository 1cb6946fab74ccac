"""Monthly membership sets, stored as theta sketches.

A theta sketch keeps the smallest hashes of a set. All sketches share a hash function, so they sample members
consistently. Unlike HyperLogLog sketches, they support intersection and difference as well as union.
"""

import re
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    expr,
    struct,
    theta_difference,
    theta_sketch_agg,
    theta_union,
    theta_union_agg,
    when,
)

from fleetledger.functions.clock import month_code, month_start
from fleetledger.operators.frames import stack, summarize
from fleetledger.storage import files
from fleetledger.storage.tables import replace_table

# 2^14 hashes: at most 128 KB per sketch, for a standard error of 0.8% of the union of the compared sets.
PRECISION = 14

_ESTIMATE_EXPRS = (
    "theta_sketch_estimate(theta_intersection(later, earlier)) AS retained_estimate",
    "theta_sketch_estimate(theta_difference(later, earlier)) AS gained_estimate",
    "theta_sketch_estimate(theta_difference(earlier, later)) AS lost_estimate",
)

# (length in months, date format) for each period type.
_PERIODS = ((1, "yyyy-MM"), (12, "yyyy"))


def _union_sketches(condition: Column) -> Column:
    """Return an aggregate that unions the sketches of rows matching ``condition``. No matches give an empty sketch."""
    return theta_union_agg(when(condition, col("sketch")), PRECISION)


def _is_in_months(months: Collection[str]) -> Column:
    if malformed := [
        month
        for month in months
        if not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", month)
    ]:
        raise ValueError(f"months are written yyyy-MM, unlike {', '.join(malformed)}")
    return month_code("month").isin(list(months))


class MonthlySets:
    """A stored table with one membership ``sketch`` per group and ``month``. All other columns are grouping keys."""

    def __init__(self, sketches: DataFrame):
        self.sketches = sketches
        self._groups = [
            column for column in sketches.columns if column not in ("month", "sketch")
        ]

    @classmethod
    def store(
        cls,
        df: DataFrame,
        path: str,
        group_cols: Sequence[str],
        member_col: str,
        date_col: str,
    ) -> "MonthlySets":
        """Overwrite ``path`` with sketches of ``df``, ignoring duplicates and rows with a null member or date.

        Sketches are partially aggregated before the shuffle, so skewed groups are safe.
        """
        grain = [*group_cols, month_start(date_col).alias("month")]
        sketch = theta_sketch_agg(member_col, PRECISION)
        # A sketch can grow to twice its nominal entries during updates; a union trims it.
        trimmed = theta_union(sketch, sketch, PRECISION)
        return cls(
            replace_table(
                summarize(
                    df.dropna(subset=[member_col, date_col]), grain, sketch=trimmed
                ),
                path,
            )
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "MonthlySets":
        if not files.exists(spark, f"{path}/_SUCCESS"):
            raise FileNotFoundError(f"no finished sketches at {path}")
        return cls(spark.read.parquet(path))

    def merged(self, *others: "MonthlySets") -> "MonthlySets":
        """Union these sets with ``others``. Each member counts once, even if loads overlap or repeat."""
        if any({*other._groups} != {*self._groups} for other in others):
            raise ValueError(
                "sets can be merged only if the same columns name their groups"
            )
        return MonthlySets(stack(sets.sketches for sets in (self, *others))).rolled_up(
            self._groups
        )

    def rolled_up(self, group_cols: Sequence[str]) -> "MonthlySets":
        """Roll up the sets to ``group_cols``. A member of several subgroups counts once."""
        if unknown_cols := sorted({*group_cols} - {*self._groups}):
            raise ValueError(
                f"groups are named by {', '.join(self._groups)}, not by {', '.join(unknown_cols)}"
            )
        return MonthlySets(
            summarize(
                self.sketches,
                [*group_cols, "month"],
                sketch=theta_union_agg("sketch", PRECISION),
            )
        )

    def compare(
        self, earlier_months: Collection[str], later_months: Collection[str]
    ) -> DataFrame:
        """Estimate the members retained, gained and lost per group between two sets of months.

        Months are ``yyyy-MM`` and need not be consecutive. Groups with no members in any of them are omitted.
        """
        is_earlier = _is_in_months(earlier_months)
        is_later = _is_in_months(later_months)
        filtered = self.sketches.filter(is_earlier | is_later)
        sets = summarize(
            filtered,
            self._groups,
            earlier=_union_sketches(is_earlier),
            later=_union_sketches(is_later),
        )
        return sets.selectExpr(*self._groups, *_ESTIMATE_EXPRS)

    def period_over_period(self) -> DataFrame:
        """Estimate the members retained, gained and lost in each non-empty month and year versus the previous one."""
        period_structs = [
            f"""struct(date_format(add_months(month, {offset}), '{pattern}') AS period,
                       date_format(add_months(month, {offset - months}), '{pattern}') AS prior_period,
                       {offset} = 0 AS is_later)"""
            for months, pattern in _PERIODS
            for offset in (0, months)
        ]
        exploded = self.sketches.selectExpr(
            "*", f"inline(array({', '.join(period_structs)}))"
        )
        is_later = col("is_later")
        grain = [*self._groups, "period", "prior_period"]
        sets = summarize(
            exploded,
            grain,
            earlier=_union_sketches(~is_later),
            later=_union_sketches(is_later),
            has_members="any(is_later)",
        )
        return sets.filter("has_members").selectExpr(*grain, *_ESTIMATE_EXPRS)

    def cohorts(self, horizon: int) -> DataFrame:
        """Estimate each group's first-time members per month, and how many are active in each subsequent month.

        A cohort is tracked for ``horizon`` months or until the table's last month, whichever comes first. Errors are
        relative to the group's cumulative membership at that point, so a tiny cohort in a huge group can be missed.
        """
        if horizon < 1:
            raise ValueError("a cohort is followed for at least one month")
        prior_months = (
            Window.partitionBy(*self._groups)
            .orderBy("month")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        new_members = theta_difference(
            "sketch", theta_union_agg("sketch", PRECISION).over(prior_months)
        )
        cohorts = self.sketches.withColumns(
            {"cohort": new_members, "first_month": month_code("month")}
        ).drop("sketch")
        cohort_months = cohorts.withColumn(
            "months_later", expr(f"explode(sequence(1, {horizon}))")
        )
        cohort_months = cohort_months.withColumn(
            "month", add_months("month", "months_later")
        )
        cohort_months = cohort_months.filter(
            col("month") <= self.sketches.agg(F.max("month")).scalar()
        )
        estimates = cohort_months.join(
            self.sketches, [*self._groups, "month"], "left"
        ).selectExpr(
            *self._groups,
            "first_month",
            "months_later",
            "theta_sketch_estimate(cohort) AS cohort_estimate",
            "coalesce(theta_sketch_estimate(theta_intersection(cohort, sketch)), 0) AS active_estimate",
        )
        return estimates.filter("cohort_estimate > 0")

    def transfers(self, within: Sequence[str]) -> DataFrame:
        """Estimate each group's month-over-month member flows, relative to the parent group defined by ``within``.

        Gained members either ``moved_in`` from a sibling group or ``joined`` the parent; lost members either
        ``moved_out`` to a sibling or ``left`` the parent. A group gets a row for each month in which it has members or
        had them the month before, up to the table's last month. Groups are compared with the union of their siblings,
        never pairwise.
        """
        group_sets = self._with_month_before()
        parent_sets = self.rolled_up(within)._with_month_before()
        join_key = struct(*within, "month").alias("_whole")
        parent_sets = parent_sets.select(
            join_key,
            col("earlier").alias("all_earlier"),
            col("later").alias("all_later"),
        )
        sets = group_sets.filter(
            col("month") <= self.sketches.agg(F.max("month")).scalar()
        ).select("*", join_key)
        gained = "theta_difference(later, earlier)"
        lost = "theta_difference(earlier, later)"
        flows = {
            "moved_in": f"theta_intersection({gained}, all_earlier)",
            "joined": "theta_difference(later, all_earlier)",
            "moved_out": f"theta_intersection({lost}, all_later)",
            "left": "theta_difference(earlier, all_later)",
        }
        estimates = (
            expr(f"theta_sketch_estimate({members}) AS {flow}_estimate")
            for flow, members in flows.items()
        )
        return sets.join(parent_sets, "_whole").select(
            *self._groups, month_code("month").alias("month_code"), *estimates
        )

    def _with_month_before(self) -> DataFrame:
        """Pair each group's monthly sketch (``later``) with the previous month's (``earlier``). Either may be empty."""
        exploded = self.sketches.selectExpr("*", "explode(array(0, 1)) AS _ahead")
        exploded = exploded.withColumn("month", add_months("month", "_ahead"))
        is_later = col("_ahead") == 0
        return summarize(
            exploded,
            [*self._groups, "month"],
            earlier=_union_sketches(~is_later),
            later=_union_sketches(is_later),
        )
