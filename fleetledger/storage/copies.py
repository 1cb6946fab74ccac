"""Table copies that can be compared without scanning the files in which they match.

A copy's rows are sorted by an integer key and written to part files, along with a checksum tree: node ``n`` at level
``k`` covers the keys that equal ``n`` when shifted right by ``k`` bytes. A checksum is the row count and the sum of the
128-bit row hashes, so a node's checksum is the sum of its children's and is independent of row order and file layout.
Any two copies therefore have comparable trees, regardless of who wrote them and when.
"""

import json
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    explode,
    expr,
    lit,
    when,
)

from fleetledger.operators.frames import (
    create_literal_df,
    stack,
    summarize,
    sum_aggregates,
)
from fleetledger.operators.skew import lookup_join
from fleetledger.sources.schemas import to_ddl
from fleetledger.storage import files
from fleetledger.storage.tables import replace_table
from fleetledger.storage.workspace import stage_as_parquet

_LEVELS, _LEVEL_BITS = range(1, 8), 8

# Row hashes are summed in four 32-bit lanes so that each sum fits in a bigint.
_CHECKSUM_COLUMNS = ("row_count", "lane_0", "lane_1", "lane_2", "lane_3")
_NODE_SCHEMA = to_ddl({"node": "bigint", **dict.fromkeys(_CHECKSUM_COLUMNS, "bigint")})

# The leaf level is the first whose nodes average this many rows, so sparse keys do not bloat the tree.
_LEAF_ROWS = 16

# A comparison starts at the lowest level with at most this many nodes; higher levels are not worth the extra jobs.
_FIRST_NODES = 4096

# Mismatched nodes are covered by at most this many range predicates, which are pushed down to skip Parquet row groups.
_MAX_PUSHDOWN_RANGES = 64

_SCAN_STATS_SCHEMA = "side string, parts_opened bigint, parts_skipped bigint, rows_compared bigint, rows_skipped bigint"


def _ancestor_sql(column: str, levels: int) -> str:
    """Return SQL for the ancestor ``levels`` levels above a node or key. A null key is treated as 0."""
    return f"shiftright(coalesce(bigint({column}), 0), {_LEVEL_BITS * levels})"


def _filter_descendants(
    rows: DataFrame, column: str, levels: int, nodes: DataFrame
) -> DataFrame:
    """Keep the rows whose node or key ``column`` is ``levels`` levels below one of the materialized ``nodes``."""
    min_node, max_node = nodes.agg(F.min("node"), F.max("node")).first()
    if min_node is None:
        return rows.limit(0)
    bucket = expr(
        f"(node - {min_node}) DIV {(max_node - min_node) // _MAX_PUSHDOWN_RANGES + 1}"
    )
    bounds = summarize(nodes, [bucket], low="min(node)", high="max(node)").collect()
    bits = _LEVEL_BITS * levels
    predicates = [
        f"{column} BETWEEN {bound.low << bits}L AND {((bound.high + 1) << bits) - 1}L"
        for bound in bounds
    ]
    candidates = rows.filter(" OR ".join([*predicates, f"{column} IS NULL"]))
    candidates = candidates.selectExpr("*", f"{_ancestor_sql(column, levels)} AS _node")
    return lookup_join(candidates, nodes.toDF("_node"), ["_node"], "left_semi").select(
        *rows.columns
    )


@dataclass(frozen=True)
class StoredCopy:
    """A table copy with a checksum tree. ``nodes`` is the approximate node count per level, from ``leaf_level`` up."""

    spark: SparkSession
    path: str
    key: str
    columns: dict[str, str]
    row_count: int
    parts: int
    leaf_level: int
    nodes: list[int]

    @classmethod
    def store(
        cls, rows: DataFrame, path: str, key: str, part_rows: int | None = None
    ) -> "StoredCopy":
        """Overwrite the copy at ``path``. Keys may be null or duplicated, but one task sorts all rows of a given key.

        Each part file has at most ``part_rows`` rows. The default is 1/64 of the row count, clamped to between roughly
        one thousand and four million.
        """
        spark, path = rows.sparkSession, str(path)
        files.write_text_line(spark, f"{path}/_copy.json", "")
        node_count_exprs = (
            approx_count_distinct(expr(_ancestor_sql(key, level)), 0.15)
            for level in _LEVELS
        )
        row_count, *node_counts = rows.agg(count("*"), *node_count_exprs).first()
        leaf_index = sum(
            node_count > max(row_count // _LEAF_ROWS, 1)
            for node_count in node_counts[:-1]
        )
        writer = (
            rows.repartitionByRange(key)
            .sortWithinPartitions(key)
            .write.mode("overwrite")
        )
        writer.option(
            "maxRecordsPerFile",
            part_rows or min(max(row_count // 64, 1 << 10), 1 << 22),
        ).parquet(f"{path}/rows")

        # Compute the checksums from the written files so that they reflect what is actually stored.
        stored = spark.read.schema(rows.schema).parquet(f"{path}/rows")
        leaf_level = _LEVELS[leaf_index]
        # The hash ignores nulls, so without the null flags a value could move to an adjacent null column undetected.
        hash_args = ", ".join(
            f"isnull({column}), {column}" for column in sorted(rows.columns)
        )
        lanes = [
            f"shiftright(shiftleft(xxhash64({seed}, {hash_args}), {shift}), 32)"
            for seed in (0, 1)
            for shift in (0, 32)
        ]
        group_keys = [
            col("_metadata.file_name").alias("part"),
            expr(f"{_ancestor_sql(key, leaf_level)} AS node"),
        ]
        checksum_aggs = dict(
            zip(
                _CHECKSUM_COLUMNS,
                ["count(*)", *(f"sum({lane})" for lane in lanes)],
                strict=True,
            )
        )
        leaves = replace_table(
            summarize(stored, group_keys, **checksum_aggs).sort("node"),
            f"{path}/leaves",
        )
        ancestors = leaves.withColumn(
            "level", explode(lit([*_LEVELS[leaf_index + 1 :]]).cast("array<int>"))
        )
        ancestors = ancestors.withColumn(
            "node", expr(f"shiftright(node, {_LEVEL_BITS} * (level - {leaf_level}))")
        )
        branches = summarize(
            ancestors, ["level", "node"], **sum_aggregates(*_CHECKSUM_COLUMNS)
        ).sort("level", "node")
        replace_table(branches, f"{path}/branches", ["level"])

        metadata = {
            "key": key,
            "columns": dict(rows.dtypes),
            "leaf_level": leaf_level,
            "nodes": node_counts[leaf_index:],
        }
        metadata |= (
            summarize(
                leaves, [], parts="count(DISTINCT part)", **sum_aggregates("row_count")
            )
            .first()
            .asDict()
        )
        files.write_text_line(spark, f"{path}/_copy.json", json.dumps(metadata))
        return cls(spark, path, **metadata)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "StoredCopy":
        if not (metadata_json := files.read_text_line(spark, f"{path}/_copy.json")):
            raise FileNotFoundError(f"no finished copy at {path}")
        return cls(spark, str(path), **json.loads(metadata_json))

    def read(self, parts: list[str] | None = None) -> DataFrame:
        """Read all rows, or only those in the given part files."""
        if parts == []:
            return create_literal_df(self.spark, [], to_ddl(self.columns))
        paths = [f"{self.path}/rows/{part}" for part in parts or [""]]
        return self.spark.read.schema(to_ddl(self.columns)).parquet(*paths)

    def checksums(self, level: int) -> DataFrame:
        """Read the node checksums of one level. A leaf has one row for each ``part`` that it spans."""
        if level == self.leaf_level:
            return self.spark.read.schema(f"{_NODE_SCHEMA}, part string").parquet(
                f"{self.path}/leaves"
            )
        return (
            self.spark.read.schema(f"{_NODE_SCHEMA}, level int")
            .parquet(f"{self.path}/branches")
            .filter(f"level = {level}")
        )


class ComparisonResult(NamedTuple):
    """The ``differences`` between two copies, with scan statistics for part files and rows in ``account``."""

    differences: DataFrame
    account: DataFrame


def _find_mismatched_nodes(
    old: StoredCopy, new: StoredCopy, min_level: int
) -> DataFrame:
    """Traverse both trees down to ``min_level``, descending only into nodes whose checksums differ."""
    levels = range(min_level, _LEVELS.stop)
    start_levels = (
        level
        for level in levels
        if all(c.nodes[level - c.leaf_level] <= _FIRST_NODES for c in (old, new))
    )
    mismatched = None
    for level in reversed(range(min_level, next(start_levels) + 1)):
        negated = old.checksums(level).selectExpr(
            "node", *(f"-{column} AS {column}" for column in _CHECKSUM_COLUMNS)
        )
        combined = new.checksums(level).select(negated.columns).union(negated)
        if mismatched is not None:
            combined = _filter_descendants(combined, "node", 1, mismatched)
        deltas = summarize(combined, ["node"], **sum_aggregates(*_CHECKSUM_COLUMNS))
        mismatched = stage_as_parquet(
            deltas.filter(
                " OR ".join(f"{column} != 0" for column in _CHECKSUM_COLUMNS)
            ).select("node")
        )
    return mismatched


def _find_unmatched_rows(
    combined: DataFrame, key: str, value_columns: list[str]
) -> DataFrame:
    """Return the multiset symmetric difference of old and new rows, as flagged by ``_is_new``. Needs one shuffle."""
    counts = summarize(
        combined.repartition(key),
        [key, *value_columns],
        _old="count_if(NOT _is_new)",
        _new="count_if(_is_new)",
    )
    in_old, in_new = (
        F.max(side).over(Window.partitionBy(key)) > 0 for side in ("_old", "_new")
    )
    change_type = when(~in_new, "removed").when(~in_old, "added").otherwise("changed")
    unmatched = counts.withColumn("difference", change_type).filter("_old != _new")
    exploded = unmatched.withColumn(
        "_repeat", expr("explode(sequence(1L, abs(_new - _old)))")
    )
    return exploded.selectExpr(
        key, "IF(_new > _old, 'new', 'old') AS side", "difference", *value_columns
    )


def compare_copies(old: StoredCopy, new: StoredCopy) -> ComparisonResult:
    """Find the rows of either copy that have no match in the other, equivalent to ``exceptAll`` in both directions.

    ``side`` identifies a row's copy, and ``difference`` says whether its key was ``added``, ``removed`` or, if present
    in both, ``changed``. The comparison is null-safe. A part file is opened only if it overlaps a leaf whose checksums
    differ, and only the rows of those leaves are shuffled.
    """
    if (old.key, old.columns) != (new.key, new.columns):
        raise ValueError(
            f"the copies at {old.path} and {new.path} differ in their keys or columns"
        )
    level = max(old.leaf_level, new.leaf_level)
    mismatched = _find_mismatched_nodes(old, new, level)
    candidates = []
    scan_stats = []
    for side, copy in (("old", old), ("new", new)):
        leaves = _filter_descendants(
            copy.checksums(copy.leaf_level), "node", level - copy.leaf_level, mismatched
        )
        # Safe to collect: these are file names, which the driver also holds when planning any scan.
        rows_per_part = dict(
            summarize(leaves, ["part"], **sum_aggregates("row_count")).collect()
        )
        rows = _filter_descendants(
            copy.read(sorted(rows_per_part)), copy.key, level, mismatched
        )
        candidates.append(rows.withColumn("_is_new", lit(side == "new")))
        rows_compared = sum(rows_per_part.values())
        scan_stats.append(
            (
                side,
                len(rows_per_part),
                copy.parts - len(rows_per_part),
                rows_compared,
                copy.row_count - rows_compared,
            )
        )
    value_columns = [column for column in old.columns if column != old.key]
    return ComparisonResult(
        _find_unmatched_rows(stack(candidates), old.key, value_columns),
        create_literal_df(old.spark, scan_stats, _SCAN_STATS_SCHEMA),
    )
