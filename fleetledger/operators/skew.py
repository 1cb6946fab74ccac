"""Hot key detection and skew-aware joins."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc, expr

HOT_KEY_ROWS_SETTING = "spark.fleetledger.busyKeyRows"
_DEFAULT_HOT_KEY_ROWS = 50_000

TASK_ROWS_SETTING = "spark.fleetledger.taskRows"
_DEFAULT_TASK_ROWS = 500_000

# A key outside the top N holds less than 1/N of all rows and is treated as a regular key.
_MAX_HOT_KEYS = 4096


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is split across tasks. It affects query plans, never results."""
    return max(int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS))), 1)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(
    df: DataFrame, row_count: int, keys: Sequence[str], *, by_range: bool = False
) -> DataFrame:
    """Repartition up to ``row_count`` rows by ``keys``, targeting ``spark.fleetledger.taskRows`` rows per partition.

    Spark sizes partitions by compressed bytes, so a task can receive millions of short, repetitive rows such as words,
    which expand dozens of times when sorted or grouped. If the rows fit in one task, Spark picks the partition count.
    """
    spark = df.sparkSession
    repartition = df.repartitionByRange if by_range else df.repartition
    num_partitions = math.ceil(
        row_count
        / max(int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS))), 1)
    )
    return (
        repartition(max(num_partitions, spark.sparkContext.defaultParallelism), *keys)
        if num_partitions > 1
        else repartition(*keys)
    )


@dataclass(frozen=True)
class HotKeys:
    """``condition`` is a SQL predicate matching rows with a hot key; ``most_rows`` is the largest key's row count."""

    condition: str
    most_rows: int


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], counted: str | None = None
) -> HotKeys | None:
    """Detect hot keys by counting rows per key, reading only the key columns. Return ``None`` if there are none.

    If ``df`` is already aggregated to one row per key, ``counted`` names its row count column.

    Keys are identified by hash, so null and composite keys need no special handling. A collision only causes a
    regular key to be treated as hot.
    """
    hash_expr = f"xxhash64({', '.join(keys)})"
    if counted:
        counts = df.selectExpr(f"{hash_expr} AS fingerprint", f"{counted} AS count")
    else:
        counts = (
            df.selectExpr(f"{hash_expr} AS fingerprint").groupBy("fingerprint").count()
        )
    top_keys = (
        counts.filter(f"count > {get_hot_key_threshold(df.sparkSession)}")
        .orderBy(desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    if not top_keys:
        return None
    hash_literals = ", ".join(f"{key.fingerprint}L" for key in top_keys)
    return HotKeys(f"({hash_expr} IN ({hash_literals}))", top_keys[0]["count"])


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's estimate of the table's size is within ``spark.sql.autoBroadcastJoinThreshold``. Runs no job."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    count_in: DataFrame | None = None,
    counted: str | None = None,
) -> DataFrame:
    """Join a skewed ``df`` to a ``lookup_df`` with one or very few small rows per key (inner, left, semi or anti).

    Spark broadcasts the lookup table if it is small enough. Otherwise, rows with hot keys are broadcast-joined to only
    their matching lookup rows, and the rest are shuffled. Adaptive query execution is no substitute: it cannot split a
    join to a table that was just aggregated, and it misses skewed keys that compress well.

    Hot keys are detected in ``df``, or in ``count_in`` if a cheaper DataFrame has the same skew. If ``lookup_df``
    already has a column with each key's row count, pass its name as ``counted`` to skip counting.
    """
    keys = list(keys)
    count_source = lookup_df if counted else df if count_in is None else count_in
    hot_keys = (
        None
        if fits_broadcast(lookup_df)
        else find_hot_keys(count_source, keys, counted)
    )
    if hot_keys is None:
        return df.join(lookup_df, keys, how)
    hot_joined_df = df.filter(hot_keys.condition).join(
        broadcast(lookup_df.filter(hot_keys.condition)), keys, how
    )
    return (
        df.filter(f"NOT {hot_keys.condition}")
        .join(lookup_df, keys, how)
        .unionByName(hot_joined_df)
    )


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "inner",
) -> DataFrame:
    """Join a skewed ``left_df`` to a ``right_df`` with too much data per key to broadcast (inner or left).

    Rows with hot keys are salted by ``row_id``, and the matching ``right_df`` rows are replicated for each salt value.
    """
    hot_keys = None if fits_broadcast(right_df) else find_hot_keys(left_df, keys)
    if hot_keys is None:
        return left_df.join(right_df, list(keys), how)
    num_buckets = min(
        get_shuffle_partitions(left_df.sparkSession),
        1 + hot_keys.most_rows // get_hot_key_threshold(left_df.sparkSession),
    )
    salted_df = left_df.withColumn(
        "_salt",
        expr(f"IF({hot_keys.condition}, pmod(hash({row_id}), {num_buckets}), 0)"),
    )
    replicated_df = right_df.withColumn(
        "_salt",
        expr(f"explode(sequence(0, IF({hot_keys.condition}, {num_buckets - 1}, 0)))"),
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")
