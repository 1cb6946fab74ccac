"""Consecutive row numbering per key, including hot keys that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from fleetledger.operators.frames import summarize
from fleetledger.operators.skew import (
    get_hot_key_threshold,
    find_hot_keys,
    get_shuffle_partitions,
)
from fleetledger.storage.workspace import stage_as_parquet


def with_row_numbers(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Add a zero-based row ``number`` within each key and the key's ``total`` row count. Null is a regular key.

    Regular keys are numbered in ``order_by`` order. A hot key's rows, including duplicates, are randomly salted into
    buckets. Each bucket is numbered in that order, offset by the row count of the preceding buckets.
    """
    hot_keys = find_hot_keys(df, [key])
    if hot_keys is None:
        key_window = Window.partitionBy(key)
        row_number = (
            F.row_number().over(key_window.orderBy(*order_by)).cast("bigint") - 1
        )
        return df.withColumns(
            {"total": count("*").over(key_window), "number": row_number}
        )

    num_buckets = min(
        get_shuffle_partitions(df.sparkSession),
        1 + hot_keys.most_rows // get_hot_key_threshold(df.sparkSession),
    )
    salt_expr = f"IF({hot_keys.condition}, pmod(xxhash64(monotonically_increasing_id()), {num_buckets}), 0)"
    # Materialize the nondeterministic salt; recomputing it after an executor loss could assign different buckets.
    salted_df = stage_as_parquet(
        df.selectExpr("*", f"struct({key} AS key, {salt_expr} AS number) AS _slice")
    )
    key_window = Window.partitionBy("_slice.key")
    offsets = summarize(salted_df, ["_slice"], size="count(*)").select(
        "_slice",
        F.sum("size").over(key_window).alias("total"),
        (F.sum("size").over(key_window.orderBy("_slice.number")) - col("size")).alias(
            "number"
        ),
    )
    bucket_row_number = (
        F.row_number().over(Window.partitionBy("_slice").orderBy(*order_by)) - 1
    )
    return (
        salted_df.join(offsets, "_slice")
        .withColumn("number", col("number") + bucket_row_number)
        .drop("_slice")
    )
