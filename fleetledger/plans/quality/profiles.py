"""Data profiling of the raw sources."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from fleetledger.functions.clock import month_code, month_start
from fleetledger.functions.sketches import distinct_estimate, distinct_sketch
from fleetledger.operators.frames import stack, summarize
from fleetledger.operators.quantiles import percentile_rank
from fleetledger.sources import Sources, read_source
from fleetledger.sources.schemas import DATE_COLUMN_BY_SOURCE, WAREHOUSE_SOURCES

# Per-partition sketches are first merged into this many groups, so no single task receives all of a table's sketches.
_MERGE_GROUPS = 256


def _profile_table(table: str, df: DataFrame) -> DataFrame:
    columns = df.columns
    partial_agg_df = summarize(
        df.withColumn("_part", spark_partition_id() % _MERGE_GROUPS),
        ["_part"],
        row_count="count(*)",
        **{f"{column}_nulls": f"count_if({column} IS NULL)" for column in columns},
        **{f"{column}_values": distinct_sketch(column) for column in columns},
    )
    totals_df = summarize(
        partial_agg_df,
        [],
        row_count="coalesce(sum(row_count), 0)",
        **{
            f"{column}_nulls": f"coalesce(sum({column}_nulls), 0)" for column in columns
        },
        **{
            f"{column}_values": distinct_estimate(f"{column}_values")
            for column in columns
        },
    )
    stack_args = ", ".join(
        f"'{column}', row_count, {column}_nulls, {column}_values" for column in columns
    )
    return totals_df.selectExpr(
        f"'{table}' AS table_name",
        f"stack({len(columns)}, {stack_args}) AS (column_name, row_count, null_count, distinct_estimate)",
    )


def approx_source_profile(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return row, null and approximate distinct counts for every column of the five sources, scanning each once."""
    return stack(
        _profile_table(table, read_source(spark, sources, table))
        for table in WAREHOUSE_SOURCES
    )


def late_entry_profile(spark: SparkSession, sources: Sources) -> DataFrame:
    """Profile the lag in days from event to data entry by source and month, to decide when a month can be closed."""
    entries = stack(
        read_source(spark, sources, name).selectExpr(
            f"'{name}' AS source_name",
            f"CAST({column} AS DATE) AS day",
            "CAST(recordedat AS DATE) AS entered",
        )
        for name, column in DATE_COLUMN_BY_SOURCE.items()
    )
    lag_counts = summarize(
        entries.filter("day IS NOT NULL"),
        [
            "source_name",
            month_start("day").alias("month"),
            expr("datediff(entered, day) AS lag"),
        ],
        entries="count(*)",
        carried_over="count_if(entered > last_day(day))",
    )
    month_window = Window.partitionBy("source_name", "month")
    entry_count = F.sum("entries")
    cumulative_df = lag_counts.withColumns(
        {
            "n": entry_count.over(month_window),
            "up_to": entry_count.over(month_window.orderBy("lag")),
        }
    )
    profile_df = summarize(
        cumulative_df,
        ["source_name", col("month").alias("month_code")],
        row_count="sum(entries)",
        after_month_end="sum(carried_over)",
        p99_lag_days=f"min(lag) FILTER (WHERE up_to >= {percentile_rank(99)})",
        max_lag_days="max(lag)",
    )
    return profile_df.withColumn("month_code", month_code("month_code"))
