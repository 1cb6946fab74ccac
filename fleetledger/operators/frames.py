"""Helpers for creating, combining and aggregating DataFrames."""

from collections.abc import Iterable
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow. Unlike a list-backed one, it has a known size and needs no Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def summarize(
    rows: DataFrame, by: Iterable[str | Column], /, **aggregates: str | Column
) -> DataFrame:
    """Group ``rows`` and compute each aggregate (a SQL expression or Column), aliased to its keyword."""
    agg_exprs = [
        (
            expr(f"{aggregate} AS `{name}`")
            if isinstance(aggregate, str)
            else aggregate.alias(name)
        )
        for name, aggregate in aggregates.items()
    ]
    return rows.groupBy(*by).agg(*agg_exprs)


def sum_aggregates(*columns: str) -> dict[str, str]:
    """Build ``summarize`` aggregates that sum each column under its own name, defaulting to 0 if it has no values."""
    return {column: f"coalesce(sum({column}), 0)" for column in columns}
