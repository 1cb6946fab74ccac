"""HyperLogLog sketches: bounded-size summaries that can be stored and merged for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# 2^14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
_PRECISION = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate function: build a sketch of the non-null values, hashed first to support any type and empty strings."""
    return expr(
        f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {_PRECISION})"
    )


def distinct_estimate(sketch_col: str) -> Column:
    """Aggregate function: merge the sketches and return the approximate distinct count."""
    return expr(f"hll_sketch_estimate(hll_union_agg({sketch_col}))")
