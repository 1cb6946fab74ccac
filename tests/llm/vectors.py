"""Small synthetic embedding DataFrames and a pure-Python reference implementation of quantization."""

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tests.building import create_dataframe
from tests.llm.corpora import with_clashing_columns

INVALID_VECTORS = [None, [1.0, None], [1.0, math.nan], [-math.inf, 1.0]]


def embeddings(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (id, vector, label) rows, adding columns that collide with operator column names."""
    df = with_clashing_columns(
        create_dataframe(spark, rows, "vec_id long, embedding array<double>, label int")
    )
    extra_columns = ("vector", "serial", "block", "rank", "code", "error", "is_anchor")
    return df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in extra_columns)
    ).repartition(3)


def generate_edge_case_rows(
    num_vectors: int, dimension: int, scale: int
) -> list[tuple]:
    """Generate low-precision vectors with frequent ties, a third of them identical, plus assorted edge-case rows."""
    rng = np.random.default_rng(num_vectors)
    vectors = rng.integers(-12, 13, (num_vectors, dimension)) / (2 * scale)
    vectors[::3] = vectors[0]
    ids = rng.permutation(num_vectors) - num_vectors // 3
    labels = rng.choice([0, 0, 0, 1, 2, -7], num_vectors)
    rows = list(zip(ids.tolist(), vectors.tolist(), labels.tolist(), strict=True))
    edge_cases = [
        *INVALID_VECTORS,
        [],
        [0.0] * dimension,
        [5 / scale],
        [1 / scale] * (dimension + 3),
    ]
    rows += [(10 * (num_vectors + i), vector, 1) for i, vector in enumerate(edge_cases)]
    return [
        *rows,
        *rows[:12],
        (None, rows[1][1], 0),
        (-10 * num_vectors, rows[2][1], None),
        (50 * num_vectors, rows[4][1], 99),
    ]


def quantize_vector(vector: list | None, scale: int) -> list[int] | None:
    if vector is None or not all(x is not None and math.isfinite(x) for x in vector):
        return None
    return [math.floor(scale * x) for x in vector]


def dot(left: list[int], right: list[int]) -> int:
    return sum(x * y for x, y in zip(left, right, strict=False))
