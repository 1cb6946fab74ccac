from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr

from fleetledger.operators.cube import generate_candidate_cells, iceberg_cube
from fleetledger.operators.frames import summarize
from fleetledger.storage.workspace import stage_as_parquet
from tests.building import create_dataframe
from tests.checking import assert_same_rows, collect_rows

_DIMENSIONS = [["a"], ["b"], ["c"]]


@pytest.fixture(scope="module")
def rows(spark):
    """Return a DataFrame with skewed, long-tailed dimension values and frequent nulls."""
    rng = Random(0)
    dimension_rows = [
        [int(rng.paretovariate(0.3)) % 500 - 1 or None for _ in range(3)]
        for _ in range(1500)
    ]
    weighted_rows = [(*row, i % 4, i % 7) for i, row in enumerate(dimension_rows)]
    return create_dataframe(spark, weighted_rows, "a int, b int, c int, n int, tag int")


@pytest.mark.parametrize(
    ("at_least", "one_in", "threshold"), [(6, None, 6), (6, 100, 23), (2251, 100, 2251)]
)
def test_iceberg_cube_matches_filtered_full_cube(rows, at_least, one_in, threshold):
    grouping_mask = expr("7 - grouping(a) - 2 * grouping(b) - 4 * grouping(c)")
    full_cube_df = rows.cube("a", "b", "c").agg(
        grouping_mask, F.sum("n").alias("n"), count_distinct("tag")
    )
    iceberg_cube_df = iceberg_cube(
        rows,
        _DIMENSIONS,
        "n",
        at_least=at_least,
        one_in=one_in,
        tags="count(DISTINCT tag)",
    )
    assert_same_rows(
        iceberg_cube_df, collect_rows(full_cube_df.filter(col("n") >= threshold))
    )


def test_prunes_most_cube_cells_before_shuffle(rows):
    shuffled_count, parents_df = 0, None
    for level in range(4):
        cells_df = stage_as_parquet(
            summarize(
                generate_candidate_cells(rows, _DIMENSIONS, level, parents_df),
                ["fingerprint"],
                n="sum(n)",
            )
        )
        shuffled_count = shuffled_count + cells_df.count()
        parents_df = cells_df.filter("n >= 23")
    assert shuffled_count < rows.cube("a", "b", "c").count().count() / 3
