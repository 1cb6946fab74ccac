from collections.abc import Callable
from types import ModuleType

import pytest
from pyspark.sql import SparkSession

from fleetledger.llm.tiles import TILE_KEY, compare_tiles
from fleetledger.operators.frames import summarize
from fleetledger.operators.skew import HOT_KEY_ROWS_SETTING
from fleetledger.storage.workspace import stage_as_parquet


@pytest.fixture(scope="session")
def strained(session_with) -> SparkSession:
    """Return a session that plans small tables like large ones: no auto-broadcast and a low hot-key threshold."""
    return session_with(
        {"spark.sql.autoBroadcastJoinThreshold": "-1", HOT_KEY_ROWS_SETTING: "12"}
    )


@pytest.fixture
def tile_pair_counter(monkeypatch) -> Callable[[ModuleType], list[int]]:
    """Return a function that spies on a module's ``compare_tiles`` and lists the candidate pair count of each call."""

    def install_spy(module: ModuleType) -> list[int]:
        pair_counts = []
        pair_count_expr = (
            "IF(row = col, count(*) * (count(*) - 1) DIV 2, sum(side) * sum(1 - side))"
        )

        def count_and_compare(tiles_df, compare_fn, schema):
            tiles_df = stage_as_parquet(tiles_df)
            pair_counts.append(
                summarize(tiles_df, TILE_KEY, pairs=pair_count_expr)
                .agg({"pairs": "sum"})
                .first()[0]
                or 0
            )
            return compare_tiles(tiles_df, compare_fn, schema)

        monkeypatch.setattr(module, "compare_tiles", count_and_compare)
        return pair_counts

    return install_spy
