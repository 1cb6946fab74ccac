"""Test that orphan detection is consistent across join strategies and avoids aggregating matched rows."""

import pytest

from fleetledger.operators.integrity import find_orphans
from fleetledger.storage.workspace import stage_as_parquet
from fleetledger.warehouse.builders import build_logbook_fact
from tests.building import day, create_dataframe
from tests.checking import assert_same_rows


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_finds_null_and_unmatched_foreign_keys_and_preserves_duplicates(
    session_with, broadcast_limit
):
    spark = session_with({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    df = create_dataframe(
        spark,
        [(1, "A"), (2, "B"), (2, "B"), (3, None)],
        "hours int, aircraft_id string",
    )
    fleet_df = create_dataframe(spark, [("A",), ("C",), (None,)], "aircraft_id string")
    assert_same_rows(
        find_orphans(df, "aircraft_id", fleet_df), [(2, "B"), (2, "B"), (3, None)]
    )


def test_anti_join_is_pushed_below_logbook_aggregation(spark, capsys):
    schema = "aircraft_id string, month date, reporteur_id long, logbook_entries long"
    counts_df = stage_as_parquet(
        create_dataframe(
            spark,
            [("A", day(0), 1, 2), ("A", day(31), 1, 3), ("A", day(31), 1, 4)],
            schema,
        )
    )
    orphans_df = find_orphans(
        build_logbook_fact(counts_df),
        "month_code",
        stage_as_parquet(create_dataframe(spark, [("2024-03",)], "month_code string")),
    )
    orphans_df.explain()
    plan = capsys.readouterr().out
    assert plan.index("LeftAnti") > plan.rindex("HashAggregate")
    assert_same_rows(
        orphans_df.select("month_code", "logbook_entries"), [("2024-04", 7)]
    )
