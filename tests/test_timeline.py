"""Partitioned scans must match a sequential loop over each key's sorted rows for every partitioning strategy."""

from collections import Counter
from datetime import timedelta
from functools import partial
from operator import ge, gt, le, lt
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from fleetledger.operators.intervals import split_by_calendar, with_session_start
from fleetledger.operators.skew import HOT_KEY_ROWS_SETTING
from fleetledger.operators.timeline import (
    Timelines,
    adjacent_value,
    running_max,
    running_min,
    total,
)
from tests.building import at, day, create_dataframe
from tests.checking import assert_same_rows, collect_rows

SCHEMA = "key string, time timestamp_ntz, id int, value bigint"


def generate_skewed_history(
    burst: int = 0, spread: int = 400, seed: int = 0
) -> list[tuple]:
    """Generate ``spread`` rows over two years, mostly for one hot key, plus ``burst`` hot-key rows at one timestamp."""
    rng = Random(seed)
    events = [
        (
            rng.choice(["hot", "hot", "hot", None, f"k{n % 40}"]),
            at(days=rng.randrange(-350, 350, 7)),
        )
        for n in range(spread)
    ]
    events += [("hot", at())] * burst
    rng.shuffle(events)
    return [
        (*event, n, rng.choice([None, rng.randrange(-50, 50)]))
        for n, event in enumerate(events)
    ]


@pytest.fixture(params=["uncut", "cut by the clock", "cut by ranges"])
def case(request, spark, session_with):
    session = (
        spark if request.param == "uncut" else session_with({HOT_KEY_ROWS_SETTING: 20})
    )
    return session, generate_skewed_history(
        burst=900 if request.param == "cut by ranges" else 0
    )


def compute_expected_aggregates(values: list) -> tuple:
    non_null = [value for value in values if value is not None]
    return (
        (max(non_null), min(non_null), sum(non_null))
        if non_null
        else (None, None, None)
    )


AGGREGATES = {
    "high": running_max("value"),
    "low": running_min("value"),
    "all": total("value"),
}


@pytest.mark.parametrize("ahead", [False, True])
def test_scans_aggregate_exactly_the_preceding_or_following_rows(case, ahead):
    session, rows = case
    df = create_dataframe(session, rows, SCHEMA)
    timelines = Timelines(df, "key")
    scan = timelines.look_ahead if ahead else timelines.look_back
    expected, values_by_key = [], {}
    for row in sorted(rows, key=lambda row: row[1:3], reverse=ahead):
        values = values_by_key.setdefault(row[0], [None])
        expected.append((*row, values[-1], *compute_expected_aggregates(values)))
        values.append(row[3])
    assert_same_rows(
        scan(df, ["time", "id"], beside=adjacent_value("value"), **AGGREGATES), expected
    )


@pytest.mark.parametrize(
    ("comparison", "holds"), [("<", lt), ("<=", le), (">=", ge), (">", gt)]
)
def test_as_of_matches_inequality_join(case, comparison, holds):
    session, probes = case
    events = generate_skewed_history(burst=5, spread=150, seed=1)
    left = create_dataframe(session, probes, SCHEMA)
    right = create_dataframe(session, events, SCHEMA)
    expected = [
        (
            *p,
            *compute_expected_aggregates(
                [e[3] for e in events if e[0] == p[0] and holds(e[1], p[1])]
            ),
        )
        for p in probes
    ]
    assert_same_rows(
        Timelines(left, "key").as_of(
            left, right, "time", comparison, "time", **AGGREGATES
        ),
        expected,
    )


def test_sessions_split_only_when_gap_exceeds_threshold(case):
    session, rows = case
    intervals = [
        (key, time, time + timedelta(days=7 * (row_id % 23 // 20) ** 2 * 3))
        for key, time, row_id, _ in rows
    ]
    expected, open_sessions = [], {}
    for key, start, end in sorted(intervals, key=lambda interval: interval[1]):
        min_start, max_end = open_sessions.get(key, (start, end))
        open_sessions[key] = (
            (start, end)
            if start > max_end + timedelta(days=7)
            else (min_start, max(max_end, end))
        )
        expected.append((key, start, end, open_sessions[key][0]))
    df = create_dataframe(
        session, intervals, "key string, since timestamp_ntz, until timestamp_ntz"
    )
    sessionize = partial(with_session_start, start="since", end="until", gap="7 DAYS")
    timelines = Timelines(df, "key")
    assert_same_rows(sessionize(df, timelines), expected)
    assert_same_rows(timelines.chain(df, sessionize), expected)


@pytest.mark.parametrize(
    "rows",
    [generate_skewed_history(spread=4000), generate_skewed_history(burst=4000)],
    ids=["spread over time", "all at once"],
)
def test_hot_key_is_distributed_across_partitions(session_with, rows):
    settings = {
        HOT_KEY_ROWS_SETTING: 100,
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.adaptive.enabled": False,
    }
    df = create_dataframe(session_with(settings), rows, SCHEMA)
    scanned_df = Timelines(df, "key").look_back(df, ["time"], before=total("value"))
    rows_with_partition = collect_rows(
        scanned_df.select("key", spark_partition_id(), "before")
    )
    rows_per_partition = Counter(
        partition_id for key, partition_id, _ in rows_with_partition if key == "hot"
    )
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 3


def test_intervals_are_split_at_calendar_boundaries(spark):
    df = create_dataframe(
        spark,
        [(at(-30), at(24)), (at(48), at(49))],
        "since timestamp_ntz, until timestamp_ntz",
    )
    assert_same_rows(
        split_by_calendar(df, "since", "until", "day"),
        [
            (at(-30), at(-24), day(-2)),
            (at(-24), at(0), day(-1)),
            (at(0), at(24), day(0)),
            (at(48), at(49), day(2)),
        ],
    )
    assert_same_rows(
        split_by_calendar(df, "since", "until", "month"),
        [(at(-30), at(0), day(-29)), (at(0), at(24), day(0)), (at(48), at(49), day(0))],
    )
