"""Tests for watermarked streams: output contents and timing, state eviction and recovery after restarts."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import groupby
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from fleetledger.operators.integrity import IntegrityError
from fleetledger.streaming.deadlines import (
    stream_open_defect_board,
    stream_repair_deadline_alerts,
    read_tracked_orders,
)
from fleetledger.streaming.episodes import EpisodeTables, stream_maintenance_episodes
from fleetledger.streaming.overdue_flying import compute_overdue_periods
from fleetledger.streaming.restatement import compute_restated_episodes
from tests.building import at, day, create_dataframe, sources
from tests.checking import assert_same_rows, collect_rows

MICROSECOND = timedelta(microseconds=1)


def make_work_order(
    order_id: int, reported_on: date, done: date | None = None, category: str = "A"
) -> dict:
    defect = {
        "aircraftregistration": "A",
        "kind": "TechnicalLogBook",
        "melcategory": category,
    }
    return {
        "workorderid": order_id,
        "reportingdate": reported_on,
        "executiondate": done,
        **defect,
    }


def make_event(
    start: datetime | None,
    end: datetime | None,
    aircraft: str | None = "A",
    airport: str = "QAA",
) -> dict:
    return {
        "aircraftregistration": aircraft,
        "airport": airport,
        "starttime": start,
        "endtime": end,
    }


def test_alerts_fire_on_event_time_evict_order_state_and_clear_on_completion(
    spark, output
):
    orders = []

    def ingest(*new_orders: dict) -> tuple[list, list]:
        orders.extend(new_orders)
        alerts_df = stream_repair_deadline_alerts(
            spark, sources(spark, work_orders=orders), output, batch_days=10**6
        )
        tracked_ids = [
            order_id
            for (order_id,) in collect_rows(
                read_tracked_orders(spark, output).select("workorderid")
            )
        ]
        return sorted(
            collect_rows(alerts_df.select("workorderid", "cleared_on"))
        ), sorted(tracked_ids)

    # Nothing is overdue on the deadline itself. Order 3 is resolved; order 4 was completed before its reporting date.
    assert ingest(
        make_work_order(1, day()),
        make_work_order(2, day()),
        make_work_order(3, day(), day(3)),
        make_work_order(4, day(3), day(1)),
    ) == ([], [1, 2, 4])
    assert ingest(make_work_order(5, day(4), category="D")) == (
        [(1, None), (2, None)],
        [5],
    )
    # A second, overdue completion of order 3 has no effect. Order 2 was completed on time, but its record arrives late.
    late_records = [
        make_work_order(2, day(), day(2)),
        make_work_order(6, date(1, 1, 1), date(1969, 12, 31)),
    ]
    expected = [(1, day(9)), (6, date(1969, 12, 31))]
    assert ingest(
        make_work_order(1, day(), day(9)),
        make_work_order(3, day(), day(9)),
        *late_records,
    ) == (expected, [5])


def test_alerts_match_brute_force_across_batches_and_restarts(spark, output, stops):
    rng = Random(0)
    allowed_days = {"A": 3, "B": 10, "C": 30, "D": 120}
    completions = defaultdict(list)
    orders = []
    for _ in range(150):
        order_id = 2**62 + rng.randrange(9)
        report_day = rng.randrange(0, 40, 8)
        category = rng.choice("AABBCD")
        completed_on = rng.choice(
            [None, day(report_day + rng.choice([-2, 0, 3, 4, 10, 11, 31]))]
        )
        orders += [
            make_work_order(order_id, day(report_day), completed_on, category)
        ] * rng.randint(1, 2)
        completions[
            order_id,
            "A",
            category,
            day(report_day),
            day(report_day + allowed_days[category]),
        ] += (
            [completed_on] if completed_on else []
        )
    max_event_date = max(max([key[3], *dates]) for key, dates in completions.items())
    first_completions = [
        (*key, min(dates, default=None)) for key, dates in completions.items()
    ]
    expected = [
        row
        for row in first_completions
        if row[4] < max_event_date and (row[5] is None or row[5] > row[4])
    ]

    tables = sources(spark, work_orders=orders)
    stops(f"{output}/deadline_alerts")
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="planned stop"):
            stream_repair_deadline_alerts(spark, tables, output, batch_days=25)
    assert_same_rows(
        stream_repair_deadline_alerts(spark, tables, output, batch_days=25), expected
    )


def test_episodes_close_with_microsecond_precision_and_are_evicted_from_state(
    spark, output
):
    events, tables = [], EpisodeTables(spark, output)

    def ingest(*new_events: dict) -> Counter:
        events.extend(new_events)
        result_df = stream_maintenance_episodes(
            spark, sources(spark, maintenance_events=events), output, batch_days=10**6
        )
        return Counter(collect_rows(result_df.drop("airport")))

    merged = ("A", at(0), at(26), 3)
    separate = ("A", at(50) + MICROSECOND, at(51), 1)
    actual = ingest(
        make_event(at(0), at(1)),
        *[make_event(at(25), at(26))] * 2,
        make_event(*separate[1:3]),
        make_event(at(794), at(794), "B"),
    )
    assert actual == Counter(
        [("open", *merged), ("open", *separate), ("open", "B", at(794), at(794), 1)]
    )
    assert (tables.closed.read().count(), tables.tracked().count()) == (0, 3)

    # An event with a far-future end time is quarantined and does not cause events in later runs to be marked late.
    far_future_interval = (at(0), datetime(2200, 1, 1))
    assert (
        ingest(
            make_event(at(794) + MICROSECOND, at(795), "B"),
            make_event(*far_future_interval),
        )["closed", *merged]
        == 1
    )

    at_limit = make_event(at(156), at(900), "C")
    too_long = make_event(at(156), at(900) + MICROSECOND)
    behind_watermark = make_event(at(2), at(3))
    invalid = [
        make_event(at(2), at(1)),
        make_event(None, None),
        make_event(at(), at(), None),
        make_event(at(), at(), airport="  "),
    ]
    actual = ingest(
        make_event(at(900), at(900), "B"),
        at_limit,
        too_long,
        behind_watermark,
        *invalid,
    )
    assert Counter(status for status, *_ in actual.elements()) == {
        "closed": 2,
        "open": 3,
        "late": 3,
        "invalid": 4,
    }
    assert_same_rows(tables.closed.read().drop("airport"), [merged, separate])
    assert_same_rows(tables.tracked().select("aircraft_id"), [("B",), ("B",), ("C",)])
    expected_late = [
        far_future_interval,
        (at(156), at(900) + MICROSECOND),
        (at(2), at(795)),
    ]
    assert_same_rows(tables.late.read().select("starttime", "arrived"), expected_late)

    for parquet_file in Path(tables.invalid.path).glob("*/*.parquet"):
        parquet_file.unlink()
    with pytest.raises(IntegrityError, match="account for 11 events, but 15"):
        ingest()


def test_pre_epoch_episodes_match_brute_force_across_batches_and_restarts(
    spark, output, stops
):
    rng, intervals, episodes = Random(1), [], []
    for _ in range(200):
        start = datetime(1969, 9, 1) + timedelta(hours=12 * rng.randrange(400))
        intervals.append(
            (
                rng.choice("AAB"),
                start,
                start + timedelta(hours=rng.choice([0, 12, 12, 36, 36, 200])),
            )
        )
    for aircraft, start, end in sorted(intervals):
        if (
            not episodes
            or episodes[-1][0] != aircraft
            or start > episodes[-1][2] + timedelta(hours=24)
        ):
            episodes.append([aircraft, start, end, 0])
        episodes[-1][2:] = max(episodes[-1][2], end), episodes[-1][3] + 1
    close_cutoff = max(start for _, start, _ in intervals) - timedelta(days=32)
    expected = [
        ("closed" if episode[2] < close_cutoff else "open", "QAA", *episode)
        for episode in episodes
    ]

    tables = sources(
        spark,
        maintenance_events=[
            make_event(start, end, aircraft) for aircraft, start, end in intervals
        ],
    )
    stops(f"{output}/closed_episodes")
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="planned stop"):
            stream_maintenance_episodes(spark, tables, output, batch_days=70)
    assert_same_rows(
        stream_maintenance_episodes(spark, tables, output, batch_days=70), expected
    )
    assert EpisodeTables(spark, output).tracked().count() == sum(
        status == "open" for status, *_ in expected
    )


def test_board_counts_each_open_defect_once_across_state_and_alerts(spark, output):
    orders = []

    def ingest(*new_orders: dict) -> list[tuple]:
        orders.extend(new_orders)
        return collect_rows(
            stream_open_defect_board(
                spark, sources(spark, work_orders=orders), output, batch_days=10**6
            )
        )

    first_order = make_work_order(1, day(), category="B")
    assert ingest(first_order, first_order, make_work_order(2, day(6), day(6))) == [
        ("A", day(6), 1, 0, 0, day(10), "in_time")
    ]
    assert ingest(make_work_order(3, day(10))) == [
        ("A", day(10), 2, 0, 2, day(10), "due_soon")
    ]
    assert ingest(make_work_order(3, day(10), day(11))) == [
        ("A", day(11), 1, 1, 0, day(10), "overdue")
    ]
    assert ingest(make_work_order(1, day(), day(12), "B")) == []


def test_overdue_periods_match_daily_brute_force(spark):
    rng, alerts, expected = (
        Random(2),
        [("A", day(140), None), ("C", day(3), day(4)), ("D", day(3), None)],
        [],
    )
    for deadline in rng.choices(range(130), k=60):
        alerts += [
            (rng.choice("AB"), day(deadline), day(deadline + rng.randint(1, 6)))
        ] * rng.randint(1, 2)
    flights = [
        (rng.choice("ABCE"), day(rng.randrange(150)), 30 * 60 * 10**6)
        for _ in range(700)
    ]
    for aircraft in "ABCD":
        intervals = [
            (deadline, cleared_on or date.max)
            for alert_aircraft, deadline, cleared_on in alerts
            if alert_aircraft == aircraft
        ]
        overdue_counts = [
            (as_of, sum(start < as_of < end for start, end in intervals))
            for as_of in map(day, range(151))
        ]
        for period in (
            dict(group)
            for is_overdue, group in groupby(overdue_counts, lambda item: item[1] > 0)
            if is_overdue
        ):
            flight_count = sum(
                flight_aircraft == aircraft and flight_date in period
                for flight_aircraft, flight_date, _ in flights
            )
            cleared_on = None if day(150) in period else max(period) + timedelta(1)
            expected.append(
                (
                    aircraft,
                    min(period),
                    cleared_on,
                    max(period.values()),
                    flight_count,
                    flight_count / 2,
                )
            )
    periods_df = compute_overdue_periods(
        create_dataframe(
            spark, alerts, "aircraft_id string, deadline date, cleared_on date"
        ),
        create_dataframe(
            spark, flights, "aircraft_id string, date_code date, flight_micros bigint"
        ),
    )
    assert len(expected) > 20
    assert_same_rows(periods_df, expected)


def test_late_event_merges_only_with_episodes_within_one_day(spark):
    streamed_rows = [
        ("closed", "QAA", "A", at(0), at(2), 3),
        *[("late", "QAA", "A", at(26), at(800), 1)] * 2,
        ("closed", "QAA", "A", at(100), at(110), 1),
        ("open", "QAA", "A", at(824), at(825), 2),
        ("invalid", "QAA", "A", at(830), at(829), 1),
        ("closed", "QAB", "A", at(30), at(31), 1),
        ("closed", "QAA", "B", at(0), at(2) - MICROSECOND, 1),
        ("late", "QAA", "B", at(26), at(800), 1),
        ("open", "QAA", "B", at(824) + MICROSECOND, at(825), 1),
    ]
    schema = "status string, airport string, aircraft_id string, starttime timestamp_ntz, endtime timestamp_ntz"
    expected = [
        ("QAA", "A", at(0), at(825), 8, 2, 3, 812.0),
        ("QAA", "B", at(26), at(800), 1, 1, 0, 774.0),
    ]
    assert_same_rows(
        compute_restated_episodes(
            create_dataframe(spark, streamed_rows, f"{schema}, events bigint")
        ),
        expected,
    )
