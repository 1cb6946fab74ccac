"""Tests for the cleaning rules, using handcrafted input rows and expected results."""

import pytest

from fleetledger.cleaning import reports
from fleetledger.cleaning.flights import clean_flights
from fleetledger.cleaning.rules import CleaningRules
from fleetledger.plans.loading.staging import (
    stage_clean_flights,
    stage_maintenance_days,
)
from fleetledger.plans.quality.cleaning_logs import (
    overlap_reject_log,
    report_cleaning_summary,
    swapped_time_repairs,
    unknown_aircraft_reject_log,
)
from tests.building import at, day, flight, listed, report, slot, sources
from tests.checking import assert_same_rows, collect_rows


def stage_flights(spark, flights: list[dict], column: str, **rules: bool) -> dict:
    clean_df = stage_clean_flights(
        spark, sources(spark, flights=flights), rules=CleaningRules(**rules)
    )
    return dict(collect_rows(clean_df.select("legid", column)))


def test_swaps_only_reversed_times_of_uncancelled_flights(spark):
    flights = [
        flight(1, at(3), at(1)),
        flight(2, at(5), at(5)),
        flight(3, at(9), at(8), cancelled=True),
    ]
    assert collect_rows(
        swapped_time_repairs(spark, sources(spark, flights=flights))
    ) == [(1, "A", at(1), at(3), 2.0)]
    assert stage_flights(spark, flights, "flight_hours") == {1: 2, 2: 0, 3: 0}
    assert stage_flights(spark, flights, "flight_hours", swap_reversed_times=False) == {
        1: -2,
        2: 0,
        3: 0,
    }


OVERLAP_CASES = {
    "the outer flight goes": ([(0, 10), (5, 8)], [0]),
    "a removed flight still removes the one before": (
        [(0, 10), (5, 15), (12, 20)],
        [0, 1],
    ),
    "touching is no overlap": ([(0, 10), (10, 12)], []),
    "of a double entry the first goes": ([(0, 10), (0, 10)], [0]),
    "flights without length do not overlap each other": ([(4, 4), (4, 4)], []),
    "times are swapped first": ([(10, 0), (5, 8)], [0]),
    "overlaps reach across years": ([(0, 20_000), (19_000, 19_001)], [0]),
}


def test_overlap_rule_rejects_expected_flights(spark):
    flights, expected = [], []
    for aircraft, (intervals, rejected_indices) in OVERLAP_CASES.items():
        expected += [
            (aircraft, len(flights) + index, len(flights) + index + 1)
            for index in rejected_indices
        ]
        flights += [
            flight(len(flights) + n, at(start), at(end), aircraft)
            for n, (start, end) in enumerate(intervals)
        ]
    rejected_df = overlap_reject_log(spark, sources(spark, flights=reversed(flights)))
    assert_same_rows(rejected_df.select("aircraft_id", "legid", "next_legid"), expected)
    assert len(stage_flights(spark, flights, "is_takeoff", drop_overlaps=False)) == len(
        flights
    )


def test_overlap_rule_ignores_cancelled_and_incomplete_flights(spark):
    flights = [
        flight(1, at(0), at(9)),
        flight(2, at(1), at(2), cancelled=True),
        flight(3, at(3), at(4), actualarrival=None),
    ]
    assert stage_flights(spark, flights, "is_takeoff") == {1: 1, 2: 0}
    assert stage_flights(
        spark, flights, "is_takeoff", drop_incomplete_flights=False
    ) == {1: 1, 2: 0, 3: 1}


@pytest.mark.parametrize(
    ("limit_delays", "delayed"), [(True, [0, 1, 1, 0]), (False, [0, 1, 1, 1])]
)
def test_delay_bounds_are_exclusive(spark, limit_delays, delayed):
    arrivals = [
        at(minutes=15),
        at(minutes=15, microseconds=1),
        at(6, microseconds=-1),
        at(6),
    ]
    flights = [
        flight(n, at(-1), arrival, f"A{n}", scheduledarrival=at())
        for n, arrival in enumerate(arrivals)
    ]
    assert stage_flights(
        spark, flights, "is_delayed", limit_delays=limit_delays
    ) == dict(enumerate(delayed))


def test_flight_month_is_derived_from_scheduled_departure(spark):
    assert stage_flights(
        spark,
        [flight(1, at(1), at(2), scheduleddeparture=at(minutes=-10))],
        "month_code",
    ) == {1: "2024-02"}


SPAN_CASES = {
    "no flights": ([], None),
    "only an incomplete flight": ([flight(1, at(0), at(1), actualarrival=None)], None),
    "cancelled at both ends": (
        [flight(n, at(24 * n), at(24 * n + 1), cancelled=True) for n in (0, 3)],
        (0, 3),
    ),
    "flown at both ends": (
        [flight(n, at(24 * n), at(24 * n + 1)) for n in (0, 2, 5)],
        (0, 5),
    ),
    "a later day takes the first": (
        [flight(1, at(0), at(60)), flight(2, at(50), at(99))],
        (2, 2),
    ),
    "a reversed flight takes the first": (
        [flight(1, at(0), at(60)), flight(2, at(99), at(50))],
        (2, 2),
    ),
    "another aircraft takes nothing": (
        [flight(1, at(0), at(60)), flight(2, at(50), at(99), "B")],
        (0, 2),
    ),
    "an earlier day takes the last": (
        [
            flight(1, at(96), at(99)),
            flight(2, at(97), at(98), scheduleddeparture=at(30)),
        ],
        (1, 1),
    ),
}


@pytest.mark.parametrize("case", SPAN_CASES)
def test_flight_span_returns_date_range_of_clean_flights(spark, case):
    flights, day_offsets = SPAN_CASES[case]
    expected = tuple(map(day, day_offsets)) if day_offsets else (None, None)
    assert reports.flight_span(sources(spark, flights=flights)["flights"]) == expected


def test_flight_span_cleans_only_boundary_days(spark, monkeypatch):
    input_row_counts = []

    def clean_flights_spy(flights, rules):
        input_row_counts.append(flights.count())
        return clean_flights(flights, rules)

    monkeypatch.setattr(reports, "clean_flights", clean_flights_spy)
    flights = [flight(n, at(days=n), at(1, days=n)) for n in range(100)]
    assert reports.flight_span(sources(spark, flights=flights)["flights"]) == (
        day(0),
        day(99),
    )
    assert input_row_counts == [2]


def test_booked_slot_durations_are_attributed_to_start_month(spark):
    slots = [slot(at(-12), at(36), True)] * 2 + [
        slot(at(-12), at(-18), None),
        slot(at(), at(24), False, None),
    ]
    monthly_df = stage_maintenance_days(spark, sources(spark, maintenance_slots=slots))
    assert collect_rows(monthly_df) == [("A", "2024-02", 3, 4, -0.25)]


def test_report_outcome_uses_first_matching_rule(spark):
    reports_by_outcome = {
        "kept": [
            report(day(2), 1, "PIREP"),
            report(day(2), 1, "PIREP"),
            report(day(4), 1, "odd"),
        ],
        "outside_flights": [report(day(1), 1, "PIREP"), report(day(5), None, "PIREP")],
        "no_reporter": [report(day(3), 1, None)],
        "unknown_aircraft": [
            report(day(n), n, "MAREP", registration)
            for n, registration in enumerate([None, "a", "A ", "B"])
        ],
    }
    tables = sources(
        spark,
        flights=[
            flight(1, at(48), at(49), "B"),
            flight(2, at(96), at(97), cancelled=True),
        ],
        postflight_reports=[
            row for rows in reports_by_outcome.values() for row in rows
        ],
        aircraft_lookup=[listed("A")],
    )
    expected = [
        ("2024-03", outcome, len(rows), day(2), day(4))
        for outcome, rows in reports_by_outcome.items()
    ]
    assert_same_rows(report_cleaning_summary(spark, tables), expected)
    assert_same_rows(
        unknown_aircraft_reject_log(spark, tables),
        [(1, None, 0), (1, "a", 1), (1, "A ", 2), (1, "B", 3)],
    )
