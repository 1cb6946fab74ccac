"""Boundary value tests: check each job against hand-computed results for rows on either side of its thresholds."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pytest

from fleetledger.catalog import all_jobs
from tests.building import at, day, flight, listed, report, slot, sources
from tests.checking import assert_same_rows, collect_rows

MANUFACTURER_MODEL = ("Korvanth", "0880")
FLEET = [listed("A"), listed("B"), listed("C", "410", "Veltrane")]
OUT, BACK = (
    {"departureairport": origin, "arrivalairport": dest}
    for origin, dest in (("QAA", "QAB"), ("QAB", "QAA"))
)
SAME_AIRPORT_ROUTE = {"departureairport": "QAA", "arrivalairport": "QAA"}
LAST_YEAR = -24 * 366


def late(
    legid: int, hour: float, minutes: float, aircraft: str = "A", **overrides
) -> dict:
    """Build a flight scheduled for one hour that departs on time and arrives `minutes` minutes late."""
    return flight(
        legid,
        at(hour),
        at(hour + 1, minutes=minutes),
        aircraft,
        scheduledarrival=at(hour + 1),
        **overrides,
    )


def cancelled(legid: int, aircraft: str = "A", **overrides) -> dict:
    return flight(legid, at(), at(1), aircraft, cancelled=True, **overrides)


def make_work_order(
    order_id: int,
    reporting_date: date | None = None,
    done: date | None = None,
    **overrides,
) -> dict:
    defaults = {
        "aircraftregistration": "A",
        "kind": "TechnicalLogBook",
        "melcategory": "A",
    }
    return {
        "workorderid": order_id,
        "reportingdate": reporting_date,
        "executiondate": done,
        **defaults,
        **overrides,
    }


def parse_decimals(text: str) -> list[Decimal | None]:
    return [None if token == "-" else Decimal(token) for token in text.split()]


# Maps each job name to (input tables, expected rows). `aircraft_lookup` defaults to FLEET unless overridden.
CASES = {
    "kpi_utilization": (
        {
            "flights": [
                late(1, 0, 15),
                late(2, 10, 16.5),
                late(3, 20, 360),
                cancelled(4),
                cancelled(5, "C"),
            ],
            "maintenance_slots": [
                slot(at(), at(36), True, "B"),
                slot(at(), at(6), None, "B"),
            ],
        },
        [
            (
                "Korvanth",
                "2024",
                *parse_decimals(
                    "4.77 1.5 0.75 0.13 0.88 364.12 0 0 33.33 33.33 33.33 1600"
                ),
            ),
            ("Veltrane", "2024", *parse_decimals("0 0 0 0 0 365 0 0 - - - -")),
        ],
    ),
    "kpi_change_drivers": (
        {
            "aircraft_lookup": [
                listed("A"),
                listed("OLD", "410"),
                listed("NEW", "520"),
                FLEET[2],
            ],
            "flights": [
                *(late(legid, LAST_YEAR + 5 * legid, 20 * legid) for legid in range(2)),
                *(
                    late(legid, LAST_YEAR + 5 * legid, 0, "OLD")
                    for legid in range(2, 4)
                ),
                *(late(legid, 5 * legid, 20) for legid in range(4, 7)),
                *(late(7, 0, 0, "NEW"), cancelled(8, "NEW"), late(9, 0, 0, "C")),
            ],
            "postflight_reports": [report(day(), 1, "PIREP")] * 3,
        },
        [
            (*MANUFACTURER_MODEL, "2024", "dyr", 100.0, 50.0, 0.75, 0.5, 31.25, 18.75),
            (*MANUFACTURER_MODEL, "2024", "cnr", 0.0, 0.0, 0.75, 0.5, 0.0, 0.0),
            (*MANUFACTURER_MODEL, "2024", "rrc", 100.0, 0.0, 0.75, 0.5, 62.5, 12.5),
            *(
                ("Korvanth", "410", "2024", kpi, None, 0.0, 0.0, 0.5, 0.0, 0.0)
                for kpi in ("dyr", "cnr", "rrc")
            ),
            *(
                ("Korvanth", "520", "2024", kpi, 0.0, None, 0.25, 0.0, 0.0, 0.0)
                for kpi in ("dyr", "rrc")
            ),
            ("Korvanth", "520", "2024", "cnr", 100.0, None, 0.25, 0.0, 0.0, 25.0),
        ],
    ),
    "usage_rollup_month_year": (
        {
            "flights": [late(1, -24, 0.3), late(2, 0, 60)],
            "maintenance_slots": [
                slot(at(), at(1), True, "B"),
                slot(at(days=70), at(days=71), True, "B"),
            ],
        },
        [
            (
                "aircraft",
                "Korvanth",
                "A",
                "2024-02",
                1,
                *parse_decimals("1.01 1 1.01 1"),
            ),
            ("aircraft", "Korvanth", "A", "2024-03", 1, *parse_decimals("2 1 2 1")),
            ("aircraft", "Korvanth", "A", "2024", 1, *parse_decimals("3.01 2 3.01 2")),
            *(
                ("aircraft", "Korvanth", "B", period, 1, 0, 0, 0, 0)
                for period in ("2024-03", "2024")
            ),
            *(
                (level, "Korvanth", entity, period, *parse_decimals(metrics))
                for level, entity in (("model", "0880"), ("manufacturer", "Korvanth"))
                for period, metrics in zip(
                    ("2024-02", "2024-03", "2024"),
                    ("1 1.01 1 1.01 1", "2 2 1 1 0.5", "2 3.01 2 1.51 1"),
                    strict=True,
                )
            ),
        ],
    ),
    "flight_cleaning_summary": (
        {
            "flights": [
                *(
                    flight(1, at(2), at(0)),
                    flight(2, at(1), at(3)),
                    flight(3, at(3), at(4)),
                ),
                *(
                    late(4, 10, 360),
                    late(5, 20, 359),
                    cancelled(6),
                    late(7, 0, 0) | {"actualarrival": None},
                ),
            ]
        },
        [("2024-03", 7, 1, 1, 1, 4, 1, 1, 2.0, 11 + 359 / 60)],
    ),
    "audit_reporter_roles": (
        {
            "maintenance_personnel": [{"reporteurid": 1}] * 2,
            "postflight_reports": [
                *(
                    report(day(), 1, "MAREP"),
                    report(day(2), 1, "marep"),
                    report(day(5), 1, None),
                ),
                *(
                    report(None, 2, "MAREP"),
                    report(day(), 3, "PIREP"),
                    report(day(), None, "MAREP"),
                ),
            ],
        },
        [(1, "MAREP", 3, 2, day(2), day(5)), (2, "PIREP", 1, 1, None, None)],
    ),
    "late_entry_profile": (
        {
            "flights": [
                *(late(legid, 0, 0) for legid in range(99)),
                late(99, 0, 0, recordedat=at(days=31)),
            ],
            "maintenance_slots": [slot(at(), at(1), True) | {"recordedat": at(-1)}],
            "postflight_reports": [
                report(day(-1), 1, "PIREP"),
                report(None, 1, "PIREP"),
            ],
        },
        [
            ("flights", "2024-03", 100, 1, 0, 31),
            ("maintenance_slots", "2024-03", 1, 0, -1, -1),
            ("postflight_reports", "2024-02", 1, 1, 1, 1),
        ],
    ),
    "approx_busiest_routes": (
        {
            "flights": [
                late(0, 0, 0, **route)
                for route in [OUT] * 992 + [BACK] * 5 + [SAME_AIRPORT_ROUTE] * 3 + [{}]
            ]
            + [cancelled(1, **SAME_AIRPORT_ROUTE)] * 9
        },
        [("QAA", "QAB", 992, 1000), ("QAB", "QAA", 5, 1000)],
    ),
    "delay_cause_pareto": (
        {
            "flights": [
                late(legid, 10 * legid, minutes, delaycode=code)
                for legid, (minutes, code) in enumerate(
                    [(30, "41"), (30, None), (20, "4"), (20, "41\n"), (15, "41")]
                )
            ]
        },
        [
            ("Korvanth", "2024", "invalid", 2, 40.0, 1, 0.4),
            ("Korvanth", "2024", "41", 1, 30.0, 2, 0.7),
            ("Korvanth", "2024", "none", 1, 30.0, 3, 1.0),
        ],
    ),
    "delay_hotspot_cube": (
        {
            "flights": [
                *(late(legid, 10 * legid, 20, "AB"[legid % 2]) for legid in range(4)),
                *(
                    late(4, -10, 30, "C"),
                    late(5, 50, 15),
                    late(6, 60, 360),
                    late(7, 0, 20, "GHOST"),
                ),
            ]
        },
        [
            (None, None, airport, cause, None, 5, 3, 110.0)
            for airport in (None, "")
            for cause in (None, "none")
        ],
    ),
    "route_punctuality": (
        {
            "flights": [
                *(
                    late(legid, 10 * legid, minutes, **OUT)
                    for legid, minutes in enumerate([-5, 15, 16, 400])
                ),
                *(cancelled(4, **OUT), cancelled(5, **BACK), late(6, 60, 0)),
            ]
        },
        [
            ("QAA", "QAB", "2024", 4, 1, 1, 15.0, 400.0),
            ("QAB", "QAA", "2024", 0, 1, 0, None, None),
        ],
    ),
    "delay_propagation_chains": (
        {"flights": [late(1, 0, 40), late(2, 2, 31), late(3, 4, 30), late(4, 6, 20)]},
        [(1, "A", 3, 2, 40.0, 61.0)],
    ),
    "usage_between_checks": (
        {
            "flights": [
                flight(1, at(0), at(1)),
                flight(2, at(10), at(12)),
                flight(3, at(19), at(22)),
            ],
            "maintenance_slots": [
                slot(at(hour), at(40), hour != 15) for hour in (10, 10, 15, 20, 30)
            ],
        },
        [
            ("A", at(10), None, 1, 1.0),
            ("A", at(20), at(10), 2, 5.0),
            ("A", at(30), at(20), 0, 0.0),
        ],
    ),
    "turnaround_times": (
        {
            "flights": [
                *(
                    late(legid, hour, 0, **SAME_AIRPORT_ROUTE)
                    for legid, hour in enumerate([0, 1.5, 8.5, 15.51])
                ),
                *(late(4, 17, 0, **BACK), late(5, 19, 0)),
            ]
        },
        [("QAA", *MANUFACTURER_MODEL, 2, 1, 195.0, 195.0)],
    ),
    "reports_with_last_flight": (
        {
            "flights": [flight(1, at(20), at(23)), flight(2, at(23.5), at(24))],
            "postflight_reports": [
                report(report_date, 1, "PIREP")
                for report_date in (day(-1), day(), day(), day(3), None)
            ],
        },
        [
            (1, "A", day(-1), None, None, None),
            (1, "A", day(), 1, at(23), 0),
            (1, "A", day(3), 2, at(24), 2),
        ],
    ),
    "repeat_defects": (
        {
            "postflight_reports": [
                report(
                    day(days),
                    7 if days else None,
                    "PIREP",
                    reportid=days,
                    subsystem=subsystem,
                )
                for days in (0, 10, 20, 31, 31, 32)
                for subsystem in ("2100", "21")
            ]
        },
        [("A", "2100", day(), day(20), 3, 1)],
    ),
    "report_rate_alerts": (
        {
            "flights": [
                flight(month, datetime(2024, month, 1), datetime(2024, month, 1, 1))
                for month in range(1, 9)
            ],
            "postflight_reports": [
                report(date(2024, month, 9), 1, "PIREP", reportid=report_id)
                for report_id, month in [*enumerate([*range(1, 9), 7])] * 2
            ],
        },
        [
            *(
                (*MANUFACTURER_MODEL, f"2024-0{month}", 1, 1, 100.0, None, False)
                for month in range(1, 7)
            ),
            (*MANUFACTURER_MODEL, "2024-07", 1, 2, 200.0, 100.0, True),
            (
                *MANUFACTURER_MODEL,
                "2024-08",
                1,
                1,
                100.0,
                800 / 7 + 200 / math.sqrt(7),
                False,
            ),
        ],
    ),
    "subsystem_interruption_impact": (
        {
            "maintenance_events": [
                {"maintenanceid": event_id, "subsystem": code}
                for event_id, code in enumerate(["2100", "2150", "21"])
            ],
            "operation_interruptions": [
                {"maintenanceid": int(event_id), "flightid": flight_id}
                for event_id, flight_id in ("0a", "1a", "0b", "2c", "0d")
            ],
            "flights": [
                *(
                    late(1, 0, 400, flightid="a", passengers=100),
                    cancelled(2, flightid="b"),
                ),
                *(
                    late(3, 0, 20, flightid="c", passengers=1),
                    late(4, 0, -5, flightid="d", passengers=7),
                ),
            ],
        },
        [(*MANUFACTURER_MODEL, "21", 3, 1, 107, 400.0)],
    ),
    "peak_aircraft_out_of_service": (
        {
            "maintenance_slots": [
                *(
                    slot(at(start), at(end), True)
                    for start, end in [(0, 12), (6, 12), (30, 31), (50, 50)]
                ),
                slot(at(12), at(48), False, "B"),
            ]
        },
        [("Korvanth", day(), 2, 1), ("Korvanth", day(1), 2, 2)],
    ),
    "unscheduled_survival_curve": (
        {
            "maintenance_slots": [
                *(
                    slot(at(days=days), at(days=days), days == 9)
                    for days in (0, 2, 2.5, 7, 9)
                ),
                *(slot(at(days=days), at(days=days), None, "B") for days in (0, 2)),
            ]
        },
        [(*MANUFACTURER_MODEL, 2, 4, 2, 0.5), (*MANUFACTURER_MODEL, 5, 2, 1, 0.25)],
    ),
    "repair_deadline_compliance": (
        {
            "work_orders": [
                *(
                    make_work_order(1, day(), day(3)),
                    make_work_order(1, day(), day(3)),
                    make_work_order(2, day(), day(4)),
                ),
                *(
                    make_work_order(3, date(2024, 12, 27)),
                    make_work_order(4, date(2024, 12, 28), date(2025, 1, 5)),
                ),
                *(
                    make_work_order(5, date(2025, 1, 1)),
                    make_work_order(6, day(), melcategory="a"),
                ),
            ]
        },
        [("A", "A", 1, 1, 1, 1, 1)],
    ),
    "work_order_backlog": (
        {
            "work_orders": [
                make_work_order(1, day(), day(2)),
                make_work_order(2, day()),
                make_work_order(3, day(2), day(2)),
                make_work_order(4, day(1), day()),
            ]
        },
        [
            ("Korvanth", day(), 2, 0, 2),
            ("Korvanth", day(1), 0, 0, 2),
            ("Korvanth", day(2), 1, 2, 1),
        ],
    ),
    "work_package_completion": (
        {
            "work_packages": [
                {
                    "workpackageid": package_id,
                    "executiondate": day(days),
                    "executionplace": place,
                }
                for package_id, days, place in [
                    (1, 0, "QAB"),
                    (1, 0, "QAA"),
                    (1, 40, "QAA"),
                    (2, 0, "QAA"),
                    (3, 0, "QAA"),
                ]
            ],
            "work_orders": [
                make_work_order(order_id, done=execution_date, workpackageid=package_id)
                for order_id, package_id, execution_date in [
                    (1, 1, None),
                    (1, 1, day()),
                    (2, 2, None),
                    (3, 2, day()),
                    (4, 9, None),
                ]
            ],
        },
        [("QAA", "2024-03", 3, 1, 1, 3, 1)],
    ),
    "work_order_origins": (
        {
            "work_orders": [
                make_work_order(order_id, followsorderid=parent_id)
                for order_id, parent_id in [
                    (1, 9),
                    (2, 1),
                    (3, 2),
                    (3, 0),
                    (4, 4),
                    (5, 4),
                ]
            ]
        },
        [
            (1, 1, 0, False),
            (2, 1, 1, False),
            (3, 1, 2, False),
            (4, None, None, True),
            (5, None, None, True),
        ],
    ),
    "frequent_chapter_sets": (
        {
            "work_orders": [
                make_work_order(1, workpackageid=package_id, subsystem=code)
                for package_id, codes in enumerate(
                    ["2100 3200 4900", "2100 2150 3200 4900", "2100 3200 49", "4900"]
                )
                for code in codes.split()
            ]
        },
        [("21,32", 2, 3, 0.75, 4 / 3)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Submit the selected jobs to a thread pool, since running them sequentially would leave most cores idle."""

    def run_job(name: str) -> list[tuple]:
        return collect_rows(
            all_jobs()[name](
                spark, sources(spark, **{"aircraft_lookup": FLEET} | CASES[name][0])
            )
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(8) as pool:
        yield {
            name: pool.submit(run_job, name)
            for name in (test.callspec.params["name"] for test in selected_tests)
        }


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), CASES[name][1])
