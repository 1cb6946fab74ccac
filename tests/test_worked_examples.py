"""Test jobs against hand-calculated results. Each job receives only the tables its output depends on."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from fleetledger.catalog import all_jobs
from fleetledger.plans.kpis.as_of import kpi_as_of_delivery
from fleetledger.plans.kpis.reports import kpi_reporting
from fleetledger.plans.loading.landing import warehouse_from_landing
from fleetledger.plans.loading.lookup_files import ingest_aircraft_csv
from fleetledger.warehouse.model import REJECTS_OVERLAP
from fleetledger.warehouse.store import Warehouse
from tests.building import (
    at,
    day,
    flight,
    make_file_lines,
    listed,
    report,
    slot,
    sources,
)
from tests.checking import assert_same_rows, collect_rows


def make_event(
    maintenance_id: int, kind: str | None, start: float, end: float, **overrides
) -> dict:
    defaults = {"aircraftregistration": "A", "airport": "QAA", "subsystem": "2100"}
    return {
        "maintenanceid": maintenance_id,
        "kind": kind,
        "starttime": at(start),
        "endtime": at(end),
        **defaults,
        **overrides,
    }


def make_interruption(
    maintenance_id: int, flight_id: str, departure: date | None, delay_code: str
) -> dict:
    return {
        "maintenanceid": maintenance_id,
        "flightid": flight_id,
        "departure": departure,
        "delaycode": delay_code,
    }


# After cleaning, aircraft A has 5 flight hours, 2 cycles and 3 reports; B has 5 flight hours, 1 cycle and 1 report.
# The raw sources also include an overlapping 2-hour flight for B and a report for A dated after the last flight.
TABLES = {
    "aircraft_lookup": [listed("A"), listed("B"), listed("C", "410", "Veltrane")],
    "flights": [
        flight(
            1,
            at(8),
            at(10),
            scheduledarrival=at(9.5),
            flightid="20240301-1",
            delaycode="41",
        ),
        flight(2, at(32), at(35), flightid="20240302-1"),
        flight(3, at(40), at(41), cancelled=True),
        flight(4, at(8), at(13), "B"),
        flight(5, at(7), at(9), "B"),
        flight(6, at(1), at(2), "GHOST"),
    ],
    "maintenance_slots": [slot(at(), at(48), True), slot(at(), at(24), False, "B")],
    "postflight_reports": [
        report(day(), 1, "MAREP"),
        report(day(1), 1, "MAREP"),
        report(day(), 2, "PIREP"),
        report(day(), 2, "PIREP", "B"),
        report(day(20), 2, "PIREP"),
    ],
    "maintenance_personnel": [{"reporteurid": 1, "airport": "QAB"}],
    "maintenance_events": [
        make_event(1, "Revision", -12, 36),
        make_event(2, "Maintenance", 0, 2, airport="QAB"),
        make_event(3, "Maintenance", 30, 60, subsystem="21"),
        make_event(3, None, 1, 1, airport=" "),
    ],
    "operation_interruptions": [
        make_interruption(1, "20240301-1", day(), "41"),
        make_interruption(2, "20240301-1", day(1), "4"),
        make_interruption(3, "20240302-1", None, "41"),
        make_interruption(4, "20240231-1", day(), "41"),
    ],
    "attachments": [
        {"filename": name, "maintenanceid": event_id}
        for name, event_id in zip("abbc", (1, 9, 9, None), strict=True)
    ],
    "work_packages": [],
    "work_orders": [{"workorderid": 1, "kind": "TechnicalLogBook", "melcategory": "E"}],
}

FLIGHT_TABLES = ["flights", "aircraft_lookup"]
SLOTS = ["maintenance_slots"]
REPORTS = ["postflight_reports"]
PERSONNEL = ["maintenance_personnel"]
EVENTS = ["maintenance_events"]
INTERRUPTIONS = ["operation_interruptions"]
MODEL = ("model", "Korvanth", "0880")
YEAR = ("Korvanth", "2024")
PERIODS = ("2024-03", "2024")

# Job name -> (input tables, expected rows). For rollups, only model-level rows are listed.
EXAMPLES = {
    "kpi_reporting": (FLIGHT_TABLES + SLOTS + REPORTS, [(*YEAR, 400, 133)]),
    "kpi_reporting_per_role": (
        FLIGHT_TABLES + SLOTS + REPORTS,
        [(*YEAR, "MAREP", 200, 67), (*YEAR, "PIREP", 200, 67)],
    ),
    "baseline_reporting": (FLIGHT_TABLES + REPORTS, [(*YEAR, 417, 125)]),
    "baseline_reporting_per_role": (
        FLIGHT_TABLES + REPORTS,
        [(*YEAR, "MAREP", 167, 50), (*YEAR, "PIREP", 250, 75)],
    ),
    "baseline_utilization": (
        FLIGHT_TABLES + SLOTS,
        [
            (*YEAR, 6, 2, 1, 0.5, 1.5, 363.5, 0, 0.01, 25, 25, 50, 3000),
            ("GHOST", "2024", 1, 1, 0, 0, 0, 365, 0, 0, 0, 0, 100, None),
        ],
    ),
    "usage_rollup_daily": (
        FLIGHT_TABLES,
        [(*MODEL, day(), 2, 7, 2, 3.5, 1), (*MODEL, day(1), 1, 3, 1, 3, 1)],
    ),
    "availability_rollup": (
        FLIGHT_TABLES + SLOTS,
        [
            (*MODEL, "2024-03", 1, 0.5, 1.5, 29.5, 0.01, 0.05),
            (*MODEL, "2024", 1, 0.5, 1.5, 363.5, 0, 0),
        ],
    ),
    "dispatch_reliability_rollup": (
        FLIGHT_TABLES,
        [(*MODEL, period, 33.33, 33.33, 33.33, 3000) for period in PERIODS],
    ),
    "report_rate_rollup": (
        FLIGHT_TABLES + REPORTS,
        [(*MODEL, period, 400, 133, *[200, 67] * 2) for period in PERIODS],
    ),
    "maintenance_report_rate_by_airport": (
        FLIGHT_TABLES + REPORTS + PERSONNEL,
        [(*MODEL, "QAB", 2, 200, 67)],
    ),
    "load_fact_logbook": (
        FLIGHT_TABLES + REPORTS,
        [("A", "2024-03", 1, 2), ("A", "2024-03", 2, 1), ("B", "2024-03", 2, 1)],
    ),
    "warehouse_from_landing": (
        FLIGHT_TABLES + SLOTS + REPORTS + PERSONNEL,
        [
            ("A", "2024-03", "Korvanth", "0880", 5, 2, 2, 0, 1, 1, 30, 2, 3, 2, 1),
            ("B", "2024-03", "Korvanth", "0880", 5, 1, 0, 1, 0, 0, 0, 1, 1, 0, 0),
        ],
    ),
    "stage_flight_days": (
        ["flights"],
        [
            ("A", day(), 2, 1, 0, 1, 30),
            ("A", day(1), 3, 1, 1, 0, 0),
            ("B", day(), 5, 1, 0, 0, 0),
        ]
        + [("GHOST", day(), 1, 1, 0, 0, 0)],
    ),
    "stage_logbook_counts": (
        FLIGHT_TABLES + REPORTS,
        [
            ("A", "2024-03", 1, "MAREP", 2),
            ("A", "2024-03", 2, "PIREP", 1),
            ("B", "2024-03", 2, "PIREP", 1),
        ],
    ),
    "fleet_roster": (
        ["aircraft_lookup"],
        [
            ("Korvanth", "A", "0880", 2, 1),
            ("Korvanth", "B", "0880", 2, 1),
            ("Veltrane", "C", "410", 1, 1),
        ],
    ),
    "audit_fleet_coverage": (
        FLIGHT_TABLES + SLOTS,
        [("GHOST", "unlisted", 1, 0, day(), day()), ("C", "idle", 0, 0, None, None)],
    ),
    "reconcile_slots_with_events": (
        SLOTS + EVENTS,
        [
            ("A", "2024-02", 0, 0, 0.5),
            ("A", "2024-03", 2, 0, 0.5),
            ("B", "2024-03", 0, 1, 0),
        ],
    ),
    "audit_source_identifiers": (
        [*EVENTS, *INTERRUPTIONS, "attachments", "work_packages", "work_orders"],
        [("maintenance_events", "3", 2, 2), ("attachments", "b", 2, 1)],
    ),
    "audit_orphan_attachments": (
        [*EVENTS, "attachments"],
        [("b", 9, "unknown_event", 2), ("c", None, "no_reference", 1)],
    ),
    "audit_code_domains": (
        [*EVENTS, *INTERRUPTIONS, *REPORTS, "work_orders"],
        [
            ("subsystem", "21", 1, 4),
            ("delaycode", "4", 1, 4),
            ("melcategory", "E", 1, 1),
            ("airport", " ", 1, 4),
        ],
    ),
    "audit_interruption_dates": (
        INTERRUPTIONS,
        [
            (2, "20240301-1", day(1), day(), "date_differs"),
            (3, "20240302-1", None, day(1), "no_departure"),
            (4, "20240231-1", day(), None, "unreadable_flightid"),
        ],
    ),
    "audit_interruption_flights": (
        [*INTERRUPTIONS, "flights"],
        [
            (2, "20240301-1", "4", 1, "code_differs"),
            (3, "20240302-1", "41", 1, "flight_not_delayed"),
            (4, "20240231-1", "41", 0, "flight_missing"),
        ],
    ),
    "audit_revision_containment": (
        EVENTS,
        [(2, "A", at(0), True, True, False), (3, "A", at(30), False, False, True)],
    ),
    "audit_event_durations": (
        EVENTS,
        [(3, "Maintenance", 1800, "too_long"), (3, None, 0, "unknown_kind")],
    ),
}


def run(spark, name: str, tables: list[str]):
    return all_jobs()[name](
        spark, sources(spark, **{table: TABLES[table] for table in tables})
    )


def cast_numbers_to_float(rows: list[tuple]) -> list[tuple]:
    return [
        tuple(
            float(value) if isinstance(value, int | Decimal) else value for value in row
        )
        for row in rows
    ]


@pytest.fixture(scope="module")
def results(spark):
    """Run the jobs concurrently, since running them sequentially would leave most cores idle."""

    def collect_job_rows(name: str) -> list[tuple]:
        result_df = run(spark, name, EXAMPLES[name][0])
        return collect_rows(
            result_df.filter("entity_level = 'model'")
            if "entity_level" in result_df.columns
            else result_df
        )

    with ThreadPoolExecutor(8) as pool:
        yield {name: pool.submit(collect_job_rows, name) for name in EXAMPLES}


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    assert_same_rows(
        cast_numbers_to_float(results[name].result()),
        cast_numbers_to_float(EXAMPLES[name][1]),
    )


def test_reconciliations_require_only_compared_tables(spark):
    assert run(spark, "reconcile_daily_with_monthly", FLIGHT_TABLES).collect()
    assert run(
        spark, "compare_warehouse_with_sources", FLIGHT_TABLES + SLOTS + REPORTS
    ).collect()


def test_overlap_rule_rejects_one_of_two_overlapping_flights(spark):
    losses_df = run(spark, "overlap_losses_by_aircraft", ["flights"])
    losses_df = losses_df.select(
        "aircraft_id", "overlapped", "overlapped_hours", "conflict_share"
    )
    assert collect_rows(losses_df) == [("B", 1, 2, 0.5)]


def test_warehouse_from_landing_breaks_ties_without_leg_ids_and_supports_kpi_jobs(
    spark, output
):
    tied_flights = [
        flight(leg_id, at(8), at(arrival_hour), "B")
        for leg_id, arrival_hour in ((0, 13), (9, 12))
    ]
    tables = sources(spark, **(TABLES | {"flights": TABLES["flights"] + tied_flights}))
    assert collect_rows(
        warehouse_from_landing(spark, tables, output).select("flight_hours")
    ) == [(5,), (5,)]
    assert (
        Warehouse.open(spark, f"{output}/warehouse").read(REJECTS_OVERLAP).count() == 3
    )
    assert collect_rows(kpi_reporting(spark, {}, warehouse=f"{output}/warehouse")) == [
        (*YEAR, 400, 133)
    ]


def test_kpis_use_model_and_airport_as_of_month_end(spark):
    lookup_lines = make_file_lines(
        "aircraft", day(30), ["B,S/2,999,Korvanth", "B,S/2,520,Korvanth"]
    )
    lookup_lines += make_file_lines(
        "aircraft", day(31), ["A,S/1,999,Korvanth"], first_id=10
    )
    lookup_lines += make_file_lines(
        "personnel", day(-60), ["1,QAA"], first_id=20
    ) + make_file_lines("personnel", day(31), ["1,QAB"], 30)
    tables = {table: TABLES[table] for table in FLIGHT_TABLES + SLOTS + REPORTS}
    rows = kpi_as_of_delivery(
        spark, sources(spark, lookup_lines=lookup_lines, **tables)
    ).collect()
    kpi_values = {(row.model, row.airport_code, row.kpi): row.kpi_value for row in rows}
    assert len(rows) == len(kpi_values) == 2 * 18 + 2
    assert [
        kpi_values["0880", None, name] for name in ("fh", "adis", "add", "rrh", "prrc")
    ] == [5, 363, 3000, 600, 50]
    assert [
        kpi_values["520", None, name]
        for name in ("takeoff", "adosu", "add", "rrh", "mrrh")
    ] == [1, 1, None, 200, 0]
    assert (kpi_values["0880", "QAA", "mrrh"], kpi_values["0880", "QAA", "mrrc"]) == (
        400,
        100,
    )


def test_invalid_aircraft_lines_are_quarantined_verbatim(spark, output):
    # The invalid lines are synthetic test data.
    lookup_lines = make_file_lines(
        "aircraft",
        day(),
        ["A,S/1,410,Korvanth", "B;S/2;410;Korvanth\r", "C,,410,Korvanth"],
    )
    ingest_aircraft_csv(spark, sources(spark, lookup_lines=lookup_lines), output)
    quarantined = (
        pq.read_table(f"{output}/aircraft_quarantine").sort_by("lineno").to_pydict()
    )
    assert quarantined["status"] == ["malformed", "incomplete"]
    assert quarantined["linetext"] == [line["linetext"] for line in lookup_lines[2:]]
