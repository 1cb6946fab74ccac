"""Warehouse load tests using a dataset small enough to specify every expected table by hand."""

import dataclasses
import shutil
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from fleetledger.catalog import all_jobs
from fleetledger.cleaning.rules import NO_RULES, CleaningRules
from fleetledger.cli import main
from fleetledger.operators.integrity import IntegrityError
from fleetledger.plans.kpis.yardsticks import (
    baseline_reporting_per_role,
    parity_without_cleaning,
)
from fleetledger.plans.quality.load_audits import (
    audit_warehouse_keys,
    audit_warehouse_references,
)
from fleetledger.warehouse import builders, kpis, model, reconcile
from fleetledger.warehouse.audit import find_constraint_violations
from fleetledger.warehouse.load import load_warehouse
from fleetledger.warehouse.store import Warehouse, WarehouseNotReady
from tests.building import at, day, flight, listed, report, slot, sources, write_sources
from tests.checking import assert_same_rows, collect_rows

VALID_TABLES = {
    "aircraft_lookup": [listed("A"), listed("B", "410", "Veltrane")],
    "flights": [
        flight(
            1, at(8), at(9, seconds=18), scheduledarrival=at(8, minutes=39, seconds=48)
        ),
        flight(2, at(32), at(33, seconds=18)),
        flight(3, at(days=-70), at(1, days=-70), cancelled=True),
    ],
    "maintenance_slots": [
        slot(at(days=20), at(12, days=40), True),
        slot(at(), at(6), None, "B"),
    ],
    "postflight_reports": [
        report(day(), 1, "MAREP"),
        report(day(1), 1, "MAREP"),
        report(day(), 2, "PIREP", "B"),
    ],
    "maintenance_personnel": [
        {"reporteurid": 1, "airport": "QAB"},
        {"reporteurid": 9, "airport": "QAC"},
    ],
}

INVALID_ROWS_BY_CASE = {
    "overlap": {"flights": [flight(4, at(7), at(8.5))]},
    "unknown aircraft in a report": {
        "postflight_reports": [report(day(), 3, "PIREP", "a")]
    },
    "incomplete flight": {"flights": [flight(5, at(12), at(13), actualdeparture=None)]},
    "unlisted aircraft": {"flights": [flight(6, at(1), at(2), "GHOST")]},
    "slot in a month without flights": {
        "maintenance_slots": [slot(at(days=100), at(days=101), True)]
    },
    "report in a month without flights": {
        "postflight_reports": [report(day(-5), 2, "PIREP")]
    },
    "second class": {"postflight_reports": [report(day(), 1, "PIREP")]},
    "second airport": {"maintenance_personnel": [{"reporteurid": 1, "airport": "QAA"}]},
}

ZERO = Decimal("0.00")

EXPECTED_TABLES = {
    model.DIM_AIRCRAFT: [("A", "0880", "Korvanth"), ("B", "410", "Veltrane")],
    model.DIM_MONTH: [("2023-12", 2023), ("2024-03", 2024)],
    model.DIM_DATE: [(day(-70), "2023-12"), (day(), "2024-03"), (day(1), "2024-03")],
    model.DIM_REPORTEUR: [(1, "MAREP", "QAA"), (2, "PIREP", "")],
    model.FACT_FLIGHT_DAILY: [
        ("A", day(-70), ZERO, 0),
        ("A", day(), Decimal("1.01"), 1),
        ("A", day(1), Decimal("1.01"), 1),
    ],
    model.FACT_FLIGHT_MONTHLY: [
        ("A", "2023-12", ZERO, 0, ZERO, ZERO, 0, 1, 0),
        ("A", "2024-03", Decimal("2.01"), 2, Decimal("20.50"), ZERO, 1, 0, 20),
        ("B", "2024-03", ZERO, 0, ZERO, Decimal("0.25"), 0, 0, 0),
    ],
    model.FACT_LOGBOOK: [("A", "2024-03", 1, 3), ("B", "2024-03", 2, 1)],
    model.REJECTS_OVERLAP: [(4, "A", at(7), 1, at(8))],
    model.REJECTS_AIRCRAFT: [(1, "a", 3)],
}


def with_invalid_rows(*cases: str) -> dict[str, list[dict]]:
    invalid_rows = {
        table: [
            row for name in cases for row in INVALID_ROWS_BY_CASE[name].get(table, [])
        ]
        for table in VALID_TABLES
    }
    return {table: rows + invalid_rows[table] for table, rows in VALID_TABLES.items()}


@pytest.fixture(scope="module")
def flawed_dir(tmp_path_factory) -> Path:
    return write_sources(
        tmp_path_factory.mktemp("flawed"), with_invalid_rows(*INVALID_ROWS_BY_CASE)
    )


@pytest.fixture(scope="module")
def warehouse(spark, flawed_dir, tmp_path_factory) -> Warehouse:
    return Warehouse.open(
        spark,
        load_warehouse(spark, flawed_dir, tmp_path_factory.mktemp("warehouse")).path,
    )


@pytest.mark.parametrize("table", EXPECTED_TABLES, ids=lambda table: table.name)
def test_table_has_expected_schema_and_rows(warehouse, table):
    assert dict(warehouse.read(table).dtypes) == table.columns
    assert_same_rows(warehouse.read(table), EXPECTED_TABLES[table])


def test_invalid_rows_are_quarantined(warehouse):
    def get_quarantined(name: str, *columns: str) -> set[tuple]:
        return set(collect_rows(warehouse.quarantined(name).select(*columns)))

    assert get_quarantined("incomplete_flights", "legid") == {(5,)}
    assert get_quarantined(
        "reporter_conflicts", "reporteur_id", "several_classes", "several_airports"
    ) == {(1, True, True)}
    assert get_quarantined("fact_flight_daily", "aircraft_id", "aircraft_id_found") == {
        ("GHOST", False)
    }
    assert get_quarantined("fact_flight_monthly", "aircraft_id", "month_code") == {
        ("GHOST", "2024-03"),
        ("A", "2024-06"),
    }
    assert get_quarantined("fact_logbook", "month_code", "month_code_found") == {
        ("2024-02", False)
    }


def test_interrupted_load_blocks_reads_until_rerun_completes(
    spark, awkward_dir, flawed_dir, output, monkeypatch
):
    original_replace = Warehouse.replace

    def fail_on_logbook(self, table, rows):
        if table is model.FACT_LOGBOOK:
            raise InterruptedError
        original_replace(self, table, rows)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "replace", fail_on_logbook)
        load_warehouse(spark, awkward_dir, output)
    load_warehouse(spark, flawed_dir, output, [model.DIM_AIRCRAFT])
    with pytest.raises(WarehouseNotReady, match="fact_logbook .* unfinished"):
        Warehouse.open(spark, output)
    load_warehouse(spark, flawed_dir, output)
    for table, rows in EXPECTED_TABLES.items():
        assert_same_rows(Warehouse.open(spark, output).read(table), rows)


@pytest.mark.parametrize(
    ("flaw", "table", "named"),
    [
        ("incomplete flight", model.DIM_DATE, "legid=5"),
        ("unlisted aircraft", model.FACT_FLIGHT_DAILY, "missing_value='GHOST'"),
        (
            "slot in a month without flights",
            model.FACT_FLIGHT_MONTHLY,
            "missing_value='2024-06'",
        ),
        ("second class", model.DIM_REPORTEUR, "reporteur_id=1"),
        ("second airport", model.DIM_REPORTEUR, "reporteur_id=1"),
    ],
)
def test_strict_load_fails_before_overwriting_tables(spark, output, flaw, table, named):
    with pytest.raises(IntegrityError, match=named):
        load_warehouse(
            spark,
            sources(spark, **with_invalid_rows(flaw)),
            output,
            [table],
            strict=True,
        )
    assert {path.name for path in Path(output).glob("*")} <= {"staging"}


def test_strict_load_allows_issues_fixed_by_cleaning_rules(spark):
    loaded = load_warehouse(
        spark,
        sources(spark, **with_invalid_rows("overlap", "unknown aircraft in a report")),
        strict=True,
    )
    assert_same_rows(
        loaded.read(model.FACT_FLIGHT_DAILY), EXPECTED_TABLES[model.FACT_FLIGHT_DAILY]
    )


def test_cleaning_rules_can_be_disabled_unless_required_by_keys(spark, flawed_dir):
    lenient_rules = CleaningRules(drop_overlaps=False, drop_incomplete_flights=False)
    loaded = load_warehouse(
        spark, flawed_dir, tables=[model.FACT_FLIGHT_MONTHLY], rules=lenient_rules
    )
    assert loaded.read(model.REJECTS_OVERLAP).isEmpty()
    totals = loaded.read(model.FACT_FLIGHT_MONTHLY).selectExpr(
        "sum(flight_hours)", "sum(flight_cycles)"
    )
    assert collect_rows(totals) == [(Decimal("3.51"), 4)]
    with pytest.raises(IntegrityError, match="require_reporter"):
        load_warehouse(spark, flawed_dir, rules=CleaningRules(require_reporter=False))


@pytest.mark.parametrize("registration", ["A", None])
def test_duplicate_or_null_registration_always_fails_load(spark, registration):
    lookup = sources(spark, aircraft_lookup=[listed("A"), listed(registration)])
    with pytest.raises(IntegrityError, match="aircraft lookup"):
        load_warehouse(spark, lookup, tables=[model.DIM_AIRCRAFT])


@pytest.mark.parametrize(
    ("audit", "named"),
    [(audit_warehouse_keys, "reporteur_id=1"), (audit_warehouse_references, "GHOST")],
)
def test_strict_audit_errors_include_offending_values(spark, flawed_dir, audit, named):
    with pytest.raises(IntegrityError, match=named):
        audit(spark, flawed_dir, strict=True)


def test_post_write_constraint_violation_fails_load_and_blocks_reads(
    spark, flawed_dir, output, monkeypatch
):
    original_daily_fact = builders.daily_fact
    monkeypatch.setattr(
        builders,
        "daily_fact",
        lambda daily_df: original_daily_fact(daily_df.union(daily_df)),
    )
    with pytest.raises(
        IntegrityError, match="(?s)fact_flight_daily breaks.*repeated key"
    ):
        load_warehouse(spark, flawed_dir, output, [model.FACT_FLIGHT_DAILY])
    with pytest.raises(WarehouseNotReady):
        Warehouse.open(spark, output)


def test_detects_constraint_violations_in_stored_tables(warehouse):
    corrupted_tables = {
        model.DIM_DATE: warehouse.read(model.DIM_DATE)
        .filter("day(date_code) != 2")
        .replace("2023-12", None),
        model.DIM_REPORTEUR: warehouse.read(model.DIM_REPORTEUR).replace(2, 1),
    }
    assert_same_rows(
        find_constraint_violations(
            lambda table: corrupted_tables.get(table, warehouse.read(table))
        ),
        [
            ("dim_date", "null in a required column", '{"date_code":"2023-12-22"}', 1),
            ("dim_date", "unknown month_code", None, 1),
            ("dim_reporteur", "repeated key", '{"reporteur_id":1}', 2),
            ("fact_flight_daily", "unknown date_code", "2024-03-02", 1),
            ("fact_logbook", "unknown reporteur_id", "2", 1),
        ],
    )


def test_parity_check_detects_mismatch_between_facts_and_sources(
    spark, flawed_dir, monkeypatch
):
    monkeypatch.setattr(
        reconcile, "NO_RULES", dataclasses.replace(NO_RULES, drop_overlaps=True)
    )
    mismatches = parity_without_cleaning(spark, flawed_dir).filter("NOT agrees")
    assert_same_rows(
        mismatches.select("measure", "warehouse_value", "source_value"),
        [("cycles", 3.0, 4.0), ("hours", 2.01, 3.51)],
    )


def test_usage_can_be_filtered_by_level_period_and_year(spark, warehouse):
    usage = kpis.usage(
        Warehouse.open(spark, warehouse.path, years=[2024]),
        levels=["model"],
        periods=["year"],
    )
    expected = [("0880", "2024", Decimal("2.01")), ("410", "2024", ZERO)]
    assert_same_rows(usage.select("entity", "period", "fh"), expected)


def test_kpi_results_are_sorted(spark, warehouse, awkward_dir):
    for result in (
        kpis.utilization(warehouse),
        baseline_reporting_per_role(spark, awkward_dir),
    ):
        num_key_columns = 3 if "role" in result.columns else 2
        sort_keys = [
            [(value is None, value) for value in row[:num_key_columns]]
            for row in result.collect()
        ]
        assert len(sort_keys) > 2 and sort_keys == sorted(sort_keys)


def test_cli_queries_and_audits_warehouse(warehouse, output, capsys):
    assert (
        main(
            [
                "query",
                "utilization",
                "--warehouse",
                warehouse.path,
                "--years",
                "2024",
                "--csv",
                output,
            ]
        )
        == 0
    )
    csv_lines = [
        line
        for path in sorted(Path(output).glob("*.csv"))
        for line in path.read_text().splitlines()
    ]
    assert (
        csv_lines[1]
        == "Korvanth,2024,2.01,2.00,20.50,0.00,20.50,344.50,0.00,0.01,50.0000,0.0000,50.00,2000.00"
    )
    total_query = "SELECT 'entries: ' || sum(logbook_entries) FROM fact_logbook"
    assert main(["sql", total_query, "--warehouse", warehouse.path]) == 0
    assert main(["audit", "--warehouse", warehouse.path]) == 0
    assert "entries: 4" in capsys.readouterr().out


def test_compare_benchmarks_six_queries_without_modifying_warehouse(
    spark, warehouse, flawed_dir, output
):
    files_before = sorted(Path(warehouse.path).rglob("*"))
    assert (
        main(
            [
                "compare",
                "--sources",
                str(flawed_dir),
                "--warehouse",
                warehouse.path,
                "--output",
                output,
            ]
        )
        == 0
    )
    timings = spark.read.parquet(f"{output}/timings").filter("seconds > 0")
    assert timings.select("query_name", "side").distinct().count() == 6
    assert sorted(Path(warehouse.path).rglob("*")) == files_before


@pytest.mark.parametrize(
    "name", [name for name in all_jobs() if name.startswith("load_")]
)
def test_single_table_load_from_changed_sources_blocks_inconsistent_reads(
    spark, warehouse, output, name
):
    shutil.copytree(warehouse.path, output)
    changed_tables = {
        **VALID_TABLES,
        "aircraft_lookup": [listed("A")],
        "flights": [flight(1, at(days=200), at(1, days=200))],
        "postflight_reports": [report(day(200), 5, "PIREP")],
    }
    all_jobs()[name](spark, sources(spark, **changed_tables), output)
    with pytest.raises(WarehouseNotReady):
        Warehouse.open(spark, output)


def test_logbook_only_load_preserves_airports_and_keeps_warehouse_readable(
    spark, warehouse, output
):
    shutil.copytree(warehouse.path, output)
    tables = {
        name: rows
        for name, rows in with_invalid_rows(*INVALID_ROWS_BY_CASE).items()
        if name != "maintenance_personnel"
    }
    all_jobs()["load_fact_logbook"](spark, sources(spark, **tables), output)
    reopened = Warehouse.open(spark, output)
    assert_same_rows(
        reopened.read(model.DIM_REPORTEUR), EXPECTED_TABLES[model.DIM_REPORTEUR]
    )
    assert find_constraint_violations(reopened.read).isEmpty()


def test_aggregate_overflow_is_reported_before_overwriting_tables(spark, output):
    overflow_tables = {
        **VALID_TABLES,
        "maintenance_slots": [slot(at(), datetime(9999, 12, 31), True)] * 40,
    }
    with pytest.raises(
        IntegrityError, match="(?s)too large.*'2024-03', aircraft_id='A'"
    ):
        load_warehouse(spark, sources(spark, **overflow_tables), output)
    assert {path.name for path in Path(output).glob("*")} == {"staging"}
