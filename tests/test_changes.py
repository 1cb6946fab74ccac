"""Tests for incrementally updated tables: reruns, replays, failure recovery and quarantined records."""

import csv
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fleetledger.operators.integrity import IntegrityError
from fleetledger.plans.changes.corrections import (
    merge_flight_corrections,
    restate_monthly_fact,
    get_measures_table,
)
from fleetledger.plans.changes.deliveries import upsert_aircraft_deliveries
from fleetledger.plans.changes.incremental import (
    IncrementalDailyFact,
    incremental_daily_fact_refresh,
    incremental_monthly_fact_refresh,
)
from fleetledger.plans.changes.recovery import recover_rejected_reports
from fleetledger.plans.kpis.reports import kpi_reporting_per_role
from fleetledger.plans.loading.lookup_files import ingest_personnel_csv
from fleetledger.plans.operations.utilization import year_over_year_usage
from fleetledger.storage.tables import KeyedTable
from fleetledger.warehouse.model import (
    DIM_MONTH,
    DIM_REPORTEUR,
    FACT_FLIGHT_MONTHLY,
    FACT_LOGBOOK,
)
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


def make_correction(
    changeid: int, hour: int, values: dict, deleted: bool = False
) -> dict:
    return {"changeid": changeid, "changedat": at(hour), "deleted": deleted, **values}


def test_late_arriving_flights_update_loaded_days_after_interrupted_run(
    spark, output, monkeypatch
):
    batch_2_ts, batch_3_ts = at(days=10), at(days=20)
    flights = [
        flight(1, at(23), at(26)),
        flight(2, at(50), at(52)),
        flight(3, at(74), at(75)),
        flight(4, at(25), at(26), recordedat=batch_2_ts),
        flight(5, at(51), at(53), recordedat=batch_2_ts),
        flight(6, at(76), at(77), recordedat=batch_3_ts),
    ]
    original_merge = KeyedTable.merge

    def refresh():
        tables = sources(spark, flights=flights, aircraft_lookup=[listed("A")])
        return incremental_daily_fact_refresh(
            spark, tables, output, cutoffs=[day(10), day(20)]
        )

    def fail_on_second_batch(self, batch, *changes, **options):
        if batch == 2:
            raise InterruptedError
        original_merge(self, batch, *changes, **options)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "merge", fail_on_second_batch)
        refresh()
    assert IncrementalDailyFact(spark, output).loaded_batches() == [1]

    # The first day loses its only flight; on the third, one flight replaces another without changing the totals.
    expected = [
        ("A", day(1), Decimal("1.00"), 1, 2),
        ("A", day(2), Decimal("2.00"), 1, 1),
    ]
    expected.append(("A", day(3), Decimal("2.00"), 2, 3))
    assert_same_rows(refresh(), expected)
    files_before_rerun = sorted(Path(output).rglob("*"))
    assert_same_rows(refresh(), expected)
    assert sorted(Path(output).rglob("*")) == files_before_rerun

    flights.append(flight(7, at(1), at(2), cancelled=True, recordedat=at(days=30)))
    assert_same_rows(refresh(), [*expected, ("A", day(0), Decimal("0.00"), 0, 3)])


def test_partial_batch_loads_match_single_run(spark, output):
    batch_2_ts = at(days=10)
    flights = [
        flight(1, at(1), at(3), recordedat=at(9)),
        flight(2, at(25), at(26), recordedat=at(9)),
        flight(3, at(49), at(50), recordedat=at(8)),
        flight(4, at(2), at(7), recordedat=batch_2_ts),
        flight(5, at(6), at(8), recordedat=batch_2_ts),
    ]
    for num_flights in (1, 4, 5):
        tables = sources(
            spark, flights=flights[:num_flights], aircraft_lookup=[listed("A")]
        )
        fact_df = incremental_daily_fact_refresh(
            spark, tables, output, cutoffs=[day(10), day(20)]
        )
    # Within the second batch, the first day goes from two hours to five and back, so there is no net change.
    assert_same_rows(
        fact_df,
        [
            ("A", day(n), Decimal(hours), 1, 1)
            for n, hours in enumerate(["2.00", "1.00", "1.00"])
        ],
    )


def test_monthly_facts_add_and_remove_slots_and_reports_as_flights_change(
    spark, output
):
    batch_2_ts = at(days=10)
    batch_3_ts = at(days=20)
    april_hour = 31 * 24
    february_hour = -2
    flights = [flight(1, at(february_hour), at(2)), flight(2, at(24), at(25))]
    flights += [
        flight(3, at(april_hour), at(april_hour + 1), recordedat=batch_2_ts),
        flight(4, at(1), at(3), recordedat=batch_3_ts),
    ]
    other_sources = {
        "maintenance_slots": [
            slot(at(april_hour), at(april_hour + 12), True, "B") | {"recordedat": at()}
        ],
        "postflight_reports": [
            report(day(-1), 1, "PIREP"),
            report(day(1), 2, "MAREP"),
            report(day(9), 3, "PIREP"),
        ],
        "aircraft_lookup": [listed("A"), listed("B")],
    }

    def refresh(num_flights: int) -> set[tuple]:
        tables = sources(spark, flights=flights[:num_flights], **other_sources)
        facts_df = incremental_monthly_fact_refresh(
            spark, tables, output, cutoffs=[day(10), day(20)]
        )
        measure_expr = "coalesce(flight_hours + adoss, logbook_entries)"
        return set(
            collect_rows(
                facts_df.selectExpr(
                    "aircraft_id",
                    "month_code",
                    "reporteur_id",
                    measure_expr,
                    "changed_in_batch",
                )
            )
        )

    february_rows = {("A", "2024-02", None, 4, 1), ("A", "2024-02", 1, 1, 1)}
    assert refresh(2) == february_rows | {
        ("A", "2024-03", None, 1, 1),
        ("A", "2024-03", 2, 1, 1),
    }
    april_rows = {("A", "2024-04", None, 1, 2), ("B", "2024-04", None, 0.5, 2)}
    assert refresh(4) == april_rows | {
        ("A", "2024-03", None, 3, 3),
        ("A", "2024-03", 2, 1, 1),
        ("A", "2024-03", 3, 1, 2),
    }
    # Dropping February's only flight also drops the only report from reporter 1.
    warehouse = Warehouse.open(spark, f"{output}/warehouse")
    assert_same_rows(warehouse.read(DIM_MONTH), [("2024-03", 2024), ("2024-04", 2024)])
    assert_same_rows(
        warehouse.read(DIM_REPORTEUR), [(2, "MAREP", ""), (3, "PIREP", "")]
    )


def _refresh_two_batches(spark, output):
    """Load two batches for the same month; the second adds a flight and a report from a new reporter."""
    batch_2_ts = at(days=10)
    tables = sources(
        spark,
        flights=[
            flight(1, at(1), at(2)),
            flight(2, at(3), at(4), recordedat=batch_2_ts),
        ],
        maintenance_slots=[],
        postflight_reports=[
            report(day(), 1, "PIREP"),
            report(day(), 2, "PIREP", recordedat=batch_2_ts),
        ],
        aircraft_lookup=[listed("A")],
    )
    return incremental_monthly_fact_refresh(spark, tables, output, cutoffs=[day(10)])


def test_batch_rewrites_only_changed_rows_after_one_fact_merge_fails(
    spark, output, monkeypatch
):
    original_merge = KeyedTable.merge

    def fail_monthly_fact_merge(self, batch, *changes, **options):
        if batch == 2 and self.path.endswith(FACT_FLIGHT_MONTHLY.name):
            raise InterruptedError
        original_merge(self, batch, *changes, **options)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "merge", fail_monthly_fact_merge)
        _refresh_two_batches(spark, output)
    facts_df = _refresh_two_batches(spark, output).select(
        "reporteur_id", "flight_cycles", "changed_in_batch"
    )
    assert set(collect_rows(facts_df)) == {(None, 2, 2), (1, None, 1), (2, None, 2)}
    assert pq.read_table(f"{output}/monthly_facts/fact_logbook/changes/batch-2")[
        "reporteur_id"
    ].to_pylist() == [2]


def test_batch_fails_when_referenced_reporter_is_missing_from_dimension(
    spark, output, monkeypatch
):
    original_replace = Warehouse.replace

    def replace_without_reporter(self, table, rows):
        original_replace(
            self,
            table,
            rows.filter("reporteur_id != 2") if table is DIM_REPORTEUR else rows,
        )

    monkeypatch.setattr(Warehouse, "replace", replace_without_reporter)
    with pytest.raises(IntegrityError, match="missing dimension rows after batch 2"):
        _refresh_two_batches(spark, output)


def test_restatement_after_appending_flights_matches_full_load(spark, output):
    flights = [
        flight(1, at(-1), at(1)),
        flight(2, at(5), at(7)),
        flight(3, at(0), at(1), "B"),
    ]
    corrections = [
        make_correction(1, 0, flight(2, at(5), at(7))),
        make_correction(2, 0, flight(3, at(0), at(2), "B")),
    ]
    all_flights = [
        *flights,
        flight(4, at(0), at(3)),
        flight(5, at(0), at(4), "C"),
        flight(6, at(8), at(9), "B"),
    ]
    for source_flights in (flights, all_flights):
        tables = sources(
            spark,
            flights=source_flights,
            flight_corrections=corrections,
            aircraft_lookup=map(listed, "ABC"),
        )
        changes_df = restate_monthly_fact(spark, tables, output)
    assert collect_rows(changes_df) == [("B", "2024-03", 2, 3, 2, 2, 0, 0)]
    # Aircraft A's only February flight is dropped because its new flight overlaps it.
    stored_rows = collect_rows(
        get_measures_table(spark, output)
        .read()
        .select("aircraft_id", "month_code", "flight_hours")
    )
    assert sorted(stored_rows) == [
        ("A", "2024-03", 5),
        ("B", "2024-03", 3),
        ("C", "2024-03", 4),
    ]


def test_recovers_only_reports_with_unambiguous_registration_typos(spark, output):
    raw_registrations = ["QA-ONE", "qa one", "QA-ONF", "QA-ONX", "QB-TWX", None]
    tables = sources(
        spark,
        flights=[flight(1, at(), at(1), "QA-ONE"), flight(2, at(), at(1), "QA-ONX")],
        postflight_reports=[
            report(day(), 7, "PIREP", registration)
            for registration in raw_registrations
        ],
        aircraft_lookup=map(listed, ["QA-ONE", "QB-TWO", "QB-TWA"]),
    )
    for _ in range(2):
        assert collect_rows(recover_rejected_reports(spark, tables, output)) == [
            ("QA-ONE", "2024-03", 7, 1, 3)
        ]
    recovered_warehouse = Warehouse.open(spark, f"{output}/recovered_logbook")
    assert collect_rows(recovered_warehouse.read(FACT_LOGBOOK)) == [
        ("QA-ONE", "2024-03", 7, 3)
    ]
    assert set(
        pq.read_table(f"{output}/repaired_reports")["old_registration"].to_pylist()
    ) == set(raw_registrations[1:3])
    assert set(
        pq.read_table(f"{output}/still_rejected_reports")["aircraft_id"].to_pylist()
    ) == set(raw_registrations[3:])


def test_out_of_order_corrections_do_not_overwrite_newer_ones(spark, output):
    flights = [flight(legid, at(), at(1)) for legid in (1, 2, 3)]
    newer = [
        make_correction(10, 9, flight(1, at(), at(1), "NEW")),
        make_correction(11, 9, {"legid": 2}, deleted=True),
    ]
    older = [
        make_correction(20 + legid, 5, flight(legid, at(), at(1), "OLD"))
        for legid in (1, 2, 4)
    ]
    invalid = [make_correction(30, 99, flight(3, at(), at(1), None))]
    merge_flight_corrections(
        spark, sources(spark, flights=flights[:1], flight_corrections=newer), output
    )
    for corrections in (older, older + newer * 2 + invalid):
        merged_df = merge_flight_corrections(
            spark,
            sources(spark, flights=flights, flight_corrections=corrections),
            output,
        )
        expected = [(1, "NEW", 10), (3, "A", None), (4, "OLD", 24)]
        assert_same_rows(
            merged_df.select("legid", "aircraftregistration", "changeid"), expected
        )
    assert pq.read_table(f"{output}/ignored_corrections")["changeid"].to_pylist() == [
        30
    ]


def test_restatement_restores_overlapped_flight_removes_empty_month_and_is_idempotent(
    spark, output
):
    tables = sources(
        spark,
        flights=[
            flight(1, at(0), at(5)),
            flight(2, at(1), at(2)),
            flight(3, at(-9), at(-8)),
            flight(4, at(0), at(1), "C"),
        ],
        flight_corrections=[
            make_correction(1, 0, flight(2, at(1), at(2), "B")),
            make_correction(2, 0, {"legid": 3}, deleted=True),
        ],
        aircraft_lookup=[listed("A"), listed("B"), listed("C")],
    )
    for _ in range(2):
        changes_df = restate_monthly_fact(spark, tables, output)
        changes_df = changes_df.select(
            "aircraft_id", "month_code", "old_hours", "new_hours"
        )
        assert set(collect_rows(changes_df)) == {
            ("A", "2024-02", 1, 0),
            ("A", "2024-03", 1, 5),
            ("B", "2024-03", 0, 1),
        }
        stored_rows = collect_rows(
            get_measures_table(spark, output)
            .read()
            .select("aircraft_id", "month_code", "flight_hours")
        )
        assert sorted(stored_rows) == [
            ("A", "2024-03", 5),
            ("B", "2024-03", 1),
            ("C", "2024-03", 1),
        ]


def test_upserts_deliveries_incrementally_and_ignores_stale_replay(spark, output):
    january, july = date(2023, 1, 2), date(2023, 7, 3)
    january_lines = make_file_lines(
        "aircraft", january, ["A,S/1,410,Korvanth", "B,S/2,410,Korvanth"]
    )
    july_lines = make_file_lines(
        "aircraft", july, ["A,S/1,520,Korvanth", "C,S/3,0880,Korvanth"], first_id=10
    )
    upsert_aircraft_deliveries(
        spark, sources(spark, lookup_lines=january_lines), output
    )
    for delivery in (july_lines, january_lines):
        assert_same_rows(
            upsert_aircraft_deliveries(
                spark, sources(spark, lookup_lines=delivery), output
            ).drop("manufacturer"),
            [
                ("A", "520", january, july, True),
                ("B", "410", january, january, False),
                ("C", "0880", july, july, True),
            ],
        )


def test_malformed_personnel_lines_are_quarantined_or_fail_in_strict_mode(
    spark, output
):
    # The malformed lines are synthetic test data.
    tables = sources(
        spark,
        lookup_lines=make_file_lines(
            "personnel", day(), ["7,QAA", "x7,QAA\r", "8;QAB"]
        ),
    )
    with pytest.raises(IntegrityError, match="lineno=3"):
        ingest_personnel_csv(spark, tables, output, strict=True)
    assert not Path(output).exists()
    ingest_personnel_csv(spark, tables, output)
    assert pq.read_table(f"{output}/personnel")["reporteur_id"].to_pylist() == [7]
    assert_same_rows(
        spark.read.parquet(f"{output}/personnel_quarantine").select(
            "filename", "lineno", "linetext"
        ),
        [
            ("personnel_2024-03-01.csv", 3, "x7,QAA\r"),
            ("personnel_2024-03-01.csv", 4, "8;QAB"),
        ],
    )


def test_usage_export_is_partitioned_by_year_and_round_trips(spark, output):
    model = ' 640 "Tern", long '
    flights = [flight(1, at(days=-366), at(2, days=-366)), flight(2, at(), at(3))]
    year_over_year_usage(
        spark,
        sources(spark, flights=flights, aircraft_lookup=[listed("A", model)]),
        output,
    )
    rows_by_partition = {
        path.parent.name: [
            (row["model"], row["prior_year_ratio"])
            for row in csv.DictReader(path.read_text().splitlines())
        ]
        for path in Path(output).rglob("*.csv")
    }
    assert rows_by_partition == {
        "year=2023": [(model, "")],
        "year=2024": [(model, "1.5")],
    }
