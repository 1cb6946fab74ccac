"""Final streaming results must match their reference SQL regardless of input order, batching and restarts."""

import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fleetledger.catalog import all_jobs
from fleetledger.cleaning.flights import get_completed_flights
from fleetledger.cleaning.overlap_ledger import open_overlap_ledger
from fleetledger.streaming.counters import stream_aircraft_status, stream_logbook_counts
from fleetledger.streaming.rotations import stream_duty_periods, stream_overlap_alerts
from fleetledger.streaming.runner import Pace, Sink, open_stream, run_streams
from tests.awkward import generate_edge_case_tables
from tests.building import make_arrow_table, at, day, flight, listed, report, sources
from tests.checking import assert_matches_statement, assert_same_rows, collect_rows

# Jobs that process files in arrival order. Jobs whose input is in event-time order are tested separately.
STREAMING_JOBS = [
    name
    for name, job in all_jobs().items()
    if "pace" in inspect.signature(job).parameters
]


def append_source_file(source_dir: Path, table: str, rows: list[dict]) -> None:
    """Append rows to a source table as a new Parquet file."""
    table_dir = source_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, stops, tmp_path_factory):
    """Run each selected stream in the background, with three shuffled files per source and two injected failures."""

    def run_with_restarts(name: str, source_dir: Path) -> None:
        tables = generate_edge_case_tables(seed=1)
        output = str(source_dir / "output")
        streaming_tables = ("flights", "postflight_reports", "operation_interruptions")
        shuffled = {
            table: Random(2).sample(tables[table], len(tables[table]))
            for table in streaming_tables
        }
        append_source_file(source_dir, "aircraft_lookup", tables["aircraft_lookup"])
        stops(output)
        for chunk_indices in ([0, 1], [2]):
            for table, rows in shuffled.items():
                for chunk_index in chunk_indices:
                    append_source_file(source_dir, table, rows[chunk_index::3])
            with pytest.raises(StreamingQueryException, match="planned stop"):
                all_jobs()[name](
                    spark, source_dir, output, pace=Pace(files_per_batch=1)
                )
        assert_matches_statement(
            all_jobs()[name](spark, source_dir, output), name, source_dir
        )

    tests = [
        item
        for item in request.session.items
        if "interrupted_runs" in item.fixturenames
    ]
    selected_jobs = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(len(selected_jobs)) as pool:
        yield {
            name: pool.submit(run_with_restarts, name, tmp_path_factory.mktemp(name))
            for name in selected_jobs
        }


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_result_is_independent_of_input_order_batching_and_restarts(
    interrupted_runs, name
):
    interrupted_runs[name].result()


def test_overlap_alert_is_emitted_once_when_first_detected(spark, tmp_path, output):
    for legid, (departure, arrival) in enumerate([(0, 900), (800, 801), (1, 2)]):
        append_source_file(
            tmp_path, "flights", [flight(legid, at(departure), at(arrival))]
        )
        alerts = collect_rows(stream_overlap_alerts(spark, tmp_path, output))
        assert alerts == ([(0, "A", at(0), at(900))] if legid else [])


def test_overlap_ledger_prunes_batches_outside_time_range(spark, output):
    ledger = open_overlap_ledger(spark, output)

    def record_batch(batch_id: int, departure: int, arrival: int) -> list[tuple]:
        flights = sources(
            spark, flights=[flight(batch_id, at(departure), at(arrival))]
        )["flights"]
        return collect_rows(
            ledger.record(batch_id, get_completed_flights(flights)).select("legid")
        )

    assert record_batch(0, 0, 2) == [] and record_batch(1, 100, 103) == []
    # Corrupt the first batch's files so that any attempt to reread them fails.
    for path in Path(output, "entries", "batch-0").glob("*.parquet"):
        path.write_bytes(b"not a table")
    assert record_batch(2, 101, 102) == [(1,)] and record_batch(3, 102, 103) == []


def test_flight_ninety_days_late_is_checked_only_against_same_day_and_long_flights(
    spark, output
):
    ledger = open_overlap_ledger(spark, output)

    def record_batch(batch_id: int, *flights: dict) -> list[tuple]:
        completed_df = get_completed_flights(sources(spark, flights=flights)["flights"])
        return collect_rows(ledger.record(batch_id, completed_df).select("legid"))

    record_batch(0, flight(1, at(days=-5), at(days=20)))
    record_batch(
        1,
        flight(2, at(days=-40), at(1, days=-40)),
        flight(3, at(days=45), at(1, days=45)),
    )
    record_batch(2, flight(4, at(days=80), at(1, days=80)))
    # Corrupt the second batch's files so that any attempt to reread them fails.
    for path in Path(output, "entries", "batch-1").glob("*.parquet"):
        path.write_bytes(b"not a table")
    assert record_batch(
        3, flight(5, at(), at(1)), flight(6, at(days=90), at(1, days=90))
    ) == [(1,)]


def test_flights_are_checked_against_history_only_when_dates_overlap(spark, output):
    ledger = open_overlap_ledger(spark, output)
    on_time = [flight(days, at(days=days), at(1, days=days)) for days in range(10, 40)]
    for batch_id, flights in enumerate(
        [[flight(1, at(23), at(26))], [flight(2, at(25), at(27)), *on_time]]
    ):
        overlaps_df = ledger.record(
            batch_id, get_completed_flights(sources(spark, flights=flights)["flights"])
        )
    assert collect_rows(overlaps_df.select("legid")) == [(1,)]
    assert collect_rows(
        spark.read.parquet(f"{output}/reach").selectExpr("inline(_stretches)")
    ) == [(at(25), at(27))]


def test_failing_stream_stops_concurrent_streams(spark, tmp_path):
    def fail(batch_id, df):
        raise InterruptedError("planned stop")

    append_source_file(tmp_path, "flights", [flight(1, at(0), at(1))])
    trigger = Pace(every="1 second")
    flights = open_stream(spark, tmp_path, "flights", trigger)
    sinks = [
        Sink(flights, lambda batch_id, df: None, f"{tmp_path}/steady"),
        Sink(flights, fail, f"{tmp_path}/failing"),
    ]
    with pytest.raises(StreamingQueryException, match="planned stop"):
        run_streams(trigger, *sinks)
    assert spark.streams.active == []


def test_new_file_with_old_modification_time_is_processed(spark, tmp_path, output):
    append_source_file(
        tmp_path, "flights", [flight(1, at(5), at(6), arrivalairport="QAB")]
    )
    stream_aircraft_status(spark, tmp_path, output)
    append_source_file(
        tmp_path, "flights", [flight(2, at(0), at(2), arrivalairport="QAA")]
    )
    os.utime(tmp_path / "flights.parquet/part-1.parquet", (10**9, 10**9))
    assert collect_rows(stream_aircraft_status(spark, tmp_path, output)) == [
        ("A", 1, at(6), "QAB", 2, 3.0)
    ]


def test_late_flight_record_merges_two_duty_periods(spark, tmp_path, output):
    append_source_file(
        tmp_path,
        "flights",
        [
            flight(1, at(0), at(1)),
            flight(2, at(14), at(15)),
            flight(3, at(21.5), at(22)),
        ],
    )
    assert stream_duty_periods(spark, tmp_path, output).count() == 3
    append_source_file(tmp_path, "flights", [flight(4, at(7), at(8))])
    expected = [("A", at(0), at(15), 3, 3.0), ("A", at(21.5), at(22), 1, 0.5)]
    assert_same_rows(stream_duty_periods(spark, tmp_path, output), expected)


def test_logbook_stream_deduplicates_reports_and_quarantines_invalid_rows(
    spark, tmp_path, output
):
    append_source_file(tmp_path, "aircraft_lookup", [listed("A")])
    append_source_file(
        tmp_path,
        "postflight_reports",
        [report(day(), 1, "PIREP"), report(day(), 1, "PIREP", "a")],
    )
    append_source_file(
        tmp_path,
        "postflight_reports",
        [report(day(), 1, "PIREP"), report(None, 1, "PIREP")],
    )
    counts = stream_logbook_counts(
        spark, tmp_path, output, pace=Pace(files_per_batch=1)
    )
    assert collect_rows(counts) == [("A", "2024-03", "PIREP", 1)]
    problems = pq.read_table(f"{output}/logbook_quarantine")["problem"].to_pylist()
    assert sorted(problems) == ["no_date", "unknown_aircraft"]
