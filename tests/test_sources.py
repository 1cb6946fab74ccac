import uuid
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetledger.plans.loading.landing import extract_operational_sources
from fleetledger.plans.loading.refresh import load_fact_flight_daily
from fleetledger.sources import (
    FileSource,
    JdbcSource,
    SchemaMismatch,
    read_source,
    sources_from_config,
    stream_source,
)
from tests.building import (
    make_arrow_table,
    at,
    day,
    flight,
    listed,
    report,
    sources,
    write_sources,
)
from tests.checking import assert_same_rows, collect_rows


def test_csv_lookups_preserve_string_values(spark, tmp_path):
    header = "\ufeffaircraft_reg_code,manufacturer_serial_number,aircraft_model,aircraft_manufacturer\r\n"
    text = header + 'A,S/1,0880,Ösmerra\r\nB,S/2,"640 ""Tern"", long", K \r\n'
    (tmp_path / "aircraft_lookup.csv").write_bytes(text.encode())
    (tmp_path / "maintenance_personnel.csv").write_text(
        "reporteurid,airport\n007,QAA\n8,\n"
    )
    aircraft = collect_rows(read_source(spark, tmp_path, "aircraft_lookup"))
    assert aircraft == [
        ("A", "S/1", "0880", "Ösmerra"),
        ("B", "S/2", '640 "Tern", long', " K "),
    ]
    assert collect_rows(read_source(spark, tmp_path, "maintenance_personnel")) == [
        (7, "QAA"),
        (8, None),
    ]


# Both malformed files are synthetic test data.
@pytest.mark.parametrize(
    "text",
    ["reporteurid,airport\nseven,QAA\n", "badge,airport\n7,QAA\n"],
    ids=["id", "header"],
)
def test_malformed_csv_lookup_raises_instead_of_returning_nulls(spark, tmp_path, text):
    (tmp_path / "maintenance_personnel.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_source(spark, tmp_path, "maintenance_personnel").collect()


def test_landing_preserves_microseconds_and_duplicates_and_overwrites_previous_run(
    session_with, tmp_path, output
):
    session = session_with({"spark.sql.session.timeZone": "America/New_York"})
    dst_gap_time = at(2, days=9, microseconds=7)
    extract_operational_sources(
        session,
        write_sources(tmp_path / "old", {"flights": [flight(1, at(), at(1))]}),
        output,
    )
    blank_reports = [report(None, 1, None, None)] * 2
    tables = {
        "flights": [flight(2, dst_gap_time, dst_gap_time)],
        "postflight_reports": blank_reports,
    }
    assert_same_rows(
        extract_operational_sources(
            session, write_sources(tmp_path / "new", tables), output
        ),
        [
            ("flights", "2024-03", 1, 1, day(9), day(9)),
            ("postflight_reports", "unknown", 2, 0, None, None),
        ],
    )
    assert pq.read_table(f"{output}/flights")["actualarrival"].to_pylist() == [
        dst_gap_time
    ]


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        (
            lambda table: table.drop_columns("programmed"),
            "programmed is absent but declared boolean",
        ),
        (
            lambda table: table.set_column(0, "slotid", pa.array([], "string")),
            "slotid is string but declared bigint",
        ),
        (
            lambda table: table.append_column("hangar", pa.array([], pa.int32())),
            "hangar is int but declared nowhere",
        ),
    ],
)
def test_landing_rejects_schema_drift_before_writing(
    spark, tmp_path, change, complaint
):
    source_dir = write_sources(tmp_path / "sources", {})
    pq.write_table(
        change(make_arrow_table("maintenance_slots", [])),
        source_dir / "maintenance_slots.parquet",
    )
    with pytest.raises(SchemaMismatch, match=complaint):
        extract_operational_sources(spark, source_dir, tmp_path / "landed")
    assert not (tmp_path / "landed").exists()


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory) -> str:
    """Return the JDBC URL of an in-memory Derby database whose flights table has a renamed key and an extra column."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path_factory.mktemp("derby") / "derby.log")
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    flights = sources(
        spark, flights=[flight(n, at(n), at(n + 1, microseconds=5)) for n in range(40)]
    )["flights"]
    flights = flights.selectExpr("CAST(legid AS INT) AS id", "*", "7 AS crew").drop(
        "legid", "flightid", "delaycode"
    )
    flights = flights.drop("departureairport", "arrivalairport")
    writer = flights.toDF(*map(str.upper, flights.columns)).write
    writer.option("createTableColumnTypes", "AIRCRAFTREGISTRATION VARCHAR(10)").jdbc(
        url, "flights"
    )
    return url


@pytest.mark.parametrize("split_by", ["id", "scheduleddeparture"])
def test_jdbc_source_is_read_in_range_partitions(spark, database, split_by):
    source = JdbcSource(
        database, "flights", split_by=split_by, splits=4, columns={"legid": "id"}
    )
    flights = read_source(spark, {"flights": source}, "flights")
    flights = flights.select("legid", "aircraftregistration", "actualarrival")
    assert [dtype for _, dtype in flights.dtypes] == [
        "bigint",
        "string",
        "timestamp_ntz",
    ]
    assert flights.selectExpr("spark_partition_id()").distinct().count() == 4
    assert_same_rows(flights, [(n, "A", at(n + 1, microseconds=5)) for n in range(40)])


def test_load_stages_jdbc_table_once_and_reads_staged_copy(spark, database, output):
    tables = sources(spark, aircraft_lookup=[listed("A")])
    tables["flights"] = JdbcSource(
        database, "flights", split_by="id", columns={"legid": "id"}
    )
    # Each flight overlaps the next by five microseconds, so only the last is kept.
    assert collect_rows(load_fact_flight_daily(spark, tables, output)) == [
        ("A", day(1), Decimal("1.00"), 1)
    ]
    staged_df = spark.read.parquet(f"{output}/staging/flights")
    assert staged_df.count() == 40 and "passengers" not in staged_df.columns


def test_jdbc_source_rejects_column_type_mismatch(spark, database):
    with pytest.raises(SchemaMismatch, match="delaycode is int but declared string"):
        read_source(
            spark,
            {"flights": JdbcSource(database, "flights", columns={"delaycode": "crew"})},
            "flights",
        )


def test_jdbc_source_does_not_support_streaming(spark, database):
    with pytest.raises(TypeError, match="cannot be read as a stream"):
        stream_source(
            spark, {"flights": JdbcSource(database, "flights")}, "flights", {}
        )


def test_sources_from_config_parses_jdbc_and_file_sources(tmp_path):
    # The URL and user are placeholders; no connection is opened.
    (tmp_path / "sources.toml").write_text("""
        [database]
        url = "jdbc:postgresql://db.invalid/airline"
        password_env = "AIRLINE_PASSWORD"
        options = { user = "reader" }

        [flights]
        table = "operations.flights"
        split_by = "scheduleddeparture"

        [aircraft_lookup]
        path = "lookups/aircraft.csv"
        format = "csv"
    """)
    url = "jdbc:postgresql://db.invalid/airline"
    credentials = {"password_env": "AIRLINE_PASSWORD", "options": {"user": "reader"}}
    assert sources_from_config(tmp_path / "sources.toml") == {
        "flights": JdbcSource(
            url, "operations.flights", "scheduleddeparture", **credentials
        ),
        "aircraft_lookup": FileSource("lookups/aircraft.csv", "csv"),
    }


def test_sources_from_config_rejects_unknown_source(tmp_path):
    (tmp_path / "sources.toml").write_text('[flihgts]\npath = "somewhere"')
    with pytest.raises(ValueError, match="unknown sources: flihgts"):
        sources_from_config(tmp_path / "sources.toml")
