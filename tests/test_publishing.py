from decimal import Decimal

import pytest

from fleetledger.cli import main
from fleetledger.warehouse.load import load_warehouse
from fleetledger.warehouse.model import DIM_AIRCRAFT, FACT_LOGBOOK, TABLES
from fleetledger.warehouse.publishing import (
    NameTaken,
    PublishedWarehouse,
    build_aircraft_records,
)
from fleetledger.warehouse.store import Warehouse, WarehouseNotReady
from tests.building import at, day, flight, listed, report, slot, sources
from tests.checking import assert_same_rows, collect_rows

# A flies on two days in March and has only a cancellation in April. B has a report but no flights. C has no activity.
_RECORDS = [
    (
        "A",
        "Korvanth",
        "0880",
        2,
        day(),
        day(2),
        Decimal("4.5"),
        3,
        Decimal("1.5"),
        3,
        2,
        1,
    ),
    ("B", "Korvanth", "0880", 0, None, None, 0, 0, 0, 1, 1, 1),
    ("C", "Korvanth", "0880", 0, None, None, 0, 0, 0, 0, 0, 0),
]


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory) -> Warehouse:
    flights = [
        flight(1, at(0), at(1)),
        flight(2, at(2), at(4)),
        flight(3, at(48), at(49.5)),
    ]
    reports = [
        report(day(), 1, "PIREP"),
        report(day(1), 2, "MAREP"),
        report(day(31), 1, "PIREP"),
    ]
    tables = sources(
        spark,
        flights=[*flights, flight(4, at(days=32), at(days=32), cancelled=True)],
        maintenance_slots=[
            slot(at(100), at(124), True),
            slot(at(days=33), at(12, days=33), False),
        ],
        postflight_reports=[*reports, report(day(), 1, "PIREP", "B")],
        aircraft_lookup=map(listed, "ABC"),
        maintenance_personnel=[],
    )
    return load_warehouse(spark, tables, str(tmp_path_factory.mktemp("warehouse")))


@pytest.fixture(scope="module")
def folder(spark, warehouse, tmp_path_factory) -> str:
    """Publish the warehouse to the `fleet` database and return the path to the published files."""
    spark.sql(f"CREATE DATABASE fleet LOCATION '{tmp_path_factory.mktemp('database')}'")
    path = str(tmp_path_factory.mktemp("published") / "it's here")
    PublishedWarehouse(spark, "fleet").publish(warehouse, path)
    return path


def test_published_tables_match_warehouse_and_have_statistics(spark, warehouse, folder):
    for table in TABLES:
        published_df = spark.sql(f"SELECT * FROM fleet.{table.name}")
        assert published_df.dtypes == warehouse.read(table).dtypes
        assert_same_rows(published_df, collect_rows(warehouse.read(table)))
    table_metadata = dict(
        collect_rows(
            spark.sql("DESCRIBE EXTENDED fleet.fact_logbook").select(
                "col_name", "data_type"
            )
        )
    )
    assert "4 rows" in table_metadata["Statistics"]
    assert (
        dict(
            collect_rows(spark.sql("DESCRIBE EXTENDED fleet.fact_logbook reporteur_id"))
        )["distinct_count"]
        == "2"
    )


def test_bucketed_facts_join_on_aircraft_without_shuffle(session_with, folder, capsys):
    spark = session_with({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    spark.sql(
        "SELECT * FROM fleet.fact_flight_daily JOIN fleet.fact_logbook USING (aircraft_id)"
    ).explain()
    records_df = build_aircraft_records(PublishedWarehouse(spark, "fleet"))
    records_df.explain()
    plans = capsys.readouterr().out
    assert plans.count("SortMergeJoin") == 5 and "Exchange" not in plans
    assert_same_rows(records_df, _RECORDS)


def test_failed_publish_leaves_tables_unchanged_and_retry_replaces_them(
    spark, warehouse, folder, monkeypatch
):
    published = PublishedWarehouse(spark.newSession(), "fleet")
    original_read = Warehouse.read
    with monkeypatch.context() as patch, pytest.raises(KeyError):
        patch.setattr(
            Warehouse,
            "read",
            lambda self, table: original_read(self, {DIM_AIRCRAFT: table}[table]).limit(
                1
            ),
        )
        published.publish(warehouse, folder, buckets=2)
    assert published.read(DIM_AIRCRAFT).count() == 3
    published.publish(warehouse, folder, buckets=3)
    assert all(
        "edition-2" in path for path in published.read(FACT_LOGBOOK).inputFiles()
    )
    assert_same_rows(build_aircraft_records(published), _RECORDS)


def test_attach_registers_files_in_another_database_without_overwriting_unrelated_tables(
    spark, folder, tmp_path, capsys
):
    assert (
        main(
            [
                "published-sql",
                "SELECT count(*) + 100 FROM default.dim_aircraft",
                "--published",
                folder,
            ]
        )
        == 0
    )
    assert "103" in capsys.readouterr().out
    spark.sql(f"CREATE DATABASE taken LOCATION '{tmp_path}'")
    spark.range(5).write.saveAsTable("taken.dim_month")
    with pytest.raises(NameTaken):
        PublishedWarehouse(spark, "taken").attach(folder)
    with pytest.raises(WarehouseNotReady):
        PublishedWarehouse(spark).attach(str(tmp_path / "nothing"))
    assert spark.table("taken.dim_month").count() == 5
