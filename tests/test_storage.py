from pathlib import Path
from random import Random
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from fleetledger.storage.tables import BatchLog, KeyedTable, replace_table
from fleetledger.storage.workspace import (
    CHECKPOINT_SETTING,
    resolve_output_folder,
    get_checkpoint_folder,
    stage_as_parquet,
    workbench,
)
from tests.building import create_dataframe
from tests.checking import assert_same_rows

SCHEMA = "id int, value string"


def test_keyed_table_applies_upserts_and_deletes_across_compactions(spark, output):
    rng, state = Random(0), {}
    table = KeyedTable(spark, output, SCHEMA, ["id"], max_pending=2)
    history = [(table.read(), state)]
    for batch in range(6):
        changes = [
            (key, rng.choice([None, "gone", f"v{batch}"]))
            for key in rng.sample(range(10), 6)
        ]
        table.merge(
            batch, create_dataframe(spark, changes, SCHEMA), delete_if="value = 'gone'"
        )
        state = {
            key: value
            for key, value in (state | dict(changes)).items()
            if value != "gone"
        }
        history.append((KeyedTable(spark, output, SCHEMA, ["id"]).read(), state))
    assert table.batches() == list(range(6))
    assert len(list(Path(output, "snapshots").glob("batch-*"))) == 2
    for df, expected in history:
        assert_same_rows(df, expected.items())


def test_merge_ignores_replayed_batch_and_rejects_out_of_order_batch(spark, output):
    table = KeyedTable(spark, output, SCHEMA, ["id"])
    table.merge(5, create_dataframe(spark, [(1, "first")], SCHEMA))
    table.merge(5, create_dataframe(spark, [(1, "again")], SCHEMA))
    with pytest.raises(ValueError, match="batch 4 cannot be merged after batch 5"):
        table.merge(4, create_dataframe(spark, [(1, "late")], SCHEMA))
    assert_same_rows(table.read(), [(1, "first")])


def test_failed_batch_is_not_visible_until_retried(spark, output):
    log = BatchLog(spark, output, "id bigint")
    log.append(0, spark.range(2))
    with pytest.raises(PySparkException):
        log.append(
            1, spark.range(2, 9).selectExpr("IF(id = 8, raise_error('stop'), id) AS id")
        )
    assert log.batches() == [0]
    log.append(1, spark.range(2, 4))
    assert_same_rows(log.read(), [(0,), (1,), (2,), (3,)])


def test_replace_table_removes_stale_partitions_despite_dynamic_overwrite_mode(
    session_with, output
):
    session = session_with({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    replace_table(create_dataframe(session, [(1, "old")], SCHEMA), output, ["value"])
    assert_same_rows(
        replace_table(
            create_dataframe(session, [(2, "new")], SCHEMA), output, ["value"]
        ),
        [(2, "new")],
    )


def test_output_defaults_to_unique_subfolder_of_checkpoint_folder(spark):
    first = resolve_output_folder(spark, None)
    second = resolve_output_folder(spark, None)
    assert first != second and first.startswith(get_checkpoint_folder(spark))


def make_stub_session(master: str, settings: dict) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_cluster_requires_explicit_checkpoint_folder():
    assert (
        get_checkpoint_folder(
            make_stub_session("yarn", {CHECKPOINT_SETTING: "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_folder(make_stub_session("yarn", {}))


def test_workbench_deletes_temp_tables_and_preserves_result_and_settings(spark):
    settings = spark.conf.getAll
    with workbench(spark) as workspace:
        result = stage_as_parquet(workspace.table(spark.range(5)).filter("id > 2"))
        folder = Path(urlparse(workspace.folder).path)
        assert list(folder.rglob("*.parquet"))
    assert not folder.exists() and result.count() == 2
    assert all(
        value == "false"
        for name, value in spark.conf.getAll.items()
        if settings.get(name) != value
    )
