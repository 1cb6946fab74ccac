import json
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from fleetledger.cli import main
from fleetledger.operators.numbering import with_row_numbers
from fleetledger.operators.skew import HOT_KEY_ROWS_SETTING
from fleetledger.plans.maintenance.packages import (
    ingest_package_documents,
    work_package_documents,
)
from tests.building import day, sources
from tests.checking import assert_matches_statement, assert_same_rows, collect_rows

_LARGE_INPUT_CONF = {
    HOT_KEY_ROWS_SETTING: 25,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
}

# Deliberately malformed test documents, mapped to their expected rejection reasons.
_MALFORMED_DOCUMENTS = {
    b'{"workpackageid": 1': "not JSON",
    b'{"workpackageid": 1} {"workpackageid": 2}': "not JSON",
    b'{"workpackageid": 1}, {"workpackageid": 2}': "not JSON",
    b'{"workpackageid": 1, "workpackageid": 2}': "not JSON",
    b'{"package_place": "\xff"}': "not UTF-8",
    b"[1]": "not an object",
    b"null": "not an object",
    b'{"workpackageid": "1"}': "workpackageid is no bigint",
    b'{"workpackageid": 1.5}': "workpackageid is no bigint",
    b'{"workpackageid": 9223372036854775808}': "workpackageid is no bigint",
    b'{"package_place": 880}': "package_place is no string",
    b'{"package_date": "2023-02-29"}': "package_date is no date",
    b'{"package_date": "2023-02-28 late"}': "package_date is no date",
    b'{"orders": {}}': "orders is no list",
    b'{"orders": [{}, 7]}': "orders[1]: not an object",
    b'{"orders": [{"kind": true}]}': "orders[0]: kind is no string",
    json.dumps({"orders": [{}] * 21}).encode(): "more than 20 orders",
}


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_all_orders_round_trip_in_minimum_number_of_documents(
    session_with, data_dir, awkward_dir, empty_dir, tables
):
    source_dir = {
        "sample": data_dir / "sf0.01",
        "awkward": awkward_dir,
        "empty": empty_dir,
    }[tables]
    result_df = work_package_documents(
        session_with(_LARGE_INPUT_CONF if tables == "awkward" else {}), source_dir
    )
    assert_matches_statement(
        result_df.drop("document_id"), "packaged_orders", source_dir
    )
    document_sizes = Counter(
        collect_rows(
            result_df.select("document_id", "workpackageid", "package_documents")
        )
    )
    assert max(document_sizes.values(), default=0) <= 20 and len(
        {document_id for document_id, *_ in document_sizes}
    ) == len(document_sizes)
    assert all(
        count == declared_count
        for (_, declared_count), count in Counter(
            key[1:] for key in document_sizes
        ).items()
    )


def test_export_preserves_extreme_values_omits_nulls_and_overwrites_output(
    spark, output
):
    special_chars = ' "é𝔸\\\n\r\t\0\u2028 '
    order = {
        "workorderid": -(2**63),
        "workpackageid": 2**63 - 1,
        "kind": special_chars,
        "subsystem": "",
    }
    order |= {"reportingdate": date(1, 1, 1), "executiondate": date(9999, 12, 31)}
    work_package_documents(
        spark,
        sources(spark, work_packages=[{"workpackageid": 5}], work_orders=[]),
        output,
    )
    result_df = work_package_documents(
        spark, sources(spark, work_packages=[], work_orders=[order]), output
    )
    expected = (
        2**63 - 1,
        None,
        None,
        1,
        -(2**63),
        None,
        special_chars,
        "",
        None,
        date(1, 1, 1),
        date(9999, 12, 31),
        None,
    )
    assert collect_rows(result_df.drop("document_id")) == [expected]
    (line,) = b"".join(
        path.read_bytes() for path in Path(output).glob("package_documents/part-*")
    ).splitlines()
    assert json.loads(line).keys() == {
        "document_id",
        "workpackageid",
        "package_documents",
        "orders",
    }
    assert json.loads(line)["orders"][0].keys() == order.keys() - {"workpackageid"}


def test_ingest_preserves_schema_drift_fields_and_quarantines_malformed_documents(
    spark, tmp_path, output
):
    drifted_document = {
        "orders": [{"hours": 1.5, "kind": None, "workorderid": 7}],
        "crew": {"size": [2]},
        "document_id": "a",
    }
    valid_lines = [
        json.dumps(document).encode()
        for document in (
            drifted_document,
            {"package_date": "2024-03-01", "orders": None},
        )
    ]
    (tmp_path / "in" / "nested").mkdir(parents=True)
    (tmp_path / "in" / "nested" / "delivery.json").write_bytes(
        b"\r\n".join([*valid_lines, b" ", *_MALFORMED_DOCUMENTS])
    )

    result_df = ingest_package_documents(spark, str(tmp_path / "in"), output)
    has_expected_id = "document_id = 'a' OR document_id LIKE '%delivery.json#%'"
    assert_same_rows(
        result_df.selectExpr(has_expected_id, "package_date", "workorderid"),
        [(True, None, 7), (True, day(), None)],
    )
    ingested_df = spark.read.parquet(f"{output}/ingested_packages")
    extra_fields_df = ingested_df.selectExpr(
        "to_json(extra)", "to_json(get(orders, 0).extra)"
    )
    assert_same_rows(
        extra_fields_df, [('{"crew":{"size":[2]}}', '{"hours":1.5}'), (None, None)]
    )
    quarantined_df = spark.read.parquet(f"{output}/quarantined_documents").select(
        "line", "reason"
    )
    assert_same_rows(
        quarantined_df,
        [
            (line.decode(errors="replace"), reason)
            for line, reason in _MALFORMED_DOCUMENTS.items()
        ],
    )
    assert (
        main(
            ["ingest-packages", "--documents", str(tmp_path / "in"), "--output", output]
        )
        == 0
    )


def test_hot_key_duplicates_get_consecutive_row_numbers_across_partitions(session_with):
    skewed_df = (
        session_with(_LARGE_INPUT_CONF)
        .range(900)
        .selectExpr("IF(id % 3 = 0, NULL, id DIV 6) AS key", "0 AS same")
    )
    actual = collect_rows(
        with_row_numbers(skewed_df, "key", ["same"]).selectExpr(
            "key", "number", "total", "spark_partition_id()"
        )
    )
    expected = [
        (key, i, total)
        for key, total in Counter(row[0] for row in actual).items()
        for i in range(total)
    ]
    assert_same_rows([row[:3] for row in actual], expected)
    assert (
        len(actual) == 900
        and len({partition_id for key, *_, partition_id in actual if key is None}) > 1
    )
