from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from fleetledger.cli import main
from fleetledger.storage import copies
from fleetledger.storage.copies import StoredCopy, compare_copies
from tests.building import create_dataframe
from tests.checking import assert_same_rows, collect_rows

_SCHEMA = "id bigint, first string, second string"


def test_detects_differences_missed_by_naive_checksum(spark, tmp_path):
    """Each case has its own checksum tree leaf, so no other difference can trigger a scan of that leaf."""
    cases = [
        ([(0, None, "x")], [(0, "x", None)]),
        ([(0, None, "x")], [(0, "", "x")]),
        ([(0, "ab", "c")], [(0, "a", "bc")]),
        ([(0, "a", "b"), (1, "c", "d")], [(0, "c", "d"), (1, "a", "b")]),
        ([(0, "a", "b")] * 2, [(0, "c", "d")] * 2),
        ([(0, "a", "b")] * 3, [(0, "a", "b")]),
        ([(0, "a", "b")], [(1, "a", "b")]),
    ]
    unchanged_rows = [(key, "same", None) for key in range(10_000, 11_000)]
    old, new = (
        [
            (256 * leaf + key, *values)
            for leaf, rows in enumerate(side, start=1)
            for key, *values in rows
        ]
        for side in zip(*cases, strict=True)
    )
    old, new = create_dataframe(
        spark, [*old, *unchanged_rows], _SCHEMA
    ), create_dataframe(
        spark, [*unchanged_rows, *new, (None, "a", None), (-1, "a", "")], _SCHEMA
    )
    stored_copies = [
        StoredCopy.store(df, tmp_path / side, "id")
        for side, df in (("old", old), ("new", new))
    ]
    assert [copy.leaf_level for copy in stored_copies] == [1, 1]
    diff_df = compare_copies(*stored_copies).differences
    assert_same_rows(
        diff_df.filter("side = 'old'").select(old.columns),
        collect_rows(old.exceptAll(new)),
    )
    assert_same_rows(
        diff_df.filter("side = 'new'").select(old.columns),
        collect_rows(new.exceptAll(old)),
    )
    unmatched_df = diff_df.filter("difference != 'changed'").select("id", "difference")
    assert_same_rows(
        unmatched_df,
        [(1792, "removed"), (1793, "added"), (None, "added"), (-1, "added")],
    )


def test_skips_unchanged_part_files(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(copies, "_FIRST_NODES", 2)
    original_df = spark.range(-100_000, 100_000).selectExpr("id", "string(id) AS first")
    changed_df = original_df.selectExpr(
        "IF(id IN (-95000, 71000), 'new', first) AS first", "id"
    ).repartition(5)
    old_copy = StoredCopy.store(original_df, tmp_path / "old", "id", part_rows=10_000)
    new_copy = StoredCopy.store(changed_df, tmp_path / "new", "id", part_rows=30_000)
    # Corrupt the part files with no changed rows so that any attempt to read them fails.
    for path in Path(tmp_path).glob("*/rows/*.parquet"):
        if not {key >> 8 for key in pq.read_table(path)["id"].to_pylist()} & {
            -95000 >> 8,
            71000 >> 8,
        }:
            path.write_bytes(b"not a table")

    diff_df, scan_stats = compare_copies(
        StoredCopy.open(spark, old_copy.path), new_copy
    )
    expected_pairs = [
        [(key, "old", "changed", str(key)), (key, "new", "changed", "new")]
        for key in (-95000, 71000)
    ]
    assert_same_rows(diff_df, expected_pairs[0] + expected_pairs[1])
    assert_same_rows(
        scan_stats, [("old", 2, 18, 512, 199_488), ("new", 2, 5, 512, 199_488)]
    )
    assert main(["diff", "--old", old_copy.path, "--new", old_copy.path]) == 0
    assert "changed" not in capsys.readouterr().out


def test_sparse_keys_build_small_tree_comparable_with_deeper_tree(spark, tmp_path):
    rng = Random(0)
    dense_rows = [(key, "a", "b") for key in range(2000)]
    sparse_rows = [
        (key, "a", "b")
        for key in [-(2**63), 2**63 - 1, *(rng.getrandbits(40) for _ in range(3000))]
    ]
    old_copy = StoredCopy.store(
        create_dataframe(spark, dense_rows, _SCHEMA), tmp_path / "old", "id"
    )
    new_copy = StoredCopy.store(
        create_dataframe(spark, dense_rows[1:] + sparse_rows, _SCHEMA),
        tmp_path / "new",
        "id",
    )
    assert (
        old_copy.leaf_level < new_copy.leaf_level
        and new_copy.checksums(new_copy.leaf_level).count() < 400
    )
    diff_df = compare_copies(old_copy, new_copy).differences.select("id", "difference")
    assert_same_rows(
        diff_df, [(0, "removed"), *((key, "added") for key, *_ in sparse_rows)]
    )
    with pytest.raises(ValueError, match="keys or columns"):
        compare_copies(
            old_copy, StoredCopy.store(spark.range(1), tmp_path / "other", "id")
        )
