from collections import defaultdict
from itertools import product
from random import Random

import pytest

from fleetledger.operators import skew
from fleetledger.operators.integrity import (
    IntegrityError,
    find_key_violations,
    find_missing_references,
    require_no_violations,
)
from fleetledger.operators.near_match import find_closest_matches
from fleetledger.operators.quantiles import percentile_rank, get_values_at_ranks
from tests.building import create_dataframe
from tests.checking import assert_same_rows, collect_rows

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}
SKEWED_ROWS = [
    (key, row_id)
    for row_id, key in enumerate([1] * 60 + [None] * 30 + [9] * 30 + [2, 3, 4])
]
LOOKUP_ROWS = [(1, "one"), (2, "two"), (5, "five"), (None, "nothing")]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_with_hot_keys_matches_plain_join(session_with, how):
    session = session_with({skew.HOT_KEY_ROWS_SETTING: 10, **NO_BROADCAST})
    skewed_df = create_dataframe(session, SKEWED_ROWS, "key int, id int")
    lookup_df = create_dataframe(session, LOOKUP_ROWS, "key int, name string")
    assert (
        skewed_df.filter(skew.find_hot_keys(skewed_df, ["key"]).condition).count()
        == 120
    )
    assert_same_rows(
        skew.lookup_join(skewed_df, lookup_df, ["key"], how),
        collect_rows(skewed_df.join(lookup_df, "key", how)),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_spreads_hot_key_across_partitions_and_matches_plain_join(
    session_with, how
):
    shuffle_conf = {
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.adaptive.enabled": False,
    }
    session = session_with(
        {skew.HOT_KEY_ROWS_SETTING: 5, **NO_BROADCAST, **shuffle_conf}
    )
    left_df = create_dataframe(session, SKEWED_ROWS, "key int, id int")
    right_df = create_dataframe(session, LOOKUP_ROWS * 3, "key int, name string")
    joined_df = skew.salted_join(left_df, right_df, ["key"], row_id="id", how=how)
    assert_same_rows(joined_df, collect_rows(left_df.join(right_df, "key", how)))
    assert (
        len(
            {
                partition_id
                for key, partition_id in collect_rows(
                    joined_df.selectExpr("key", "spark_partition_id()")
                )
                if key == 1
            }
        )
        > 4
    )


def test_fits_broadcast_respects_size_threshold(spark):
    assert skew.fits_broadcast(spark.range(1000)) and not skew.fits_broadcast(
        spark.range(10**18)
    )


def test_detects_hot_keys_from_precomputed_counts(session_with):
    session = session_with({**NO_BROADCAST, skew.HOT_KEY_ROWS_SETTING: 5})
    skewed_df = create_dataframe(session, SKEWED_ROWS, "key int, id int")
    counts_df = skewed_df.groupBy("key").count()
    assert (
        skew.find_hot_keys(counts_df, ["key"], "count").most_rows
        == skew.find_hot_keys(skewed_df, ["key"]).most_rows
    )
    assert_same_rows(
        skew.lookup_join(skewed_df, counts_df, ["key"], counted="count"),
        collect_rows(skewed_df.join(counts_df, "key")),
    )


@pytest.mark.parametrize("bin_width", [1, 16, 10**6])
def test_values_at_ranks_match_sorted_list(spark, bin_width):
    rng = Random(0)
    groups = {
        size: sorted(rng.randrange(-99, 99) for _ in range(size))
        for size in (1, 2, 3, 10, 11, 100, 2000)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ] + [(0, None)]
    ranks = {
        "least": "1",
        "p50": percentile_rank(50),
        "p90": percentile_rank(90),
        "most": "n",
    }

    def percentile(values: list[int], percent: int) -> int:
        return next(
            value
            for rank, value in enumerate(values, start=1)
            if 100 * rank >= percent * len(values)
        )

    assert_same_rows(
        get_values_at_ranks(
            create_dataframe(spark, rows, "size int, value bigint"),
            ["size"],
            "value",
            bin_width,
            **ranks,
        ),
        [
            (size, v[0], percentile(v, 50), percentile(v, 90), v[-1])
            for size, v in groups.items()
        ],
    )


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_costs, costs = costs, [i]
        for j, char_b in enumerate(b):
            costs.append(
                min(
                    costs[j] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (char_a != char_b),
                )
            )
    return costs[-1]


def test_fuzzy_matching_agrees_with_brute_force(spark):
    words = [
        "".join(letters) for size in range(6) for letters in product("aé𝔸", repeat=size)
    ]
    entries = [
        (word, f"#{n:02}")
        for n, word in enumerate(["", "aaa", "aaa", *Random(0).sample(words[:121], 25)])
    ]
    expected = []
    for word in words:
        entries_by_distance = defaultdict(list)
        for candidate, entry in entries:
            entries_by_distance[edit_distance(word, candidate)].append(entry)
        if (distance := min(entries_by_distance)) <= 1:
            expected.append(
                (
                    word,
                    distance,
                    len(entries_by_distance[distance]),
                    min(entries_by_distance[distance]),
                )
            )
    queries_df = create_dataframe(
        spark, [(word,) for word in [*words, "aaa", "a" * 100_000]], "word string"
    )
    assert_same_rows(
        find_closest_matches(
            queries_df, create_dataframe(spark, entries, "word string, entry string")
        ),
        expected,
    )


def test_key_checks_find_duplicates_nulls_and_missing_references(spark):
    df = create_dataframe(
        spark,
        [(1, "a"), (1, "b"), (None, "a"), (2, None), (3, "x"), (4, "x")],
        "id int, parent string",
    )
    assert_same_rows(
        find_key_violations(df, ["id"], ["parent"]),
        [(1, 2, False), (None, 1, True), (2, 1, True)],
    )
    parents_df = create_dataframe(spark, [("a",), ("b",)], "parent string")
    assert_same_rows(
        find_missing_references(df, "parent", parents_df), [("x", 2), (None, 1)]
    )


def test_failed_integrity_check_reports_sample_and_writes_all_violations(spark):
    require_no_violations(spark.range(0), "never raised")
    with pytest.raises(
        IntegrityError, match=r"(?s)too many:.*id=\d.*500 in all"
    ) as exc_info:
        require_no_violations(spark.range(500), "too many")
    assert len(str(exc_info.value).splitlines()) == 22
    assert_same_rows(
        spark.read.parquet(exc_info.value.offenders), collect_rows(spark.range(500))
    )
