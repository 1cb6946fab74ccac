import math

import pytest

from fleetledger.llm.decontamination import drop_contaminated, find_contamination
from tests.checking import assert_same_rows
from tests.llm.corpora import (
    documents,
    replace_random_words,
    generate_words,
    with_clashing_columns,
)

_ITEM_SCHEMA = "item_id long, text string"


def _brute_force_contamination(
    words: list[str], items: list[tuple], containment: float
) -> tuple[int, list[str]]:
    matched_positions, matched_item_ids = set(), set()
    for item_id, item in items:
        window_size = min(len(item), 10)
        ngram_size = min(window_size, 3)
        for passage in (
            item[start : start + window_size]
            for start in range(len(item) - window_size + 1)
        ):
            for start in range(len(words) - window_size + 1):
                window = words[start : start + window_size]
                match_count = sum(
                    window[i : i + ngram_size] == passage[i : i + ngram_size]
                    for i in range(window_size - ngram_size + 1)
                )
                if match_count >= math.ceil(
                    containment * (window_size - ngram_size + 1)
                ):
                    matched_positions.update(range(start, start + window_size))
                    matched_item_ids.add(str(item_id))
    return len(matched_positions), sorted(matched_item_ids)


@pytest.mark.parametrize("containment", [1.0, 0.5])
def test_contamination_matches_brute_force(strained, containment):
    items = [
        (size, generate_words(f"item{size}", size)) for size in (1, 2, 3, 9, 10, 11, 30)
    ]
    items += [
        (100, items[-1][1][:15]),
        (101, generate_words("binary", 25, vocabulary=2)),
    ]
    texts = [generate_words(seed, 50, vocabulary=2) for seed in range(15)] + [
        items[4][1]
    ] * 20
    for seed, (_, item) in enumerate(items):
        texts += [
            item,
            item[1:],
            item[:-1] + ["end"],
            generate_words(seed, 7) + item * 2,
            ["start"] + replace_random_words(item, seed, 1),
        ]
    rows = list(enumerate(texts))
    result_df = find_contamination(
        documents(strained, rows),
        documents(strained, items, _ITEM_SCHEMA),
        containment=containment,
    )
    expected = [
        (doc_id, len(words), *_brute_force_contamination(words, items, containment))
        for doc_id, words in rows
    ]
    assert_same_rows(result_df.drop("hits"), expected)


def test_handles_nulls_duplicates_unicode_and_long_documents(spark):
    items = [
        (1, "Red, green: BLÜE!"),
        (1, "Red, green: BLÜE!"),
        (2, None),
        (3, "?!"),
        (None, "no name"),
    ]
    filler_words = generate_words("long", 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "red_green\nblÜe"),
        (3, "red green blüe"),
        (None, "no name"),
        (None, "no name"),
    ]
    rows.append((4, [*filler_words, "red green blÜe no name x no name"]))
    documents_df, benchmark_df = (
        with_clashing_columns(documents(spark, *args))
        for args in ((rows,), (items, _ITEM_SCHEMA))
    )
    report = find_contamination(documents_df, benchmark_df).collect()
    actual = [
        (*row[:3], [tuple(hit) for hit in row.hits], row.item_ids) for row in report
    ]
    expected = [
        (1, 0, 0, [], []),
        (2, 0, 0, [], []),
        (3, 3, 3, [(0, 3)], ["1"]),
        (3, 3, 0, [], []),
    ]
    expected += [
        *[(None, 2, 2, [(0, 2)], [])] * 2,
        (4, 200_008, 7, [(200_000, 5), (200_006, 2)], ["1"]),
    ]
    assert_same_rows(actual, expected)
    clean_df = drop_contaminated(documents_df, benchmark_df)
    assert clean_df.dtypes == documents_df.dtypes
    assert_same_rows(
        clean_df.select("doc_id", "text"), [(1, None), (2, ""), (3, "red green blüe")]
    )


def test_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), documents(spark, [(1, "a")], _ITEM_SCHEMA)
        ).count()
        == 0
    )
    result_df = find_contamination(
        documents(spark, [(1, "a")]), documents(spark, [], _ITEM_SCHEMA)
    )
    assert_same_rows(result_df, [(1, 1, 0, [], [])])
