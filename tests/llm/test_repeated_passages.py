import random

import pytest

from fleetledger.llm import post
from fleetledger.llm.repeated_passages import remove_repeated_passages
from tests.checking import assert_same_rows
from tests.llm.corpora import documents, generate_words, with_clashing_columns


def _brute_force_repeats(rows: list[tuple], length: int) -> dict[int, list[int]]:
    seen, removed = set(), {}
    for doc_id, words in sorted(rows):
        ngrams = [
            tuple(words[start : start + length])
            for start in range(len(words) - length + 1)
        ]
        starts = [start for start, ngram in enumerate(ngrams) if ngram in seen]
        removed[doc_id] = sorted(
            {pos for start in starts for pos in range(start, start + length)}
        )
        seen.update(ngrams)
    return removed


@pytest.mark.parametrize(
    ("length", "relayed"), [(1, False), (4, False), (13, False), (50, False), (4, True)]
)
def test_removed_words_match_brute_force_at_every_alignment(
    spark, monkeypatch, length, relayed
):
    if relayed:
        monkeypatch.setattr(post, "_DIRECT_STATIONS", 1)
    rng = random.Random(length)
    source = generate_words("source", 400)
    texts = [source] + [generate_words(i, 80, vocabulary=2) for i in range(20)]
    for shift in range(60):
        passage = source[5 * shift : 5 * shift + length + rng.randrange(-1, 3)]
        texts.append(
            generate_words(f"before{shift}", shift % 9)
            + passage
            + generate_words(f"after{shift}", shift % 4)
        )
    rows = list(zip(rng.sample(range(-100, 100), len(texts)), texts, strict=True))
    expected = _brute_force_repeats(rows, length)
    result = remove_repeated_passages(
        documents(spark, rows), length, shard_bytes=5000
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        words, removed_positions = dict(rows)[row.doc_id], expected[row.doc_id]
        assert [
            pos for start, count in row.removed for pos in range(start, start + count)
        ] == removed_positions
        assert not any(
            start + count in removed_positions for start, count in row.removed
        )
        assert row.text.split() == [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        assert (row.n_words, row.n_removed) == (len(words), len(removed_positions))


def test_handles_edge_case_rows(spark):
    long_text = " ".join(generate_words("long", 200_000))
    cases = [
        (1, None, None, 0),
        (2, "", "", 0),
        (3, " a b c\ta b c\n", " a b c\ta b c\n", 0),
        (4, "Before.\n\na  b\nc After.\n", "Before.\n\nAfter.\n", 3),
        (5, "A b c", "A b c", 0),
        (6, "x y z", "x y z", 0),
        (6, "x y z", "x y z", 0),
        (7, "x y z", "", 3),
        (None, "a b c p q r", "a b c p q r", 0),
        (8, "p q r", "p q r", 0),
        (9, long_text, long_text, 0),
        (10, f"é {long_text} ü", "é ü", 200_000),
    ]
    docs_df = with_clashing_columns(documents(spark, [case[:2] for case in cases]))
    result = remove_repeated_passages(docs_df, 3)
    assert (
        set(result.columns) == {*docs_df.columns, "n_removed"}
        and len(result.columns) == len(docs_df.columns) + 1
    )
    expected = [
        (doc_id, expected_text, n_removed, "extra", "extra")
        for doc_id, _, expected_text, n_removed in cases
    ]
    assert_same_rows(
        result.select("doc_id", "text", "n_removed", "shard", "id"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
