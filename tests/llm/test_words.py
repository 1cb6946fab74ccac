import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetledger.llm.tasks import split_into_shards
from fleetledger.llm.words import (
    ALPHANUMERIC_LOWER,
    WHITESPACE_DELIMITED,
    TokenizedTexts,
)
from tests.llm.corpora import documents

_TEXTS = st.lists(
    st.none() | st.text("aB1é \x00.  \n\t", max_size=60), min_size=1, max_size=5
)


@pytest.mark.parametrize(
    ("rule", "pattern", "fold"),
    [
        (WHITESPACE_DELIMITED, rb"[^\x20\x09-\x0D]+", bytes),
        (ALPHANUMERIC_LOWER, rb"[0-9a-z\x80-\xff]+", bytes.lower),
    ],
    ids=["between spaces", "alphanumeric"],
)
@settings(deadline=None, database=None)
@given(texts=_TEXTS)
def test_tokenization_matches_reference_regex(rule, pattern, fold, texts):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()), rule)
    expected = [re.findall(pattern, fold((text or "").encode())) for text in texts]
    assert tokenized.counts.tolist() == [len(tokens) for tokens in expected]
    assert [tokenized.phrase(i, i + 1) for i in range(len(tokenized))] == sum(
        expected, []
    )


def test_token_hash_depends_on_every_byte_at_any_length():
    variants = {
        "a" * prefix_len + "b" + "a" * suffix_len
        for prefix_len in range(45)
        for suffix_len in range(45 - prefix_len)
    } | {"a\0", "a"}
    hashes = TokenizedTexts(
        pa.array([" ".join(variants)] * 2), WHITESPACE_DELIMITED
    ).hashes.reshape(2, -1)
    assert np.array_equal(*hashes) and len(set(hashes[0])) == len(variants)


def test_window_hashes_match_iff_tokens_match():
    text = " ".join(np.random.default_rng(0).choice(["a", "b", "c"], 3000))
    tokenized = TokenizedTexts(pa.array([text, "a b", text]), WHITESPACE_DELIMITED)
    hashes = tokenized.window_hashes(6)
    starts = tokenized.window_starts(6)
    pairs = {(tokenized.phrase(start, start + 6), hashes[start]) for start in starts}
    assert len(starts) == 2 * 2995 and len(pairs) == len(dict(pairs)) == len(
        set(hashes[starts])
    )


def test_rows_with_duplicate_ids_are_distributed_across_shards(spark):
    df = documents(spark, [(None, "x" * 744)] * 400, "id long, text string")
    shards = split_into_shards(df, 50_000)
    row_counts = [
        row["count"] for row in shards.rows.groupBy("shard").count().collect()
    ]
    assert (
        shards.count == len(row_counts) == 8
        and sum(row_counts) == 400
        and max(row_counts) < 80
    )
