import base64
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetledger.llm.packing import (
    DEFAULT_COSTS,
    best_fit,
    tokenize_document,
    load_tokenizer,
    pack_sequences,
)
from tests.llm.corpora import documents, generate_words, with_clashing_columns


@pytest.fixture(scope="module")
def tokenizer(tmp_path_factory):
    """Build a minimal BPE tokenizer with all 256 byte tokens and a few merges."""
    tokens = [bytes([byte]) for byte in range(256)] + [
        b" w",
        b"12",
        b"\n\n",
        b"  ",
        b"'s",
        b"it",
        b".'",
        "é".encode(),
    ]
    path = tmp_path_factory.mktemp("tokenizer") / "tiny.tiktoken"
    path.write_bytes(
        b"".join(
            b"%s %d\n" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        )
    )
    return load_tokenizer(path)


def _run_best_fit(lengths: list[int], costs: dict) -> list[tuple]:
    return [
        (bin_.capacity, [lengths[item] for item in bin_.items])
        for bin_ in best_fit(lengths, costs)
    ]


def test_places_item_in_tightest_fitting_bin():
    assert _run_best_fit([1, 6, 7, 3], {10: 1}) == [(10, [7, 3]), (10, [6, 1])]
    assert _run_best_fit([8, 5, 4, 1], {10: 1}) == [(10, [8]), (10, [5, 4, 1])]


def test_opens_bin_with_lowest_cost_per_token_and_downsizes_last_bin():
    assert _run_best_fit([6] * 4, {8: 8, 10: 9, 18: 18}) == [(18, [6, 6, 6]), (8, [6])]
    assert _run_best_fit([7, 7, 3], {8: 8, 10: 9}) == [(10, [7, 3]), (8, [7])]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 8192), max_size=60))
def test_packs_each_item_once_and_uses_smallest_sufficient_capacity(lengths):
    bins = best_fit(lengths, DEFAULT_COSTS)
    assert sorted(item for bin_ in bins for item in bin_.items) == list(
        range(len(lengths))
    )
    for bin_ in bins:
        assert bin_.used == sum(lengths[item] for item in bin_.items)
        assert bin_.capacity == min(size for size in DEFAULT_COSTS if size >= bin_.used)


def _naive_best_fit(lengths: list[int], costs: dict) -> list[tuple]:
    pending, bins = (
        sorted(range(len(lengths)), key=lambda item: (-lengths[item], item)),
        [],
    )

    def get_load(items: list[int]) -> int:
        return sum(lengths[item] for item in items)

    def cost_per_token(capacity: int) -> float:
        filled = 0
        for item in pending:
            filled += lengths[item] if filled + lengths[item] <= capacity else 0
        return costs[capacity] / filled

    while pending:
        size = lengths[pending[0]]
        if not (
            candidates := [bin_ for bin_ in bins if get_load(bin_[1]) + size <= bin_[0]]
        ):
            bins += (
                candidates := [
                    (
                        min(
                            (cap for cap in sorted(costs) if cap >= size),
                            key=cost_per_token,
                        ),
                        [],
                    )
                ]
            )
        min(candidates, key=lambda bin_: bin_[0] - get_load(bin_[1]))[1].append(
            pending.pop(0)
        )
    return [
        (
            min(
                (cap for cap in sorted(costs) if cap >= get_load(items)), key=costs.get
            ),
            items,
        )
        for _, items in bins
    ]


def _brute_force_min_cost(lengths: list[int], costs: dict, loads: tuple = ()) -> float:
    """Return the minimum packing cost by trying every item in every bin."""
    if not lengths:
        return sum(
            min(cost for capacity, cost in costs.items() if capacity >= load)
            for load in loads
        )
    choices = [
        (*loads[:i], load + lengths[0], *loads[i + 1 :])
        for i, load in enumerate((*loads, 0))
    ]
    return min(
        _brute_force_min_cost(lengths[1:], costs, choice)
        for choice in choices
        if max(choice) <= max(costs)
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 24), max_size=40))
def test_bins_match_naive_best_fit(lengths):
    costs = {8: 10, 12: 13, 24: 25}
    assert [
        (bin_.capacity, bin_.items) for bin_ in best_fit(lengths, costs)
    ] == _naive_best_fit(lengths, costs)


def test_cost_is_near_optimal_for_small_inputs():
    rng = random.Random(0)
    costs = {8: 10, 12: 13, 24: 25}
    cost_ratios = []
    for _ in range(200):
        lengths = [rng.randint(1, 24) for _ in range(7)]
        cost = sum(costs[bin_.capacity] for bin_ in best_fit(lengths, costs))
        cost_ratios.append(cost / _brute_force_min_cost(lengths, costs))
    assert (
        min(cost_ratios) == 1
        and max(cost_ratios) < 1.25
        and sum(cost_ratios) / len(cost_ratios) < 1.02
    )


def test_packing_equal_length_documents_is_order_independent(spark, tokenizer):
    rows = [(i // 2, text) for i, text in enumerate("badcfehg")]
    for input_rows in (rows, rows[::-1]):
        sequences = sorted(
            pack_sequences(documents(spark, input_rows), tokenizer, {6: 1}).collect()
        )
        assert [tokenizer.decode(row.token_ids[::2]) for row in sequences] == [
            "abc",
            "def",
            "gh",
        ]


@pytest.mark.parametrize("unit", [" ", "\n", " \t\u3000\x85", "a", "7", "?"])
def test_tokenization_round_trips_millions_of_repeated_characters(tokenizer, unit):
    text = "a" + unit * (5_000_000 // len(unit)) + "b"
    assert tokenizer.decode(tokenize_document(tokenizer, text)[:-1].tolist()) == text


def test_missing_vocabulary_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    with pytest.raises(FileNotFoundError, match="TOKENIZER_DIR"):
        load_tokenizer()


def test_padding_is_under_one_percent_at_default_shard_size(spark, tokenizer):
    docs_df = documents(spark, [(i, generate_words(i, i % 40)) for i in range(400)])
    sequences = pack_sequences(docs_df, tokenizer).collect()
    assert sum(row.n_tokens for row in sequences) > 0.99 * sum(
        row.capacity for row in sequences
    )


def test_sequences_contain_every_input_token_exactly_once(spark, tokenizer):
    rows = [(i, " ".join(generate_words(i, i % 40))) for i in range(400)]
    rows += [
        (400, None),
        (401, ""),
        (None, "it's  é\n\n.'s <|endoftext|>   w"),
        rows[7],
        (402, "w12 " * 100_000),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    sequences = pack_sequences(
        docs_df, tokenizer, {64: 72, 128: 136, 256: 280}, shard_bytes=150_000
    ).collect()
    chunks = Counter()
    for row in sequences:
        assert (
            sum(row.piece_lengths) == len(row.token_ids) == row.n_tokens <= row.capacity
        )
        tokens = iter(row.token_ids)
        for doc_id, start, length in zip(
            row.doc_ids, row.piece_starts, row.piece_lengths, strict=True
        ):
            chunks[doc_id, start, tuple(next(tokens) for _ in range(length))] += 1
    tokenized = [
        (doc_id, [*tokenizer.encode_ordinary(text or ""), tokenizer.eot_token])
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, i, tuple(ids[i : i + 256]))
        for doc_id, ids in tokenized
        for i in range(0, len(ids), 256)
    ]
    assert chunks == Counter(expected)
    assert len({row.sequence_id for row in sequences}) == len(sequences)


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert pack_sequences(documents(spark, []), tokenizer).count() == 0
