import math
import random
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pytest

from fleetledger.llm import toxicity
from fleetledger.llm.toxicity import (
    estimate_model,
    score_toxicity,
    train_toxicity_model,
)
from fleetledger.storage.workspace import workbench
from tests.checking import assert_same_rows, collect_rows
from tests.llm.corpora import documents, with_clashing_columns

_LABEL_SCHEMA = "doc_id long, toxic int"


def _generate_text(seed: int, is_toxic: bool) -> str:
    """Generate synthetic text.

    Toxic texts contain an invented insult, or a bigram of common words that never occurs in non-toxic texts.
    """
    rng = random.Random(seed)
    words = [f"w{int(rng.paretovariate(0.4))}" for _ in range(60)] + [
        "get up",
        "not lost",
    ]
    words += [rng.choice(["grumbler", "get lost"])] * 2 if is_toxic else []
    rng.shuffle(words)
    return " ".join(words)


def _train(spark, **options):
    rows = [(doc_id, _generate_text(doc_id, doc_id % 6 == 0)) for doc_id in range(900)]
    rows += [(None, "w1"), (900, None), (901, "w1")]
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(901)] + [
        (None, 1),
        (901, None),
        (0, 0),
        (6, 1),
    ]
    input_dfs = (
        with_clashing_columns(documents(spark, *args))
        for args in ((rows,), (labels, _LABEL_SCHEMA))
    )
    return train_toxicity_model(*input_dfs, **options)


def _score_texts(spark, model, texts: list[str]) -> np.ndarray:
    """Return the contrasts and toxicity scores of the texts, in input order."""
    scored_df = score_toxicity(documents(spark, list(enumerate(texts))), model)
    return np.array(
        sorted(scored_df.select("doc_id", "contrast", "score").collect())
    ).T[1:]


@pytest.fixture(scope="module")
def model(spark):
    return _train(spark)


def test_classifies_unseen_texts_by_words_and_word_order(spark, model):
    is_toxic = np.arange(400) % 2 == 0
    _, scores = _score_texts(
        spark,
        model,
        [_generate_text(1000 + i, label) for i, label in enumerate(is_toxic)],
    )
    assert ((scores >= 0.7) == is_toxic).mean() > 0.98


def _prune_and_discount(counts: Counter, support: Counter, min_support: int) -> dict:
    n1, n2 = (
        max(sum(count == frequency for count in counts.values()), 1)
        for frequency in (1, 2)
    )
    return {
        key: count - n1 / (n1 + 2 * n2)
        for key, count in counts.items()
        if support[key] >= min_support
    }


class _KneserNey:
    """Dictionary-based reference implementation of a Kneser-Ney bigram model for one class."""

    def __init__(self, texts: list[str], min_texts: int, min_contexts: int):
        bigrams = [list(pairwise(["", *text.split()])) for text in texts]
        self.counts = Counter(bigram for doc in bigrams for bigram in doc)
        self.kept_pairs = _prune_and_discount(
            self.counts,
            Counter(bigram for doc in bigrams for bigram in set(doc)),
            min_texts,
        )
        self.continuations = Counter(word for _, word in self.counts)
        self.kept_words = _prune_and_discount(
            self.continuations, self.continuations, min_contexts
        )
        self.given_up = self.continuations - Counter(self.kept_words)

    def probability(self, context: str, word: str, shared_mass: Counter) -> float:
        backoff_mass = (
            self.given_up.total() * shared_mass.get(word, 1) / (shared_mass.total() + 1)
        )
        unigram_prob = (
            self.kept_words.get(word, 0) + backoff_mass
        ) / self.continuations.total()
        if not (
            total := sum(
                count for bigram, count in self.counts.items() if bigram[0] == context
            )
        ):
            return unigram_prob
        retained_mass = sum(
            count for bigram, count in self.kept_pairs.items() if bigram[0] == context
        )
        return (
            self.kept_pairs.get((context, word), 0)
            + (total - retained_mass) * unigram_prob
        ) / total


def _run_estimate_model(spark, rows: list[tuple], min_texts: int, min_contexts: int):
    with workbench(spark) as workspace:
        return estimate_model(
            documents(spark, rows, "text string, label int"),
            min_texts,
            min_contexts,
            workspace,
        )


@pytest.mark.parametrize(
    ("min_texts", "min_contexts", "share"), [(1, 1, 1.0), (8, 4, 0.01)]
)
def test_contrasts_match_reference_kneser_ney(spark, min_texts, min_contexts, share):
    rows = [(_generate_text(i, i % 4 == 0), int(i % 4 == 0)) for i in range(80)]
    non_toxic, toxic = (
        _KneserNey([row[0] for row in rows if row[1] == label], min_texts, min_contexts)
        for label in (0, 1)
    )
    texts = [_generate_text(i, i % 2 == 0) for i in range(76, 84)]
    shared_mass = non_toxic.given_up + toxic.given_up
    expected = []
    for bigrams in (list(pairwise(["", *text.split()])) for text in texts):
        ratios = (
            toxic.probability(*bigram, shared_mass)
            / non_toxic.probability(*bigram, shared_mass)
            for bigram in bigrams
        )
        expected.append(
            sum(math.log(share * ratio + 1 - share) for ratio in ratios) / len(bigrams)
        )
    estimated_model = replace(
        _run_estimate_model(spark, rows, min_texts, min_contexts), share=share
    )
    assert np.allclose(
        _score_texts(spark, estimated_model, texts)[0], expected, rtol=1e-9, atol=0
    )


def test_backoff_uses_continuation_counts_instead_of_word_frequency(spark):
    rows = [
        ("pied grumbler " * 50, 1),
        (" ".join(f"w{i} moaner" for i in range(10)), 1),
        (_generate_text(1, False), 0),
    ]
    contrasts, _ = _score_texts(
        spark,
        _run_estimate_model(spark, rows, 1, 1),
        ["unseen grumbler", "unseen moaner"],
    )
    assert contrasts[0] < contrasts[1]


def test_deduplicates_training_texts(spark):
    rows = [(doc_id, _generate_text(doc_id, doc_id % 3 == 0)) for doc_id in range(30)]
    duplicated_rows = (
        rows + rows[:9] * 10 + [(doc_id + 30, text) for doc_id, text in rows]
    )
    labels_df = documents(
        spark, [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(60)], _LABEL_SCHEMA
    )
    expected, actual = (
        train_toxicity_model(documents(spark, data), labels_df)
        for data in (rows, duplicated_rows)
    )
    assert_same_rows(actual.entries, collect_rows(expected.entries))


def test_both_class_models_are_valid_distributions_for_every_context(model):
    tables = model.collected()
    vocabulary = np.append(tables.unigrams.keys, 0)
    assert len(tables.backoffs.keys)
    for context in [*tables.backoffs.keys, 12345]:
        backoff_probs = (
            tables.backoffs[np.array([context])] * tables.unigrams[vocabulary]
        )
        probs = tables.bigrams[context << 32 | vocabulary] + backoff_probs
        assert probs.min() > 0 and np.allclose(probs.sum(axis=0), 1)


def test_scores_match_when_labels_and_entries_exceed_broadcast_thresholds(
    spark, strained, model, monkeypatch
):
    texts = (
        [_generate_text(i, i % 2 == 0) for i in range(20)]
        + ["get lost"] * 15
        + [None] * 15
        + ["", "unseen"]
    )
    expected = _score_texts(spark, model, texts)
    monkeypatch.setattr(toxicity, "_BROADCAST_LABELS", 0)
    monkeypatch.setattr(toxicity, "_BROADCAST_ENTRIES", 0)
    monkeypatch.delattr(toxicity.ToxicityModel, "collected")
    assert np.allclose(_score_texts(strained, _train(strained), texts), expected)


def test_model_retains_all_discriminative_words_as_corpus_grows(spark):
    for n_insults in (10, 200):
        suffixes = [f"insult{i}" for i in range(n_insults)] * 20 + [
            "friend"
        ] * 20 * n_insults
        rows = [
            (doc_id, f"hello n{doc_id} {suffix}")
            for doc_id, suffix in enumerate(suffixes)
        ]
        labels = [(doc_id, int("insult" in text)) for doc_id, text in rows]
        trained_model = train_toxicity_model(
            documents(spark, rows), documents(spark, labels, _LABEL_SCHEMA)
        )
        assert (
            trained_model.entries.filter(
                "part = 'word' AND toxic > 2 * ordinary"
            ).count()
            == n_insults
        )


@pytest.mark.parametrize("broadcast_entries", [0, 10**6])
def test_handles_edge_case_rows(spark, model, monkeypatch, broadcast_entries):
    monkeypatch.setattr(toxicity, "_BROADCAST_ENTRIES", broadcast_entries)
    long_text = " ".join(
        [_generate_text(1, False)] * 100 + [_generate_text(2, True)] * 3000
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, long_text),
        (None, "GRUMBLER!"),
        (None, "GRUMBLER!"),
    ]
    scored_df = score_toxicity(with_clashing_columns(documents(spark, rows)), model)
    expected = [(doc_id, 0.0, "extra") for doc_id in (1, 2, 3)] + [
        (doc_id, 1.0, "extra") for doc_id in (4, None, None)
    ]
    assert_same_rows(
        scored_df.selectExpr("doc_id", "IF(score < 0.7, score, 1)", "id"), expected
    )
    assert score_toxicity(documents(spark, []), model).count() == 0


@pytest.mark.parametrize("labels", [[], [(doc_id, 1) for doc_id in range(9)]])
def test_scores_are_zero_when_either_class_is_missing(spark, labels):
    docs_df = documents(
        spark, [(doc_id, _generate_text(doc_id, True)) for doc_id in range(9)]
    )
    untrained_model = train_toxicity_model(
        docs_df, documents(spark, labels, _LABEL_SCHEMA)
    )
    assert {
        row.score for row in score_toxicity(docs_df, untrained_model).collect()
    } == {0}
    assert score_toxicity(documents(spark, []), untrained_model).count() == 0
