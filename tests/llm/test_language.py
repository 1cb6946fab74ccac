import random
import string
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from fleetledger.llm.arrays import GOLDEN_RATIO_64
from fleetledger.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from fleetledger.models.training import NotConverged
from tests.checking import assert_same_rows
from tests.llm.corpora import documents, with_clashing_columns

# Synthetic languages that share half of their syllables.
_SYLLABLES = {
    "aa": "ka ti mo ru en os",
    "bb": "sch ul gä pf en os",
    "cc": "eau qué oi ru ti en",
}
_SCHEMA = "doc_id long, text string, lang string"


def _generate_text(language: str, n_words: int, rng: random.Random) -> str:
    syllables = _SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    languages = rng.choices(list(_SYLLABLES), [8, 1, 1], k=1500)
    rows = [
        (doc_id, _generate_text(language, 40, rng), language)
        for doc_id, language in enumerate(languages)
    ]
    rows += [(None, None, "dd"), (1, "123", "ee"), (2, "kati", None), *[rows[0]] * 500]
    rows += [(doc_id, "kamo " * 2_000_000 + "ti" * doc_id, "aa") for doc_id in range(3)]
    return train_language_model(
        with_clashing_columns(documents(spark, rows, _SCHEMA)), max_rows=450
    )


def test_identifies_unseen_texts_and_calibrates_short_text_scores(model):
    rng = random.Random(1)
    languages = rng.choices(list(_SYLLABLES), k=1500)
    assert model.languages == ("aa", "bb", "cc")
    predicted, scores = model.predict(
        pa.array([_generate_text(language, 20, rng) for language in languages])
    )
    assert (predicted == languages).mean() > 0.995 and scores.mean() > 0.99
    predicted, scores = model.predict(
        pa.array([_generate_text(language, 1, rng) for language in languages])
    )
    hits = predicted == languages
    assert (
        abs(hits.mean() - scores.mean()) < 0.06
        and hits[scores < 0.65].mean() < 0.7 < hits[scores >= 0.65].mean()
    )


def test_predictions_match_naive_subword_loop(model):
    texts = ["Kati, 12 osen!", "ru", "EAUQUÉ en schulgä"]
    expected = []
    for text in texts:
        padded = f" {' '.join(''.join(filter(str.isalpha, word)) for word in text.lower().split() if word != '12')} "
        data, total = padded.encode(), np.zeros(len(model.weights))
        for subword in (
            data[i : i + size]
            for size in (2, 3, 4, 5)
            for i in range(len(data) - size + 1)
        ):
            if b" " not in subword[1:-1]:
                total += model.embeddings[
                    int.from_bytes(subword, "little") * int(GOLDEN_RATIO_64) % 2**64
                    >> 64 - 17
                ]
        size = len(data) - 1
        exps = np.exp(
            total
            / (4 * size)
            @ model.weights
            * model.sharpness
            * size
            / (size + model.damping)
        )
        expected.append(
            (
                model.languages[exps.argmax()],
                pytest.approx(exps.max() / exps.sum(), rel=1e-4),
            )
        )
    assert list(zip(*model.predict(pa.array(texts)), strict=True)) == expected


def test_breaks_ties_by_language_sort_order(model):
    tied_model = replace(model, weights=model.weights[:, [0, 2, 2]])
    assert tied_model.predict(pa.array(["eau qué oi " * 9]))[0].tolist() == ["bb"]


def test_save_and_load_preserves_predictions(spark, model, output):
    model.save(spark, output)
    texts = pa.array(["kati", "schul en", None])
    assert np.array_equal(
        LanguageModel.load(spark, output).predict(texts), model.predict(texts)
    )


def test_learns_sixty_languages_with_default_parameters(spark):
    rng = random.Random(0)
    all_syllables = [
        consonant + vowel
        for consonant in string.ascii_lowercase[10:]
        for vowel in "aei"
    ]
    syllables = {f"l{i:02}": rng.sample(all_syllables, 20) for i in range(60)}

    def make_text(language: str) -> str:
        return " ".join(
            "".join(rng.choices(syllables[language], k=rng.randint(1, 3)))
            for _ in range(30)
        )

    rows = [(0, make_text(language), language) for language in [*syllables] * 60]
    labels = [*syllables] * 20
    predicted, scores = train_language_model(documents(spark, rows, _SCHEMA)).predict(
        pa.array(map(make_text, labels))
    )
    assert (predicted == labels).mean() > 0.97 and (scores < 0.65).mean() < 0.03


def test_training_raises_on_non_convergence_or_too_many_languages(spark):
    docs_df = documents(
        spark,
        [(0, syllables, language) for language, syllables in _SYLLABLES.items()],
        _SCHEMA,
    )
    with pytest.raises(NotConverged):
        train_language_model(docs_df, max_steps=400)
    with pytest.raises(ValueError, match="max_languages"):
        train_language_model(docs_df, max_languages=2)


def test_handles_edge_case_rows(spark, model):
    long_text = "kamo " * 2000 + "schulpf " * 300_000
    rows = [
        (1, None),
        (2, ""),
        (3, "12 … ?"),
        (4, long_text),
        (None, "SCHULGÄ PFUL"),
        (None, "SCHULGÄ PFUL"),
    ]
    result_df = identify_languages(with_clashing_columns(documents(spark, rows)), model)
    expected = [(doc_id, "und", 0.0, True, "extra") for doc_id in (1, 2, 3)]
    expected += [(doc_id, "bb", 1.0, False, "extra") for doc_id in (4, None, None)]
    assert_same_rows(
        result_df.selectExpr(
            "doc_id", "lang_pred", "round(score, 2)", "rejected", "id"
        ),
        expected,
    )


def test_rejects_unseen_script(spark, model):
    result = identify_languages(
        documents(spark, [(1, "съешь же ещё этих мягких булок " * 20)]), model
    ).first()
    assert result.rejected and result.lang_pred in model.languages


def test_handles_single_row_and_empty_training_sets(spark):
    single_row_df = documents(spark, [(1, "word", "aa")], _SCHEMA)
    empty_df = documents(spark, [], _SCHEMA)
    assert identify_languages(
        single_row_df, train_language_model(single_row_df)
    ).first()[3:] == ("aa", 1.0, False)
    untrained_model = train_language_model(empty_df)
    assert identify_languages(single_row_df, untrained_model).first()[3:] == (
        "und",
        0.0,
        True,
    )
    assert identify_languages(empty_df, untrained_model).count() == 0
