from collections import Counter, defaultdict
from itertools import islice

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetledger.llm.language import train_language_model
from fleetledger.llm.packing import load_tokenizer
from tests.llm.corpora import (
    documents,
    replace_random_words,
    generate_words,
    with_clashing_columns,
)

_SCHEMA = "doc_id long, text string, lang string"
_ORIGINAL = generate_words("original", 200)
_PASSAGE = generate_words("passage", 60)
_ITEM = generate_words("item", 20)
_ROWS = [
    (1, _ORIGINAL, "aa"),
    (2, _ORIGINAL, "aa"),
    (3, replace_random_words(_ORIGINAL, 3, 2), "aa"),
    (4, generate_words(4, 100) + _PASSAGE, "aa"),
    (5, _PASSAGE + generate_words(5, 100), "aa"),
    (6, _PASSAGE, "aa"),
    (7, generate_words(7, 50) + _ITEM[5:15], "aa"),
    (8, generate_words(8, 50) + _ITEM[5:14] + _PASSAGE[:49], None),
    (9, "1 2 3", "aa"),
    (10, None, "aa"),
    (11, "", None),
    (None, generate_words("unnamed", 9), "aa"),
    *[(12, generate_words(12, 9), "aa")] * 2,
    (13, generate_words("long", 100_000), "aa"),
]


@pytest.fixture
def folder(spark, tmp_path) -> str:
    documents(spark, [(1, _ITEM)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_each_stage_changes_only_targeted_rows(spark, folder):
    df = with_clashing_columns(
        documents(spark, _ROWS, _SCHEMA).withColumn(
            "n_chars", F.length("text").cast("long")
        )
    )
    input_dtypes, expected = df.dtypes, [row.asDict() for row in df.collect()]
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{9, 10, 11}, {2, 3}, {6}, {7}], strict=False
    ):
        stage(spark, df, folder).write.parquet(f"{folder}/{name}")
        df = spark.read.parquet(f"{folder}/{name}")
        expected = [row for row in expected if row["doc_id"] not in dropped_ids]
        if name == "substring_dedup":
            remaining_text = " ".join(generate_words(5, 100))
            next(row for row in expected if row["doc_id"] == 5).update(
                text=remaining_text, n_chars=len(remaining_text)
            )
        assert df.dtypes == input_dtypes
        assert sorted(repr(row.asDict()) for row in df.collect()) == sorted(
            map(repr, expected)
        )

    chunks = defaultdict(dict)
    for row in corpus_pipeline.pack_for_training(spark, df, folder).collect():
        tokens = iter(row.token_ids)
        for doc_id, start, length in zip(
            row.doc_ids, row.piece_starts, row.piece_lengths, strict=True
        ):
            chunks[doc_id][start] = [next(tokens) for _ in range(length)]
    tokenizer = load_tokenizer()
    actual = {
        doc_id: [token for start in sorted(doc) for token in doc[start]]
        for doc_id, doc in chunks.items()
    }
    assert actual == {
        row["doc_id"]: [*tokenizer.encode_ordinary(row["text"]), tokenizer.eot_token]
        for row in expected
    }


def test_unlabelled_corpus_uses_saved_model_and_packs_without_truncation(spark, folder):
    train_language_model(documents(spark, _ROWS[:4], _SCHEMA)).save(
        spark, f"{folder}/language_model"
    )
    long_text = "a" + " " * 1_100_000 + "b" + "\n" * 1_100_000 + "c"
    documents(spark, [row[:2] for row in _ROWS[:-1]] + [(14, long_text)]).write.parquet(
        f"{folder}/documents.parquet"
    )
    chunks = []
    for row in corpus_pipeline.run(spark, folder).toArrow().to_pylist():
        tokens = iter(row["token_ids"])
        for doc_id, start, length in zip(
            row["doc_ids"], row["piece_starts"], row["piece_lengths"], strict=True
        ):
            chunks.append((doc_id, start, list(islice(tokens, length))))
    assert Counter(doc_id for doc_id, start, _ in chunks if not start) == Counter(
        [1, 4, 5, 8, None, 12, 12, 14]
    )
    long_text_chunks = sorted(chunk for chunk in chunks if chunk[0] == 14)
    assert (
        load_tokenizer().decode(
            [token for *_, tokens in long_text_chunks for token in tokens][:-1]
        )
        == long_text
    )


def test_keeps_all_documents_when_labels_and_model_are_missing(spark, folder):
    unlabelled_df = documents(
        spark, [(1, "some words", None), (2, None, None)], _SCHEMA
    )
    for docs_df in (unlabelled_df, unlabelled_df.drop("lang")):
        with pytest.warns(UserWarning, match="all documents are kept"):
            assert (
                corpus_pipeline.keep_identified_languages(
                    spark, docs_df, folder
                ).count()
                == 2
            )


def test_empty_input_returns_no_sequences(spark, folder):
    documents(spark, [], _SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
