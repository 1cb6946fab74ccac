"""Collocation detection: bigrams that occur more often than chance (Dunning, Computational Linguistics, 1993)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, log, when

from fleetledger.operators.frames import summarize
from fleetledger.operators.skew import lookup_join, spread
from fleetledger.storage.workspace import stage_as_parquet

_BIGRAM_COLUMNS = ["first_word", "second_word"]


def _log_likelihood_ratio(
    joint_count: Column, first_count: Column, second_count: Column, total: float
) -> Column:
    """Compute G-squared for the 2x2 contingency table of ``total`` bigrams from its joint and marginal counts."""
    cells = [
        (joint_count, first_count, second_count),
        (first_count - joint_count, first_count, total - second_count),
        (second_count - joint_count, total - first_count, second_count),
        (
            total - first_count - second_count + joint_count,
            total - first_count,
            total - second_count,
        ),
    ]
    terms = (
        when(
            observed > 0, observed * log(observed * total / row_total / col_total)
        ).otherwise(0)
        for observed, row_total, col_total in cells
    )
    return 2 * sum(terms)


def find_collocations(tokens: DataFrame, min_documents: int) -> DataFrame:
    """Return the bigrams that appear in at least ``min_documents`` documents and more often than expected.

    ``tokens`` has one row per word occurrence, with columns doc_id, position and word. The result has first_word,
    second_word, occurrences, documents, expected (the count if words were independent) and strength (the log-likelihood
    ratio against independence). Expected counts are based on all bigrams, including those too rare to be returned.

    Only tokens of the same document must share a task, so more input adds tasks rather than enlarging them. Bigrams are
    pre-aggregated before the shuffle, and the joins handle skew from words with many distinct neighbors.
    """
    tokens = spread(tokens, tokens.count(), ["doc_id"])
    next_word = lead("word").over(Window.partitionBy("doc_id").orderBy("position"))
    bigrams = (
        tokens.select("doc_id", "word", next_word)
        .toDF("doc_id", *_BIGRAM_COLUMNS)
        .dropna()
    )
    per_document = summarize(bigrams, ["doc_id", *_BIGRAM_COLUMNS], repeats="count(*)")
    bigram_counts = stage_as_parquet(
        summarize(
            per_document,
            _BIGRAM_COLUMNS,
            occurrences="sum(repeats)",
            documents="count(*)",
        )
    )
    total = float(bigram_counts.agg(F.sum("occurrences")).first()[0] or 1)

    frequent_bigrams = bigram_counts.filter(col("documents") >= min_documents)
    for word_col in _BIGRAM_COLUMNS:
        marginals = stage_as_parquet(
            summarize(
                bigram_counts,
                [word_col],
                partners="count(*)",
                **{f"with_{word_col}": "sum(occurrences)"},
            )
        )
        frequent_bigrams = lookup_join(
            frequent_bigrams, marginals, [word_col], counted="partners"
        ).drop("partners")
    joint_count, first_count, second_count = (
        col(name).cast("double")
        for name in ("occurrences", *map("with_{}".format, _BIGRAM_COLUMNS))
    )
    return frequent_bigrams.filter(
        joint_count * total > first_count * second_count
    ).select(
        *bigram_counts.columns,
        (first_count * second_count / total).alias("expected"),
        _log_likelihood_ratio(joint_count, first_count, second_count, total).alias(
            "strength"
        ),
    )
