"""Toxicity scoring by the log-likelihood ratio (contrast) of toxic and ordinary interpolated Kneser-Ney bigram models.

Each class has three levels. Bigram counts are reduced by absolute discounting. The discounted mass is redistributed by
continuation counts (the number of distinct words that precede each word), which are discounted in turn. The mass
discounted from those is pooled across both classes into one shared backoff distribution. Each discount is estimated
from the number of counts equal to 1 and 2.

An n-gram that is rare in a class is fully discounted, so it contributes only through the shared counts. Otherwise the
small toxic class would overfit its training pages and flag any text that shares a passage with one.

Most words in a toxic document are harmless, so its likelihood is a mixture: each word comes from the toxic model with
a small mixture weight, the *share*, and otherwise from the ordinary model. A share of 1 gives the plain ratio.

The model is a stored table that grows with the corpus. A small model is broadcast to the tasks; with a large one, each
task looks up only the entries that its texts need.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    asinh,
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    make_valid_utf8,
    pmod,
    rint,
    sha2,
    shiftright,
    tanh,
    unhex,
    xxhash64,
)

from fleetledger.llm.arrays import find, lengths_to_offsets, concat_ranges, run_starts
from fleetledger.llm.post import BUNDLE_SCHEMA, Letters, Post, delivered
from fleetledger.llm.tasks import (
    annotate,
    make_batch_builder,
    split_into_shards,
    map_texts,
    named,
    group_by_partition_id,
    chunk_texts,
    temp_column_name,
)
from fleetledger.llm.words import ALPHANUMERIC_LOWER, TokenizedTexts
from fleetledger.operators.frames import (
    create_literal_df,
    stack,
    summarize,
    sum_aggregates,
)
from fleetledger.operators.skew import lookup_join
from fleetledger.storage.workspace import IntermediateStore, stage_as_parquet, workbench

# Count columns, ordered by label (0, 1).
_CLASSES = ("ordinary", "toxic")
_DISCOUNTED_COUNT_COLUMNS = tuple(f"own_{name}" for name in _CLASSES)
_TEXT_COUNT_COLUMNS = tuple(f"{name}_texts" for name in _CLASSES)

# Broadcast threshold for labels (24 bytes each). Larger label sets use a shuffle join.
_BROADCAST_LABELS = 2_000_000

# Broadcast threshold for model entries (24 bytes each).
_BROADCAST_ENTRIES = 2_000_000

# For larger models: target entries per model partition, bytes per text shard, and number of passes. The corpus is
# split across several passes so that the shuffles of one pass use no more disk than the corpus itself.
_STATION_ENTRIES = 1_000_000
_SHARD_BYTES = 8 << 20
_TURNS = 4

_ENTRY_SCHEMA = "part string, key long, ordinary double, toxic double"
_ENTRY_DTYPE = np.dtype(
    [("part", "u1"), ("key", "<i8"), ("ordinary", "<f8"), ("toxic", "<f8")]
)
_CONTRAST_SCHEMA = "digest binary, contrasts array<double>"

# One in five labelled texts is held out from counting. The holdout set is used to select the mixture weight and
# calibrate the scores, with its squashed contrasts rounded to multiples of _CONTRAST_STEP.
_CALIBRATION_STRIDE = 5
_SHARES = (1.0, 0.1, 0.01, 0.001)
_CONTRAST_STEP = 0.01


def _hash_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's text index and a key packing the 32-bit hashes of the previous (0 if none) and current word."""
    words = TokenizedTexts(pc.utf8_lower(texts), ALPHANUMERIC_LOWER)
    current = np.maximum(words.hashes >> 32, 1)
    previous = np.roll(current, 1)
    previous[words.bounds[:-1][words.counts > 0]] = 0
    return np.repeat(np.arange(len(texts)), words.counts), (
        previous << 32 | current
    ).view(np.int64)


def _with_context_and_word(rows: DataFrame) -> DataFrame:
    """Unpack each row's bigram key into context and word columns."""
    return rows.withColumns(
        {
            "context": shiftright("bigram", 32),
            "word": col("bigram").bitwiseAND(0xFFFFFFFF),
        }
    )


def _squash_contrast(contrast: Column, share: Column | float) -> Column:
    """Scale small contrasts linearly and large ones logarithmically, so that outliers do not dominate calibration."""
    return asinh(contrast / share)


def _to_matrix(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    return np.stack([table[name].to_numpy().astype(float) for name in columns], axis=1)


@dataclass(frozen=True)
class _Table:
    """Lookup table from sorted keys to one value per class. The last row of values is the default for missing keys."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, entries: pa.Table, default: Sequence[float]) -> "_Table":
        entries = entries.sort_by("key")
        return cls(
            entries["key"].to_numpy(),
            np.vstack([_to_matrix(entries, _CLASSES), default]),
        )

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self.values.take(find(self.keys, keys), axis=0)


@dataclass(frozen=True)
class _TaskModel:
    """Model entries as in-memory lookup tables for use inside a task."""

    bigrams: _Table
    backoffs: _Table
    unigrams: _Table

    @classmethod
    def of(
        cls, entries: pa.Table, defaults: dict[str, tuple[float, float]]
    ) -> "_TaskModel":
        return cls(
            *(
                _Table.of(entries.filter(pc.field("part") == part), default)
                for part, default in defaults.items()
            )
        )

    def contrasts(self, shares: Sequence[float], texts: pa.Array) -> tuple[pa.Array]:
        text_indices, bigrams = _hash_bigrams(texts)
        # Lookups are several times faster with sorted keys.
        bigrams, inverse = np.unique(bigrams, return_inverse=True)
        ordinary, toxic = (
            self.bigrams[bigrams]
            + self.backoffs[bigrams >> 32] * self.unigrams[bigrams & 0xFFFFFFFF]
        ).T
        word_counts = np.bincount(text_indices, minlength=len(texts))
        log_ratios = (
            np.log(share * toxic / ordinary + (1 - share))[inverse] for share in shares
        )
        means = np.stack(
            [
                np.bincount(text_indices, llr, len(texts)) / np.maximum(word_counts, 1)
                for llr in log_ratios
            ],
            axis=1,
        )
        offsets = np.arange(len(texts) + 1) * len(shares)
        return (
            pa.ListArray.from_arrays(
                offsets, means.ravel(), mask=pa.array(word_counts == 0)
            ),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class bigram models: ``P(word | context) = bigram + context * word``, with each term stored under that part.

    ``entries`` is a stored table (part, key, ordinary, toxic) of ``size`` rows. Words retained by neither class map to
    one out-of-vocabulary token with the probabilities ``other_word``; distinguishing them would not change any ratio.
    """

    entries: DataFrame
    size: int
    other_word: tuple[float, float]
    share: float = 1.0
    slope: float = 1.0
    intercept: float = 0.0

    @property
    def unlisted(self) -> dict[str, tuple[float, float]]:
        """Default values for missing keys, by model part."""
        return {"bigram": (0.0, 0.0), "context": (1.0, 1.0), "word": self.other_word}

    def collected(self) -> _TaskModel:
        """Collect all entries into an in-memory model."""
        return _TaskModel.of(self.entries.toArrow(), self.unlisted)


def _partition_for_keys(keys: np.ndarray, num_partitions: int) -> np.ndarray:
    return (keys ^ keys >> 32) % num_partitions


def _build_lookup_requests(shard: pa.Table, num_partitions: int) -> Letters:
    """Build lookup requests for the distinct bigram, context and word keys in the shard's texts."""
    bigrams = np.concatenate(
        [_hash_bigrams(shard["text"][span])[1] for span in chunk_texts(shard["text"])]
    )
    keys = np.sort(np.concatenate([bigrams, bigrams >> 32, bigrams & 0xFFFFFFFF]))
    keys = keys[run_starts(keys)]
    keys = keys[np.argsort(_partition_for_keys(keys, num_partitions), kind="stable")]
    return Letters.of(
        shard["shard"][0].as_py(), _partition_for_keys(keys, num_partitions), keys
    )


def _build_lookup_responses(requests: Letters, entries: pa.Table) -> Letters:
    """Return the entries that match each requested key, across all parts of the model."""
    entries = entries.sort_by("key")
    records = np.rec.fromarrays(
        [entries[name].to_numpy() for name in _ENTRY_DTYPE.names], _ENTRY_DTYPE
    )
    starts, ends = (
        np.searchsorted(entries["key"].to_numpy(), requests.entries, side)
        for side in ("left", "right")
    )
    sizes = np.diff(
        lengths_to_offsets(ends - starts)[lengths_to_offsets(requests.sizes)]
    )
    return requests.replies(sizes, records[concat_ranges(starts, ends - starts)])


def _compute_contrasts_by_lookup(
    texts: DataFrame, model: ToxicityModel, shares: Sequence[float]
) -> DataFrame:
    """Return one row (digest, contrasts) per distinct text. Each shard fetches only the model entries it needs."""
    shards = split_into_shards(texts.withColumn("id", xxhash64("digest")), _SHARD_BYTES)
    defaults = model.unlisted
    num_partitions = max(shards.count, math.ceil(model.size / _STATION_ENTRIES))
    router = Post.between(num_partitions)
    make_batch = make_batch_builder(_CONTRAST_SCHEMA)

    def serve_lookups(bundles: pa.Table, entries: pa.Table) -> pa.Table:
        return router.dispatch(
            _build_lookup_responses(Letters.unbundled(bundles, np.int64), entries)
        )

    def score_shard(shard: pa.Table, bundles: pa.Table) -> pa.Table:
        records = Letters.unbundled(bundles, _ENTRY_DTYPE).entries
        entries = {name: records[name].copy() for name in _ENTRY_DTYPE.names}
        shard_model = _TaskModel.of(
            pa.table(entries | {"part": pa.array([*defaults]).take(entries["part"])}),
            defaults,
        )
        chunks = (shard[span].combine_chunks() for span in chunk_texts(shard["text"]))
        return pa.Table.from_batches(
            [
                make_batch(
                    chunk["digest"], *shard_model.contrasts(shares, chunk["text"])
                )
                for chunk in chunks
            ]
        )

    requests = shards.grouped().applyInArrow(
        lambda shard: router.dispatch(_build_lookup_requests(shard, num_partitions)),
        BUNDLE_SCHEMA,
    )
    entries = model.entries.withColumns(
        {
            "part": array_position(lit([*defaults]), col("part")) - 1,
            "stop": expr(f"int(pmod(key ^ shiftright(key, 32), {num_partitions}))"),
        }
    )
    requests, entries = (
        group_by_partition_id(df, "stop", num_partitions)
        for df in (delivered(requests, router, np.int64), entries)
    )
    responses = delivered(
        requests.cogroup(entries).applyInArrow(serve_lookups, BUNDLE_SCHEMA),
        router,
        _ENTRY_DTYPE,
    )
    cogrouped = shards.grouped().cogroup(
        shards.grouped(responses.withColumnRenamed("stop", "shard"))
    )
    return summarize(
        cogrouped.applyInArrow(score_shard, _CONTRAST_SCHEMA),
        ["digest"],
        contrasts="first(contrasts)",
    )


def _with_contrasts(
    rows: DataFrame, text: Column, model: ToxicityModel, shares: Sequence[float]
) -> DataFrame:
    """Add a contrast array with the per-word log-likelihood ratio for each share, or null if the text has no words."""
    if model.size <= _BROADCAST_ENTRIES:
        return annotate(
            rows,
            text,
            partial(model.collected().contrasts, shares),
            "contrast array<double>",
        )
    digest = unhex(sha2(text, 256))
    key_column = temp_column_name()
    result_column = temp_column_name()
    texts = rows.select(digest, text).toDF("digest", "text").filter("text IS NOT NULL")
    pass_results = []
    for pass_index in range(_TURNS):
        with workbench(rows.sparkSession) as store:
            pass_texts = store.table(
                texts.filter(f"pmod(xxhash64(text), {_TURNS}) = {pass_index}")
            )
            pass_results.append(
                stage_as_parquet(
                    _compute_contrasts_by_lookup(pass_texts, model, shares)
                )
            )
    joined = lookup_join(
        rows.withColumn(key_column, digest),
        stack(pass_results).toDF(key_column, result_column),
        [key_column],
        "left",
    )
    return joined.withColumn("contrast", col(result_column)).drop(
        key_column, result_column
    )


def _count_bigrams(labelled: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Return each bigram with its occurrence count and document frequency per class."""
    text_indices, bigrams = _hash_bigrams(labelled["text"])
    order = np.argsort(bigrams, kind="stable")
    text_indices = text_indices[order]
    bigrams = bigrams[order]
    first_in_text = np.zeros(len(order), np.int64)
    first_in_text[run_starts(bigrams, text_indices)] = 1
    is_toxic = labelled["label"].to_numpy()[text_indices]
    starts = run_starts(bigrams)
    indicators = (
        1 - is_toxic,
        is_toxic,
        first_in_text * (1 - is_toxic),
        first_in_text * is_toxic,
    )
    return bigrams[starts], *(
        np.add.reduceat(indicator, starts) for indicator in indicators
    )


def _discount_counts(
    counts: DataFrame, support_columns: Sequence[str], least: int
) -> DataFrame:
    """Add each class's discounted count, or 0 where its value in ``support_columns`` is below ``least``.

    The discount is ``n1 / (n1 + 2 * n2)``, where ``n1`` and ``n2`` are the numbers of counts equal to 1 and 2 (Ney,
    Essen and Kneser, 1994). Both are clamped to at least 1, which keeps the discount strictly between 0 and 1.
    """
    n1, n2 = (f"greatest(count_if({{0}} = {count}), 1)" for count in (1, 2))
    discounts = counts.selectExpr(
        *map(f"{n1} / ({n1} + 2 * {n2})".format, _CLASSES)
    ).first()
    classes = zip(
        _DISCOUNTED_COUNT_COLUMNS, _CLASSES, support_columns, discounts, strict=True
    )
    discounted = {
        alias: expr(f"IF({support} >= {least}, {name} - {discount}D, 0)")
        for alias, name, support, discount in classes
    }
    return counts.withColumns(discounted).withColumn(
        "is_kept", greatest(*_DISCOUNTED_COUNT_COLUMNS) > 0
    )


def _totals(rows: DataFrame, columns: Sequence[str]) -> np.ndarray:
    return np.array(summarize(rows, [], **sum_aggregates(*columns)).first(), float)


def _entries(rows: DataFrame, part: str, values: Sequence[Column]) -> DataFrame:
    """Build the model entries for ``part``, keyed by the column of the same name."""
    return rows.select(lit(part), part, *values).toDF("part", "key", *_CLASSES)


def estimate_model(
    labelled: DataFrame, min_texts: int, min_contexts: int, store: IntermediateStore
) -> ToxicityModel:
    """Estimate both uncalibrated models from all (text, label) rows. Only a few totals are collected to the driver."""
    counts = map_texts(
        labelled,
        _count_bigrams,
        ", ".join(
            f"{name} long" for name in ("bigram", *_CLASSES, *_TEXT_COUNT_COLUMNS)
        ),
    )
    counts = _with_context_and_word(
        store.table(
            summarize(
                counts, ["bigram"], **sum_aggregates(*_CLASSES, *_TEXT_COUNT_COLUMNS)
            )
        )
    )
    bigrams = _discount_counts(counts, _TEXT_COUNT_COLUMNS, min_texts)
    column_pairs = list(zip(_CLASSES, _DISCOUNTED_COUNT_COLUMNS, strict=True))
    continuations = {name: f"count_if({name} > 0)" for name in _CLASSES}
    words = store.table(
        summarize(bigrams, ["word"], ends_kept="bool_or(is_kept)", **continuations)
    )
    totals = _totals(words, _CLASSES)
    if not totals.all():
        return ToxicityModel(
            create_literal_df(labelled.sparkSession, [], _ENTRY_SCHEMA),
            0,
            (1.0, 1.0),
            intercept=-math.inf,
        )

    contexts = summarize(
        bigrams,
        ["context"],
        pairs="count_if(is_kept)",
        **sum_aggregates(*_CLASSES, *_DISCOUNTED_COUNT_COLUMNS),
    )
    contexts = store.table(contexts.filter("pairs > 0"))
    retained_bigrams = lookup_join(
        bigrams.filter("is_kept").drop(*_CLASSES),
        contexts.drop(*_DISCOUNTED_COUNT_COLUMNS),
        ["context"],
        counted="pairs",
    )
    fractions = [
        expr(f"{discounted} / greatest({raw}, 1)") for raw, discounted in column_pairs
    ]

    words = _discount_counts(words, _CLASSES, min_contexts).filter(
        "is_kept OR ends_kept"
    )
    vocab_mass, retained_mass = _totals(
        words, _CLASSES + _DISCOUNTED_COUNT_COLUMNS
    ).reshape(2, -1)
    backoff_mass = totals - retained_mass
    # Add one pseudocount to cover all unseen words.
    pooled_mass = float(backoff_mass.sum() + 1)
    shared_prob = (
        sum(col(raw) - col(discounted) for raw, discounted in column_pairs)
        / pooled_mass
    )
    masses = zip(
        _DISCOUNTED_COUNT_COLUMNS, backoff_mass.tolist(), totals.tolist(), strict=True
    )
    parts = [
        _entries(retained_bigrams, "bigram", fractions),
        _entries(contexts, "context", [1 - fraction for fraction in fractions]),
        _entries(
            words,
            "word",
            [
                (col(discounted) + backoff * shared_prob) / total
                for discounted, backoff, total in masses
            ],
        ),
    ]
    entries = stage_as_parquet(stack(parts))
    oov_probs = (
        backoff_mass * (1 - (vocab_mass - retained_mass).sum() / pooled_mass) / totals
    )
    return ToxicityModel(entries, entries.count(), tuple(oov_probs.tolist()))


def _fit_platt_sigmoid(histogram: pa.Table) -> tuple[float, float, float]:
    """Fit Platt scaling and return (loss, slope, intercept). A weak prior keeps the fit finite on separable classes."""
    bin_centres, row_counts, toxic_counts = _to_matrix(
        histogram.sort_by("step"), ["step", "rows", "toxic"]
    ).T
    features = np.stack([bin_centres, np.ones(len(bin_centres))], axis=1)
    prior, l2_weight = np.array([1.0, 0.0]), 0.02

    def loss(coefs: np.ndarray) -> float:
        log_odds = features @ coefs
        return (
            row_counts @ np.logaddexp(0, log_odds)
            - toxic_counts @ log_odds
            + l2_weight / 2 * np.sum((coefs - prior) ** 2)
        )

    coefs, step = prior, np.ones(2)
    while np.abs(step).max() > 1e-7:
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        hessian = features.T * (
            row_counts * probs * (1 - probs)
        ) @ features + l2_weight * np.eye(2)
        step = np.linalg.solve(
            hessian,
            features.T @ (toxic_counts - row_counts * probs)
            - l2_weight * (coefs - prior),
        )
        while loss(coefs + step) > loss(coefs):
            step /= 2
        coefs = coefs + step
    coefs = np.array([max(coefs[0], l2_weight), coefs[1]])
    return loss(coefs), *coefs.tolist()


def _calibrate(
    model: ToxicityModel, labelled: DataFrame, shares: Sequence[float]
) -> ToxicityModel:
    """Return the model with the mixture weight and sigmoid that maximise the likelihood of the holdout labels."""
    scored = _with_contrasts(labelled, col("text"), model, shares)
    scored = scored.selectExpr("label", "posexplode(contrast) AS (choice, contrast)")
    squashed = _squash_contrast(col("contrast"), lit(list(shares))[col("choice")])
    bin_centre = (rint(squashed / _CONTRAST_STEP) * _CONTRAST_STEP).alias("step")
    bins = summarize(
        scored, ["choice", bin_centre], rows="count(*)", toxic="sum(label)"
    ).toArrow()
    fits = (
        (*_fit_platt_sigmoid(bins.filter(pc.field("choice") == index)), share)
        for index, share in enumerate(shares)
    )
    _, slope, intercept, share = min(fits)
    return replace(model, share=share, slope=slope, intercept=intercept)


def _deduplicate_labelled(
    texts: DataFrame, marks: DataFrame, store: IntermediateStore
) -> DataFrame:
    """Join texts to their labels and deduplicate by digest. A text is toxic if any of its labels is."""
    texts = texts.dropna().withColumn("digest", xxhash64("text"))
    join_keys = ["id", "digest"]
    labelled_keys = summarize(texts, join_keys, repeats="count(*)").join(
        summarize(marks, ["id"], label="max(int(label = 1))"), "id"
    )
    unique_keys = store.table(
        summarize(
            labelled_keys,
            ["digest"],
            id="min(id)",
            repeats="min_by(repeats, id)",
            label="max(label)",
        )
    )
    num_labels, num_duplicated = unique_keys.selectExpr(
        "count(*)", "count_if(repeats > 1)"
    ).first()
    can_broadcast = num_labels <= _BROADCAST_LABELS
    labelled = (
        texts.join(broadcast(unique_keys), join_keys)
        if can_broadcast
        else store.table(lookup_join(texts, unique_keys, join_keys))
    )
    if num_duplicated:
        labelled = labelled.filter("repeats = 1").union(
            labelled.filter("repeats > 1").distinct()
        )
    return labelled.select("digest", "text", "label")


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    min_texts: int = 8,
    min_contexts: int = 4,
    shares: Sequence[float] = _SHARES,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train on all labelled documents without sampling, using 80% for counting and holding out 20% for calibration.

    Within a class, a bigram is rare if it occurs in fewer than ``min_texts`` texts, and a word is rare if it follows
    fewer than ``min_contexts`` distinct words. Rare n-grams still contribute to the lower-order levels; setting both to
    1 disables pruning and gives standard smoothing. The mixture weight in ``shares`` that best fits the holdout is used.

    A label of 1 or true means toxic. Duplicate texts count once and are toxic if any of their labels is. Null labels,
    ids and texts are ignored. If either class has no words, the model scores every text 0.
    """
    if (
        min(min_texts, min_contexts) < 1
        or not shares
        or not all(0 < share <= 1 for share in shares)
    ):
        raise ValueError(
            "the least counts must be positive, and the shares above 0 and at most 1"
        )
    text = make_valid_utf8(named(text_column).cast("string"))
    texts = documents.select(named(id_column).cast("long"), text).toDF("id", "text")
    valid_labels = (
        labels.select(named(id_column).cast("long"), named(label_column).cast("int"))
        .toDF("id", "label")
        .dropna()
    )
    with workbench(documents.sparkSession) as store:
        labelled = _deduplicate_labelled(texts, valid_labels, store)
        is_holdout = pmod("digest", lit(_CALIBRATION_STRIDE)) == 0
        model = estimate_model(
            labelled.filter(~is_holdout), min_texts, min_contexts, store
        )
        if model.intercept == -math.inf:
            return model
        return _calibrate(model, labelled.filter(is_holdout), [*map(float, shares)])


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, *, text_column: str = "text"
) -> DataFrame:
    """Add contrast (toxic minus ordinary log-likelihood per word) and score (the probability of being toxic).

    Scores depend only on the text, which is never truncated, so identical texts score the same. A text that is null or
    has no words gets contrast 0 and score 0. Input columns are preserved unless an output column has the same name.
    Empty input returns no rows.
    """
    scored = _with_contrasts(
        documents,
        make_valid_utf8(named(text_column).cast("string")),
        model,
        [model.share],
    )
    contrast = col("contrast")[0]
    score = (
        1
        + tanh(
            (model.slope * _squash_contrast(contrast, model.share) + model.intercept)
            / 2
        )
    ) / 2
    return scored.withColumns(
        {"contrast": coalesce(contrast, lit(0.0)), "score": coalesce(score, lit(0.0))}
    )
