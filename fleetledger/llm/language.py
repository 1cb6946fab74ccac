"""Language identification with averaged subword embeddings and a linear softmax."""

import math
from dataclasses import dataclass, replace
from itertools import cycle, islice, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    try_element_at,
    xxhash64,
)

from fleetledger.llm.arrays import GOLDEN_RATIO_64
from fleetledger.llm.tasks import annotate, make_batch_builder, named
from fleetledger.llm.words import (
    ALPHABETIC_LOWER,
    SPACE,
    TokenizedTexts,
    sliding_uint64,
)
from fleetledger.models.training import NotConverged
from fleetledger.operators.frames import summarize

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_SUBWORD_BYTES = (2, 3, 4, 5)
_POSITIONS_PER_BATCH = 1 << 14
_MODEL_SCHEMA = """languages array<string>, dimensions int, embeddings binary, weights binary,
                   sharpness double, damping double"""

# Texts per training step, and the possible numbers of subword positions sampled from each text.
_TEXTS_PER_BATCH = 128
_POSITION_SAMPLE_SIZES = (4, 8, 16, 32, 64)

# Training runs in rounds. A round that improves the validation loss by less than _LEAST_GAIN halves the learning
# rate, and training stops after _HALVINGS such rounds.
_LEAST_GAIN, _HALVINGS = 0.005, 5
_LEAST_ROUND_STEPS = 200
_ROUND_STEPS_PER_LANGUAGE = 5
_VALIDATION_TEXTS = 1024

# Every fifth sampled text is held out for early stopping. The holdout texts also calibrate the probabilities, both
# in full and as short excerpts.
_CALIBRATION_STRIDE = 5
_EXCERPT_WORDS = 8


class _SubwordPositions:
    """Subword start positions in a batch of texts: each byte of a word, and the space before it."""

    def __init__(self, texts: pa.Array):
        words = TokenizedTexts(pc.utf8_lower(texts), ALPHABETIC_LOWER)
        self.bytes_ahead = sliding_uint64(b" " + words.data)[:-1]
        self.bounds = words.offsets[words.bounds]


def _subword_rows(byte_windows: np.ndarray, bits: int) -> np.ndarray:
    """Return the embedding row index for each subword length and position, or 0 if the subword overruns the word."""
    rows = np.empty((len(_SUBWORD_BYTES), *byte_windows.shape), np.int64)
    within_word = True
    for size_rows, size in zip(rows, _SUBWORD_BYTES, strict=True):
        subwords = byte_windows & ((1 << 8 * size) - 1)
        np.multiply(
            ((subwords * GOLDEN_RATIO_64) >> (64 - bits)).view(np.int64),
            within_word,
            out=size_rows,
        )
        within_word = within_word & (subwords >> 8 * (size - 1) != SPACE)
    return rows


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier whose logits are a text's mean subword embedding times ``weights``.

    A mean of few subwords is noisy, so logits for a text of ``n`` bytes are scaled by ``sharpness * n / (n + damping)``.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    damping: float = 1.0

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as a single-row Parquet table."""
        arrays = (
            values.astype("<f4").tobytes() for values in (self.embeddings, self.weights)
        )
        row = (self.languages, len(self.weights), *arrays, self.sharpness, self.damping)
        spark.createDataFrame(
            pa.table(make_batch_builder(_MODEL_SCHEMA)(*([value] for value in row)))
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        (row,) = spark.read.schema(_MODEL_SCHEMA).parquet(path).collect()
        embeddings = np.frombuffer(row.embeddings, "<f4").reshape(-1, row.dimensions)
        weights = np.frombuffer(row.weights, "<f4").reshape(row.dimensions, -1)
        return cls(
            tuple(row.languages), embeddings, weights, row.sharpness, row.damping
        )

    def _logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        positions = _SubwordPositions(texts)
        bits = len(self.embeddings).bit_length() - 1
        sums = np.zeros((len(texts), self.embeddings.shape[1]))
        for start in range(0, positions.bounds[-1], _POSITIONS_PER_BATCH):
            byte_windows = positions.bytes_ahead[
                start : start + _POSITIONS_PER_BATCH
            ].copy()
            vectors = self.embeddings.take(
                _subword_rows(byte_windows, bits), axis=0
            ).sum(axis=0)
            batch_bounds = np.clip(positions.bounds - start, 0, len(byte_windows))
            text_indices = np.flatnonzero(np.diff(batch_bounds))
            sums[text_indices] += np.add.reduceat(vectors, batch_bounds[text_indices])
        sizes = np.diff(positions.bounds)[:, None]
        return sums / (np.maximum(sizes, 1) * len(_SUBWORD_BYTES)) @ self.weights, sizes

    def _probabilities(self, logits: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return _softmax(logits * self.sharpness * sizes / (sizes + self.damping))

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely language and its probability.

        The result is ``und`` and 0 if the text has no letters or the model has no languages.
        """
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = (
                pc.match_substring_regex(texts, _LETTER)
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            probabilities = self._probabilities(*self._logits(texts))[has_letter]
            predictions[has_letter] = np.array(self.languages, object)[
                probabilities.argmax(axis=1)
            ]
            scores[has_letter] = probabilities.max(axis=1)
        return predictions, scores

    def calibrated(self, texts: pa.Array, labels: np.ndarray) -> "LanguageModel":
        """Return a copy with sharpness and damping tuned to minimize log loss on ``labels`` (language indices)."""
        logits, sizes = self._logits(texts)

        def loss(model: LanguageModel) -> float:
            # The epsilon keeps one mislabelled long text from flattening all probabilities.
            return -np.log(
                model._probabilities(logits, sizes)[np.arange(len(labels)), labels]
                + 1e-3
            ).sum()

        grid = product(np.geomspace(0.5, 32, 13), np.geomspace(1, 1024, 11))
        return min(
            (
                replace(self, sharpness=sharpness, damping=damping)
                for sharpness, damping in grid
            ),
            key=loss,
        )


class _ExampleSampler:
    """Mini-batch sampler for labelled texts. Using only a few subwords per text prepares the model for short texts."""

    def __init__(self, texts: pa.Array, labels: np.ndarray, bits: int):
        self._positions = _SubwordPositions(texts)
        self._labels = labels
        self._bits = bits

    def draw(
        self, batch_size: int, num_positions: int, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample texts and positions, and return the embedding row indices (one column per text) and the labels."""
        indices = rng.integers(len(self._labels), size=batch_size)
        bounds = self._positions.bounds
        positions = rng.integers(
            bounds[indices], bounds[indices + 1], (num_positions, batch_size)
        )
        return (
            _subword_rows(self._positions.bytes_ahead[positions], self._bits).reshape(
                -1, batch_size
            ),
            self._labels[indices],
        )


def _sgd_step(
    model: LanguageModel, rows: np.ndarray, labels: np.ndarray, learning_rate: float
) -> None:
    embeddings = model.embeddings
    weights = model.weights
    dimensions = len(model.weights)
    hidden = embeddings.take(rows, axis=0).mean(axis=0)
    errors = _softmax(hidden @ weights)
    errors[np.arange(len(labels)), labels] -= 1
    errors *= learning_rate
    flat_indices = rows[:, :, None] * dimensions + np.arange(dimensions)
    np.subtract.at(
        embeddings.ravel(),
        flat_indices.ravel(),
        np.tile((errors @ weights.T / len(rows)).ravel(), len(rows)),
    )
    embeddings[0] = 0
    weights -= hidden.T @ errors / len(labels)


def _loss(model: LanguageModel, rows: np.ndarray, labels: np.ndarray) -> float:
    hidden = sum(model.embeddings[indices] for indices in rows) / len(rows)
    return -np.log(
        _softmax(hidden @ model.weights)[np.arange(len(labels)), labels] + 1e-6
    ).mean()


def _run_sgd(
    model: LanguageModel,
    training: _ExampleSampler,
    validation: _ExampleSampler,
    learning_rate: float,
    max_steps: int,
    seed: int,
) -> None:
    """Train in place, halving the learning rate whenever the validation loss plateaus, until convergence."""
    rng = np.random.default_rng(seed)
    dimensions = len(model.weights)
    # Keep each language's initial weight norm independent of the dimension, so that one learning rate suits all.
    model.weights[:] = rng.standard_normal(model.weights.shape) * math.sqrt(
        8 / dimensions
    )
    validation_batches = [
        validation.draw(_VALIDATION_TEXTS, num_positions, rng)
        for num_positions in _POSITION_SAMPLE_SIZES
    ]
    round_steps = max(
        _LEAST_ROUND_STEPS, _ROUND_STEPS_PER_LANGUAGE * len(model.languages)
    )
    best_loss, halvings = math.inf, 0
    for _ in range(max_steps // round_steps):
        for num_positions in islice(cycle(_POSITION_SAMPLE_SIZES), round_steps):
            _sgd_step(
                model,
                *training.draw(_TEXTS_PER_BATCH, num_positions, rng),
                learning_rate / 2**halvings,
            )
        loss = np.mean([_loss(model, *batch) for batch in validation_batches])
        if not np.isfinite(loss):
            raise NotConverged("the language model diverged; lower the learning rate")
        best_loss, halvings = min(best_loss, loss), halvings + int(
            loss > best_loss - _LEAST_GAIN
        )
        if halvings == _HALVINGS:
            return
    raise NotConverged(
        f"the language model was still improving after {max_steps} steps"
    )


def _sample_by_language(
    labelled: DataFrame, max_rows: int, max_bytes: int, max_languages: int, seed: int
) -> pa.Table:
    """Return a shuffled, stratified sample of distinct, untruncated texts, splitting both limits evenly by language.

    Texts that would use a large part of the byte budget sort last, so that they cannot displace the others.
    """
    labelled = labelled.withColumn("bytes", octet_length("text"))
    large_text_bytes = max(max_bytes // 64, 1)
    stats = summarize(
        labelled,
        ["lang"],
        rows="approx_count_distinct(text)",
        bytes=f"avg(least(bytes, {large_text_bytes}))",
    )
    stats = stats.take(max_languages + 1)
    if len(stats) > max_languages:
        raise ValueError(
            f"the labels name more than {max_languages} languages; raise max_languages if they are right"
        )
    num_langs = len(stats)
    rates = {
        lang: min(max_rows, max(max_bytes / size, num_langs)) / num_langs / rows
        for lang, rows, size in stats
    }
    rate = try_element_at(
        create_map(*(lit(part) for entry in rates.items() for part in entry)), "lang"
    )
    sampled = labelled.withColumn(
        "draw", pmod(xxhash64(lit(seed), "text"), lit(2**53)) / 2**53
    )
    sampled = (
        sampled.withColumn("draw", col("draw") / (rate if rates else 1))
        .filter("draw < 1")
        .distinct()
    )
    # The row limit bounds the input to this unpartitioned window.
    order = [col("bytes") > large_text_bytes, "draw", "lang"]
    preceding_bytes = F.sum("bytes").over(Window.orderBy(*order)) - col("bytes")
    sampled = (
        sampled.orderBy(*order)
        .limit(max_rows)
        .withColumn("fits", preceding_bytes < max_bytes)
    )
    return sampled.filter("fits").orderBy(*order).select("text", "lang").toArrow()


def train_language_model(
    documents: DataFrame,
    *,
    max_rows: int = 20_000,
    max_bytes: int = 8 << 20,
    max_languages: int = 2000,
    dimensions: int | None = None,
    table_bits: int = 17,
    max_steps: int = 1_000_000,
    learning_rate: float = 2.0,
    seed: int = 0,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Fit a model by stochastic gradient descent on a sample of the labelled documents, and calibrate it.

    The sample is drawn from all documents, stratified evenly by language. It has at most ``max_rows`` texts and,
    excluding its last text, at most ``max_bytes``. Subwords are 2- to 5-byte n-grams of a lower-cased word including
    its boundaries, hashed into ``2 ** table_bits`` embeddings. By default, ``dimensions`` grows with the number of
    languages.

    Training stops when the loss on a 20% holdout stops improving. An unconverged model is never returned: if
    ``max_steps`` is not enough, ``NotConverged`` is raised. More than ``max_languages`` distinct labels suggests
    the wrong label column and raises ``ValueError``.

    Rows with a null label or no letters are ignored, and duplicate rows count once. If no rows remain, the model has
    no languages.
    """
    text = make_valid_utf8(named(text_column).cast("string"))
    labelled = documents.select(text, named(label_column).cast("string")).toDF(
        "text", "lang"
    )
    labelled = labelled.filter(col("lang").isNotNull() & col("text").rlike(_LETTER))
    sample = _sample_by_language(labelled, max_rows, max_bytes, max_languages, seed)
    texts = sample["text"].combine_chunks()
    languages, first_indices, labels = np.unique(
        sample["lang"].to_numpy(), return_index=True, return_inverse=True
    )
    dimensions = dimensions or max(8, 4 * math.ceil(math.sqrt(len(languages))))
    embeddings = np.zeros((1 << table_bits, dimensions), np.float32)
    model = LanguageModel(
        tuple(languages), embeddings, np.zeros((dimensions, len(languages)), np.float32)
    )
    if not model.languages:
        return model

    is_holdout = np.arange(len(texts)) % _CALIBRATION_STRIDE == 0
    is_holdout[first_indices] = False
    split_masks = (~is_holdout, is_holdout if is_holdout.any() else ~is_holdout)
    training, validation = (
        _ExampleSampler(texts.filter(mask), labels[mask], table_bits)
        for mask in split_masks
    )
    _run_sgd(model, training, validation, learning_rate, max_steps, seed)

    if not is_holdout.any():
        return model
    rng = np.random.default_rng(seed)
    holdout_texts = texts.filter(is_holdout).to_pylist()
    suffixes = (
        words[rng.integers(len(words)) :] for words in map(str.split, holdout_texts)
    )
    excerpts = [
        " ".join(words[: 1 + rng.integers(_EXCERPT_WORDS)]) for words in suffixes
    ]
    return model.calibrated(
        pa.array(holdout_texts + excerpts), np.tile(labels[is_holdout], 2)
    )


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    *,
    min_probability: float = 0.65,
    text_column: str = "text",
) -> DataFrame:
    """Add lang_pred, score (its calibrated probability) and rejected columns, based only on each row's full text.

    A text is rejected if its score is below ``min_probability``, meaning the prediction is too likely to be wrong.

    A text that is null or has no letters is rejected as ``und`` with score 0, as is every text if the model has no
    languages. Ties go to the language whose name sorts first. Rows are classified independently regardless of length,
    including duplicates. Existing columns are preserved unless they share a name with an output column. Empty input
    produces empty output.
    """

    def classify(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        predictions, scores = model.predict(texts)
        return predictions, scores, (scores < min_probability) | (scores == 0)

    text = make_valid_utf8(named(text_column).cast("string"))
    return annotate(
        documents, text, classify, "lang_pred string, score double, rejected boolean"
    )
