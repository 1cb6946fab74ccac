"""Find passages of benchmark items in a corpus with a prefix-filtered set join.

A passage is the set of its shingles, each with its offset. Its containment in a document window of the same length is
the fraction of shingles that match at the same offsets. If ``k`` of ``n`` must match, at least one of any
``n - k + 1`` does. So only that many of the shingles rarest in the corpus, the prefix, are joined with documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    count_if,
    expr,
    lit,
    row_number,
    shiftrightunsigned,
    split,
    struct,
    xxhash64,
)

from fleetledger.llm.arrays import concat_ranges
from fleetledger.llm.tasks import annotate, map_texts, named, temp_column_name
from fleetledger.llm.words import ALPHANUMERIC_LOWER, TokenizedTexts
from fleetledger.operators.frames import summarize
from fleetledger.operators.skew import lookup_join, salted_join
from fleetledger.storage.workspace import IntermediateStore, stage_as_parquet, workbench

_PROBES_SCHEMA = "n_words long, probes array<struct<token: long, place: long, lead: long, context: string>>"

# The Bloom filter has four 64-bit cells per token, capped at 2 ** 21 cells (16 MB).
_MAX_CELL_BITS = 21
_BLOOM_HASH_SHIFTS = (0, 6, 12, 18)


@dataclass(frozen=True)
class _ShingleBloomFilter:
    """A size-bounded Bloom filter that prunes most shingles before the join. Saturation only affects performance."""

    cells: np.ndarray
    widths: list[int]

    def passing(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each shingle width with the positions and tokens of the shingles that may be in the filter."""
        for width in self.widths:
            positions = words.window_starts(width)
            tokens = words.window_hashes(width)[positions]
            cells = self.cells[tokens >> (65 - len(self.cells).bit_length())]
            for shift in _BLOOM_HASH_SHIFTS:
                matches = np.flatnonzero((cells >> ((tokens >> shift) & 63)) & 1)
                positions = positions[matches]
                tokens = tokens[matches]
                cells = cells[matches]
            yield width, positions, tokens.view(np.int64)

    def count(self, documents: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        candidates = self.passing(TokenizedTexts(documents["text"], ALPHANUMERIC_LOWER))
        return np.unique(
            np.concatenate([tokens for _, _, tokens in candidates]), return_counts=True
        )

    def probe(self, max_passage_words: int, texts: pa.Array) -> tuple[np.ndarray, list]:
        """Return each text's word count, and its candidate shingles with enough context to verify any passage."""
        words = TokenizedTexts(texts, ALPHANUMERIC_LOWER)
        probes = [[] for _ in range(len(texts))]
        bounds = words.bounds.tolist()
        for width, positions, tokens in self.passing(words):
            for text_index, position, token in zip(
                words.owners(positions).tolist(),
                positions.tolist(),
                tokens.tolist(),
                strict=True,
            ):
                start = max(position + width - max_passage_words, bounds[text_index])
                end = min(position + max_passage_words, bounds[text_index + 1])
                context = words.phrase(start, end).decode("latin-1")
                probes[text_index].append(
                    (token, position - bounds[text_index], position - start, context)
                )
        return words.counts, probes


def _build_bloom_filter(shingles: DataFrame) -> _ShingleBloomFilter:
    num_tokens, widths = shingles.agg(
        approx_count_distinct("token"), collect_set("width")
    ).first()
    bits = min(num_tokens.bit_length() + 2, _MAX_CELL_BITS)
    bitmask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(token, {shift}) & 63))"
        for shift in _BLOOM_HASH_SHIFTS
    )
    nonzero_cells = summarize(
        shingles,
        [shiftrightunsigned("token", 64 - bits)],
        marks=f"bit_or({bitmask_expr})",
    ).toArrow()
    cells = np.zeros(1 << bits, np.int64)
    cells[nonzero_cells[0].to_numpy()] = nonzero_cells[1].to_numpy()
    return _ShingleBloomFilter(cells.view(np.uint64), sorted(widths) or [1])


def _shingle_items(
    window_words: int, shingle_words: int, items: pa.RecordBatch
) -> tuple:
    """Return one row per shingle of each passage of each item. Latin-1 round-trips arbitrary bytes through Spark."""
    words = TokenizedTexts(items["text"], ALPHANUMERIC_LOWER)
    passage_counts = np.minimum(
        np.maximum(words.counts - window_words + 1, 1), words.counts
    )
    item_indices = np.repeat(np.arange(len(items)), passage_counts)
    starts = concat_ranges(words.bounds[:-1], passage_counts)
    sizes = np.minimum(words.counts, window_words)[item_indices]
    texts = [
        words.phrase(start, start + size).decode("latin-1")
        for start, size in zip(starts, sizes, strict=True)
    ]
    widths = np.minimum(sizes, shingle_words)
    passage_indices = np.repeat(np.arange(len(starts)), sizes - widths + 1)
    positions = concat_ranges(starts, sizes - widths + 1)
    hashes = np.stack(
        [words.window_hashes(width) for width in range(1, shingle_words + 1)]
    ).view(np.int64)
    return (
        items["item_id"].take(item_indices[passage_indices]),
        pa.array(texts, pa.string()).take(passage_indices),
        sizes[passage_indices],
        widths[passage_indices],
        positions - starts[passage_indices],
        hashes[widths[passage_indices] - 1, positions],
    )


def _select_prefix_shingles(
    shingles: DataFrame, texts: DataFrame, containment: float, store: IntermediateStore
) -> DataFrame:
    """Select the rarest shingles of each distinct passage, with the number of shingles that a window must match."""
    shingles = store.table(shingles.drop("item_id").distinct())
    partial_counts = map_texts(
        texts, _build_bloom_filter(shingles).count, "token long, occurrences long"
    )
    frequencies = store.table(
        summarize(partial_counts, ["token"], occurrences="sum(occurrences)")
    )
    frequency_window = Window.partitionBy("passage").orderBy(
        asc_nulls_first("occurrences"), "token", "offset"
    )
    ranked = lookup_join(shingles, frequencies, ["token"], "left").withColumns(
        {
            "rank": row_number().over(frequency_window),
            "needed": expr(f"ceil({containment:.9f}BD * (size - width + 1))"),
        }
    )
    return store.table(
        ranked.filter("rank <= size - width + 2 - needed AND occurrences IS NOT NULL")
    )


def _find_occurrences(probed: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join on the prefix shingles, drop windows outside the document bounds, and verify the rest by comparing words."""
    candidates = salted_join(
        probed.selectExpr("row", "n_words", "inline(probes)"),
        prefixes,
        ["token"],
        "row, place",
    )
    in_bounds = candidates.filter(
        "size <= n_words AND offset <= lead AND place - offset + size <= n_words"
    )
    word_columns = {
        "wanted": split("passage", " "),
        "found": expr("slice(split(context, ' '), lead - offset + 1, size)"),
    }
    matches_expr = "filter(sequence(1, size - width + 1), at -> slice(wanted, at, width) = slice(found, at, width))"
    verified = in_bounds.withColumns(word_columns).filter(
        f"wanted = found OR needed <= size - width AND size({matches_expr}) >= needed"
    )
    return verified.selectExpr(
        "row", "passage", "place - offset AS first", "place - offset + size AS end"
    ).distinct()


def _merge_spans(occurrences: DataFrame) -> DataFrame:
    position_window = Window.partitionBy("row").orderBy("first", "end")
    max_previous_end = F.max("end").over(
        position_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    islands = occurrences.withColumn(
        "opens", coalesce(col("first") > max_previous_end, lit(True))
    )
    islands = islands.withColumn("island", count_if("opens").over(position_window))
    spans = summarize(
        islands,
        ["row", "island"],
        first_word="min(first)",
        n_words="max(end) - min(first)",
    )
    return summarize(
        spans,
        ["row"],
        n_hit="sum(n_words)",
        hits="sort_array(collect_list(struct(first_word, n_words)))",
    )


def _row_key(id_column: str, text_column: str) -> Column:
    """Build a null-safe join key from the id and a text hash, which distinguishes rows that share an id."""
    return struct(
        named(id_column).alias("id"),
        xxhash64(named(text_column).cast("string")).alias("text"),
    )


def _search_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    store: IntermediateStore,
    *,
    window_words: int = 10,
    containment: float = 1.0,
    shingle_words: int = 3,
    id_column: str,
    text_column: str,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the document lengths, the passage occurrences, and the mapping from passages to benchmark items."""
    if not 0 < containment <= 1 or min(window_words, shingle_words) < 1:
        raise ValueError(
            "containment must be above 0 and at most 1, and windows and shingles need a word"
        )
    texts = documents.select(
        _row_key(id_column, text_column), named(text_column).cast("string")
    ).toDF("row", "text")
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
    schema = (
        "item_id string, passage string, size long, width long, offset long, token long"
    )
    shingles = store.table(
        map_texts(items, partial(_shingle_items, window_words, shingle_words), schema)
    )
    prefixes = _select_prefix_shingles(
        shingles, texts.select("text"), containment, store
    )
    probe = partial(
        _build_bloom_filter(prefixes).probe, prefixes.agg(F.max("size")).first()[0]
    )
    probed = store.table(
        annotate(texts, col("text"), probe, _PROBES_SCHEMA).drop("text")
    )
    return (
        probed.drop("probes"),
        store.table(_find_occurrences(probed, prefixes)),
        shingles.select("passage", "item_id"),
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    containment: float = 1.0,
    shingle_words: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find where documents contain passages of the ``benchmark``, a table (item_id, text) of any size.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. An item's passages are its
    sliding windows of ``window_words`` words, or the whole item if it is shorter. A passage occurs in a window if at
    least the fraction ``containment`` of its shingles match at the same offsets: 1 requires an exact match, and lower
    values allow word substitutions.

    Returns one row per input row: the id, n_words, n_hit (words in any occurrence), hits (the merged spans, as
    zero-based first_word and n_words) and item_ids (of the matched items, as sorted strings).

    A null text has no words, and an item without words never matches. Duplicate items count once; an item with a null
    id produces hits but is not listed. Each row is evaluated independently on its full text, even if its id is
    duplicated or null. Other columns are ignored. Empty input gives no rows, and an empty benchmark gives no hits.
    """
    with workbench(documents.sparkSession) as store:
        lengths, occurrences, passage_items = _search_passages(
            documents,
            benchmark,
            store,
            window_words=window_words,
            containment=containment,
            shingle_words=shingle_words,
            id_column=id_column,
            text_column=text_column,
        )
        matches = salted_join(
            occurrences.select("row", "passage").distinct(),
            passage_items.distinct(),
            ["passage"],
            "row",
        )
        items = summarize(matches, ["row"], item_ids="sort_array(collect_set(item_id))")
        findings = store.table(_merge_spans(occurrences).join(items, "row"))
        report = lookup_join(lengths, findings, ["row"], "left").select(
            col("row.id").alias(id_column),
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            *(coalesce(name, array()).alias(name) for name in ("hits", "item_ids")),
        )
        return stage_as_parquet(report)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags with the same options, leaving the rest unchanged."""
    join_key = temp_column_name()
    columns = {"id_column": id_column, "text_column": text_column}
    with workbench(documents.sparkSession) as store:
        _, occurrences, _ = _search_passages(
            documents, benchmark, store, **columns, **options
        )
        contaminated = stage_as_parquet(
            occurrences.select(col("row").alias(join_key)).distinct()
        )
    return lookup_join(
        documents.withColumn(join_key, _row_key(**columns)),
        contaminated,
        [join_key],
        "anti",
    ).drop(join_key)
