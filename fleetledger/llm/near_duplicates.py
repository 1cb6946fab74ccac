"""Near-duplicate document detection by Jaccard similarity of word shingles."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    desc_nulls_last,
    isnull,
    row_number,
    xxhash64,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from fleetledger.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    chunk_by_size,
    run_starts,
    mix64,
)
from fleetledger.llm.components import EDGE_SCHEMA, to_star_edges, connected_components
from fleetledger.llm.setsketch import JointLikelihood, sketch
from fleetledger.llm.tasks import annotate, map_texts, named, chunk_texts
from fleetledger.llm.tiles import (
    TILE_COLUMNS,
    TILE_SCHEMA,
    compare_tiles,
    find_oversized_buckets,
    deduplicate_pairs,
    make_payload_loader,
    build_pivot_tiles,
    build_remaining_tiles,
    find_shared_buckets,
    tile_bounds,
    iter_tile_pairs,
)
from fleetledger.llm.words import WHITESPACE_DELIMITED_LOWER, TokenizedTexts
from fleetledger.operators.frames import summarize
from fleetledger.operators.skew import lookup_join
from fleetledger.storage.workspace import IntermediateStore, stage_as_parquet, workbench

# A document's weight in a tile is 1, plus 1 for every 1,024 shingles.
_WEIGHT_EXPR = "int(1 + n_shingles DIV 1024) AS weight"

# A bucket is oversized if its members outside the largest component weigh more than tile_weight divided by this.
_CLUSTERS_PER_TILE = 4

_TEXT_BYTES_PER_BATCH = 1 << 20
_SHINGLE_SCHEMA = "node long, version long, bucket long"


@dataclass(frozen=True)
class _Matcher:
    """Executor-side shingling, sketching, candidate filtering and exact verification."""

    threshold: float
    shingle_words: int
    band_registers: int
    miss: float

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - self.threshold**self.band_registers
        return (
            math.ceil(math.log(self.miss) / math.log(band_miss_prob))
            if band_miss_prob
            else 1
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        sets = []
        for chunk in chunk_texts(texts):
            words = TokenizedTexts(texts[chunk], WHITESPACE_DELIMITED_LOWER)
            hashes = words.window_hashes(self.shingle_words)
            for start, end in pairwise(words.bounds.tolist()):
                if end - start >= self.shingle_words:
                    shingles = np.sort(hashes[start : end - self.shingle_words + 1])
                    sets.append(shingles[run_starts(shingles)])
                else:
                    fallback_shingles = (
                        [xxh3_64_intdigest(words.phrase(start, end))]
                        if end > start
                        else []
                    )
                    sets.append(np.array(fallback_shingles, np.uint64))
        return sets

    def describe(self, texts: pa.Array) -> tuple[list, list, list]:
        """Return the size, digest and sketch of each text's shingle set."""
        sets = self.shingle_sets(texts)
        sketches = sketch(sets, self.bands * self.band_registers)
        return (
            [*map(len, sets)],
            [*map(xxh3_128_digest, sets)],
            [registers.tobytes() for registers in sketches],
        )

    def list_shingles(
        self, documents: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Explode each text into one (node, version, shingle hash) row per distinct shingle."""
        sets = self.shingle_sets(documents["text"])
        doc_keys = (
            np.repeat(documents[name].to_numpy(), [*map(len, sets)])
            for name in ("node", "version")
        )
        return *doc_keys, np.concatenate(sets).view(np.int64)

    def screen(self, tiles: pa.RecordBatch) -> Iterator[list[pa.Array]]:
        """Yield the tile rows in candidate pairs whose sketches are similar enough to justify loading the texts."""
        registers = np.frombuffer(
            b"".join(tiles["registers"].to_pylist()), "<u2"
        ).reshape(len(tiles), -1)
        hash_multipliers = mix64(
            GOLDEN_RATIO_64 * np.arange(1, self.band_registers + 1, dtype=np.uint64)
        )
        band_keys = (
            registers.reshape(len(tiles), self.bands, -1) @ hash_multipliers
        ).T.copy()
        # A pivot pair already appears in only one tile, so it needs no deduplication across bands.
        bands = np.where(
            tiles["row"].to_numpy() < 0, 0, tiles["bucket"].to_numpy() % self.bands
        )
        sizes = tiles["n_shingles"].to_numpy()
        is_candidate = np.zeros(len(tiles), bool)
        for pairs in iter_tile_pairs(tiles):
            left, right = deduplicate_pairs(band_keys, bands, *pairs)
            needs_check = ~(is_candidate[left] & is_candidate[right])
            left = left[needs_check]
            right = right[needs_check]
            likelihood = JointLikelihood(
                registers[left], registers[right], sizes[left], sizes[right]
            )
            may_match = likelihood.may_reach(self.threshold, self.miss)
            is_candidate[left[may_match]] = is_candidate[right[may_match]] = True
        yield tiles.select(TILE_COLUMNS).filter(is_candidate).columns

    def verify(self, tiles: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Check tile pairs by exact Jaccard similarity and yield star edges that connect the matching components."""
        bounds = tile_bounds(tiles)
        row, col, side, component = (
            tiles[name].to_numpy() for name in ("row", "col", "side", "family")
        )
        tile_bytes = np.add.reduceat(
            pc.binary_length(tiles["text"]).to_numpy(), bounds[:-1]
        )
        for chunk in chunk_by_size(tile_bytes, _TEXT_BYTES_PER_BATCH):
            base, edges = bounds[chunk.start], []
            sets = self.shingle_sets(tiles["text"][base : bounds[chunk.stop]])
            for start, end in pairwise(bounds[chunk.start : chunk.stop + 1]):
                split = (
                    None
                    if row[start] == col[start]
                    else np.count_nonzero(side[start:end] == 0)
                )
                edges.append(
                    component[
                        start
                        + self._similar_pairs(sets[start - base : end - base], split)
                    ]
                )
            yield to_star_edges(*np.concatenate(edges, axis=1))

    def _similar_pairs(self, sets: list[np.ndarray], split: int | None) -> np.ndarray:
        """Return matching index pairs across ``sets[:split]`` and ``sets[split:]``, or among all sets if no split."""
        numer, denom = (
            Fraction(str(self.threshold)).limit_denominator(10**9).as_integer_ratio()
        )
        shingles, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
        sizes = np.array([*map(len, sets)])
        offsets = lengths_to_offsets(sizes)
        in_left = np.zeros(len(shingles), np.int32)
        pairs = [np.empty((2, 0), np.int64)]
        for left in range(len(sets) - 1 if split is None else split):
            start = left + 1 if split is None else split
            left_ids = shingle_ids[offsets[left] : offsets[left + 1]]
            in_left[left_ids] = 1
            overlap = np.add.reduceat(
                in_left[shingle_ids[offsets[start] :]],
                offsets[start:-1] - offsets[start],
            )
            in_left[left_ids] = 0
            matches = start + np.flatnonzero(
                denom * overlap >= numer * (sizes[left] + sizes[start:] - overlap)
            )
            pairs.append(np.stack([np.full_like(matches, left), matches]))
        return np.concatenate(pairs, axis=1)


def _bucket_expr(key_expr: str, band_expr: str, n_bands: int) -> str:
    """Build SQL that hashes ``key_expr`` to an LSH bucket id. The id modulo ``n_bands`` is the band index."""
    return f"shiftrightunsigned(xxhash64({key_expr}), 2) DIV {n_bands} * {n_bands} + {band_expr} AS bucket"


def _band_entries(sketches: DataFrame, matcher: _Matcher) -> DataFrame:
    """Explode each sketch into one LSH bucket row per band."""
    n_bands = matcher.bands
    width = 2 * matcher.band_registers
    bucket = _bucket_expr(
        f"substring(registers, band * {width} + 1, {width})", "band", n_bands
    )
    return sketches.selectExpr(
        "*", f"explode(sequence(0, {n_bands - 1})) AS band"
    ).selectExpr(bucket, "node", _WEIGHT_EXPR)


def _rare_shingle_buckets(
    texts: DataFrame, matcher: _Matcher, store: IntermediateStore
) -> DataFrame:
    """Build buckets like ``find_shared_buckets``, using prefix filtering so that every matching pair shares one.

    With shingles in a global order, rarest first, the overlap of two sets is bounded by either one's suffix from their
    first common shingle. A set joins a shingle's bucket only if its suffix is long enough to match the bucket's
    smallest set, the pivot. Pages built from one template have their unique shingles first, so they share a bucket
    only if those are few enough to allow a match.
    """
    shingles = map_texts(
        texts.withColumn("version", xxhash64("text")),
        matcher.list_shingles,
        _SHINGLE_SCHEMA,
    )
    doc_freqs = store.table(
        summarize(shingles, ["bucket"], holders="count(*)").filter("holders > 1")
    )
    with_freqs = lookup_join(shingles, doc_freqs, ["bucket"], "left", counted="holders")
    doc_window = Window.partitionBy("node", "version")
    suffix_length = row_number().over(
        doc_window.orderBy(desc_nulls_last("holders"), "bucket")
    )
    ranked = with_freqs.withColumns(
        {"rest": suffix_length, "n_shingles": count("*").over(doc_window)}
    )
    # Lower the threshold slightly so that rounding cannot reject a pair exactly at the threshold.
    threshold = matcher.threshold * (1 - 1e-9)
    prefixes = store.table(
        ranked.filter(f"holders > 1 AND rest >= {threshold}D * n_shingles")
    )
    aggs = {
        "pivot": "min(struct(n_shingles, node)).node",
        "least": "min(n_shingles)",
        "size": "count(*)",
    }
    buckets = store.table(
        summarize(
            prefixes.selectExpr("*", _WEIGHT_EXPR),
            ["bucket"],
            load="sum(weight)",
            **aggs,
        )
    )
    members = lookup_join(prefixes, buckets, ["bucket"], counted="size")
    candidates = members.filter(
        f"rest * (1 + {threshold}D) >= {threshold}D * (n_shingles + least) AND node != pivot"
    )
    return store.table(candidates.select("bucket", "node", "pivot", "load"))


class _ComponentSearch:
    """Finds connected components of near-duplicates among documents that share an LSH bucket."""

    def __init__(
        self,
        matcher: _Matcher,
        sketches: DataFrame,
        texts: DataFrame,
        store: IntermediateStore,
    ):
        self._matcher = matcher
        self._sets = sketches
        self._bench = store
        self._members = find_shared_buckets(_band_entries(sketches, matcher), store)
        self._texts = store.table(self._texts_of(self._members, texts).distinct())

    def roots(self, copies: DataFrame, tile_weight: int) -> DataFrame:
        store = self._bench
        load_payload = make_payload_loader(self._members, self._bench)
        components = connected_components(
            self._confirmed(build_pivot_tiles(self._members), load_payload).union(
                copies
            ),
            store,
        )
        pending = self._members.filter("node != pivot AND size > 2")
        oversized = store.table(
            find_oversized_buckets(
                pending, components, tile_weight // _CLUSTERS_PER_TILE
            )
        )
        if not oversized.isEmpty():
            pending, components = self._dispersed(
                pending.select("bucket", "node", "weight"), oversized, components
            )
        remaining_tiles = build_remaining_tiles(pending, components, tile_weight, store)
        return connected_components(
            self._confirmed(remaining_tiles, load_payload).union(components), store
        )

    def _dispersed(
        self, members: DataFrame, oversized: DataFrame, families: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split oversized buckets into blocks connected by rare shingles; no matching pair spans two blocks."""
        store, n_bands = self._bench, self._matcher.bands
        skewed, regular = (
            lookup_join(members, oversized, ["bucket"], how, counted="load")
            for how in ("semi", "anti")
        )
        candidates = _rare_shingle_buckets(
            self._texts_of(skewed, self._texts), self._matcher, store
        )
        edges = self._confirmed(
            build_pivot_tiles(candidates), make_payload_loader(candidates, store)
        )
        blocks = connected_components(
            candidates.selectExpr("node", "pivot AS root").distinct(), store
        )
        blocks = blocks.union(blocks.selectExpr("root AS node", "root").distinct())
        sub_bucket_expr = _bucket_expr("bucket, root", f"bucket % {n_bands}", n_bands)
        rebucketed = skewed.join(blocks, "node").selectExpr(
            sub_bucket_expr, "node", "weight"
        )
        return regular.unionByName(rebucketed), connected_components(
            edges.union(families), store
        )

    def _texts_of(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        return lookup_join(
            texts,
            self._bench.table(members.select("node").distinct()),
            ["node"],
            "semi",
        )

    def _confirmed(
        self,
        tiles: DataFrame,
        load_payload: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> DataFrame:
        candidates = compare_tiles(
            load_payload(tiles, self._sets), self._matcher.screen, TILE_SCHEMA
        )
        return compare_tiles(
            load_payload(candidates, self._texts), self._matcher.verify, EDGE_SCHEMA
        )


def near_duplicate_groups(
    documents: DataFrame,
    threshold: float = 0.8,
    *,
    shingle_words: int = 5,
    band_registers: int = 6,
    miss: float = 1e-6,
    tile_weight: int = 512,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group documents connected, directly or transitively, by a Jaccard similarity of at least ``threshold``.

    Each document is reduced to its distinct shingles of ``shingle_words`` words (split on ASCII whitespace, A-Z
    lowercased), or to a single shingle if it has fewer words. Shingles are compared by 64-bit hash. Identical sets are
    deduplicated, and each remaining set's SetSketch is split into LSH bands of ``band_registers`` registers. There are
    enough bands that a pair at the threshold shares none with probability at most ``miss``. Candidate pairs that share
    a band are filtered by the joint likelihood of their sketches and verified on their full sets, so there are no
    false positives. Where many non-matching documents share a bucket, as pages built from one template do, exact
    prefix filtering first removes pairs that cannot match. ``tile_weight`` only controls task size.

    Returns one row per input row: the id, n_shingles, component_id (the group's smallest id) and kept (whether the
    row has that id).

    A text that is null or has no words has no shingles and matches nothing. Rows that share an id are versions of one
    document, and their matches are combined. A row with a null id matches nothing, has a null component_id and is
    kept. Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    matcher = _Matcher(threshold, shingle_words, band_registers, miss)
    texts = documents.select(
        named(id_column).cast("long"), named(text_column).cast("string")
    ).toDF("node", "text")
    with workbench(documents.sparkSession) as store:
        sketched = annotate(
            texts,
            F.col("text"),
            matcher.describe,
            "n_shingles long, digest binary, registers binary",
        )
        sketched = store.table(sketched.drop("text"))
        eligible = sketched.filter("n_shingles > 0 AND node IS NOT NULL")
        dup_digests = summarize(
            eligible, ["digest"], root="min(node)", size="count(*)"
        ).filter("size > 1")
        exact_dups = lookup_join(
            eligible.select("digest", "node"),
            store.table(dup_digests),
            ["digest"],
            counted="size",
        )
        dedup_aggs = {
            "node": "min(node)",
            "n_shingles": "first(n_shingles)",
            "registers": "first(registers)",
        }
        sketches = store.table(
            summarize(eligible, ["digest"], **dedup_aggs).drop("digest")
        )

        roots = _ComponentSearch(matcher, sketches, texts, store).roots(
            exact_dups.select("node", "root"), tile_weight
        )
        with_roots = lookup_join(
            sketched.select("node", "n_shingles"), roots, ["node"], "left"
        )
        groups = with_roots.select(
            "node", "n_shingles", coalesce("root", "node"), isnull("root")
        )
        return stage_as_parquet(
            groups.toDF(id_column, "n_shingles", "component_id", "kept")
        )


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    *,
    id_column: str = "doc_id",
    **options: object,
) -> DataFrame:
    """Deduplicate by ``near_duplicate_groups``, keeping the rows with each group's smallest id unchanged."""
    groups = near_duplicate_groups(documents, threshold, id_column=id_column, **options)
    duplicate_ids = stage_as_parquet(
        groups.filter("NOT kept").select(id_column).distinct()
    )
    return lookup_join(documents, duplicate_ids, [id_column], "anti").select(
        *map(named, documents.columns)
    )
