"""Deduplicate passages across documents, keeping the earliest document's copy.

Any passage of ``2 * b - 1`` words contains one of its document's non-overlapping ``b``-word blocks, regardless of
alignment. The blocks are therefore indexed and probed with every rolling ``b``-word window. Full passages only need to
be compared around the matching windows, called anchors.

The corpus is partitioned into shards and the index into buckets. Each shard sends each bucket one packed array of
locally deduplicated values, so even a passage found in every document adds only one entry per shard to a bucket.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from fleetledger.llm.arrays import (
    coverage_mask,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from fleetledger.llm.post import BUNDLE_SCHEMA, Letters, Post, delivered
from fleetledger.llm.tasks import (
    make_batch_builder,
    split_into_shards,
    named,
    group_by_partition_id,
    chunk_texts,
)
from fleetledger.llm.words import WHITESPACE_DELIMITED, TokenizedTexts
from fleetledger.operators.skew import get_shuffle_partitions
from fleetledger.storage.workspace import stage_as_parquet, workbench

_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<first_word: long, n_words: long>>"

# A probe packs 30 bits of a window's hash with two flags; other hash bits select its bucket. Hash collisions produce
# false-positive anchors, which add a little work but do not affect the result.
_IS_BLOCK, _IS_REPEATED, _FLAG_BITS = 1, 2, 2

# A claim holds 96 bits of a passage's digest and the first document containing it. The other bits select the bucket.
_CLAIM_DTYPE = np.dtype([("high", "<u8"), ("low", "<u4"), ("document", "<i8")])
_DIGEST_DTYPE = np.dtype([("high", "<u8"), ("low", "<u4"), ("route", "<u4")])
_DIGESTS_PER_BATCH = 1 << 14


def _merge_probes(probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge probes with the same hash and return them with their counts. The input must be sorted."""
    starts = run_starts(probes >> _FLAG_BITS)
    counts = np.diff(starts, append=len(probes))
    return (
        np.bitwise_or.reduceat(probes, starts)
        | (counts > 1).astype(probes.dtype) * _IS_REPEATED,
        counts,
    )


def _find_anchors(asked: Letters) -> Letters:
    """Reply to each shard with its probes that match a block occurring more than once."""
    probes = asked.entries
    packed = np.sort(
        probes.astype(np.uint64) << 32 | np.arange(len(probes), dtype=np.uint64)
    )
    merged, counts = _merge_probes(packed >> 32)
    hit = np.zeros(len(probes), bool)
    hit[
        packed[
            np.repeat((merged & _IS_BLOCK > 0) & (merged & _IS_REPEATED > 0), counts)
        ]
        & 0xFFFFFFFF
    ] = True
    return asked.replies(
        np.diff(lengths_to_offsets(hit)[lengths_to_offsets(asked.sizes)]),
        probes[hit] >> _FLAG_BITS,
    )


def _bitmap_layout(bit_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit positions and byte sizes of concatenated bitmaps, each padded to a byte boundary."""
    byte_sizes = (bit_sizes + 7) // 8
    return concat_ranges(8 * lengths_to_offsets(byte_sizes)[:-1], bit_sizes), byte_sizes


def _resolve_claims(asked: Letters) -> Letters:
    """Reply to each shard with one bit per claim, set if an earlier document contains the passage."""
    claims = asked.entries
    order = np.lexsort((claims["low"], claims["high"]))
    sorted_claims = claims[order]
    starts = run_starts(sorted_claims["high"], sorted_claims["low"])
    min_doc_ids = np.repeat(
        np.minimum.reduceat(sorted_claims["document"], starts),
        np.diff(starts, append=len(claims)),
    )
    bit_positions, byte_sizes = _bitmap_layout(asked.sizes)
    is_duplicate = np.zeros(8 * byte_sizes.sum(), bool)
    is_duplicate[bit_positions[order]] = min_doc_ids < sorted_claims["document"]
    return asked.replies(byte_sizes, np.packbits(is_duplicate))


def _iter_digests(
    words: TokenizedTexts, starts: np.ndarray, length: int
) -> Iterator[bytes]:
    """Yield the 128-bit passage digests in bounded batches."""
    for batch_starts in np.array_split(starts, 1 + len(starts) // _DIGESTS_PER_BATCH):
        spans = map(
            slice,
            words.offsets[batch_starts].tolist(),
            words.offsets[batch_starts + length].tolist(),
        )
        yield b"".join(map(xxh3_128_digest, map(words.data.__getitem__, spans)))


@dataclass(frozen=True)
class _AnchorExtensions:
    """Candidate passages around a shard's anchors, one per occurrence. Identical passages share a claim."""

    starts: list[np.ndarray]
    documents: np.ndarray
    claim_of_passage: np.ndarray
    claims: np.ndarray
    buckets: np.ndarray


@dataclass(frozen=True)
class _ShardDeduplicator:
    """The three per-shard passes: probe the block index, claim candidate passages and remove duplicates."""

    min_words: int
    buckets: int

    @property
    def block_words(self) -> int:
        return (self.min_words + 1) // 2

    def _probes(self, words: TokenizedTexts) -> np.ndarray:
        """Pack the bucket (high 32 bits) and unflagged probe (low 32 bits) of the window starting at each word."""
        hashes = words.window_hashes(self.block_words)
        return ((hashes >> 32) * self.buckets) >> 32 << 32 | hashes & (
            0xFFFFFFFF >> _FLAG_BITS << _FLAG_BITS
        )

    def probe(self, shard: pa.Table) -> Letters:
        probes = []
        for chunk in chunk_texts(shard["text"]):
            words = TokenizedTexts(shard["text"][chunk], WHITESPACE_DELIMITED)
            positions = np.arange(len(words)) - np.repeat(
                words.bounds[:-1], words.counts
            )
            flagged = (
                self._probes(words)
                | (positions % self.block_words == 0).astype(np.uint64) * _IS_BLOCK
            )
            probes.append(flagged[words.window_starts(self.block_words)])
        merged, _ = _merge_probes(np.sort(np.concatenate(probes)))
        return Letters.of(
            shard["shard"][0].as_py(), merged >> 32, merged.astype(np.uint32)
        )

    def _extend(self, shard: pa.Table, replies: pa.Table) -> _AnchorExtensions:
        """Extend each anchor to every ``min_words``-word passage containing it. Claims are sorted by digest."""
        anchors = Letters.unbundled(replies, np.uint32).entries
        num_slots = 1 << min(max(len(anchors), 1).bit_length() + 8, 25)
        is_anchor = np.zeros(num_slots, bool)
        is_anchor[anchors % num_slots] = True
        slack = self.min_words - self.block_words
        ids = shard["id"].fill_null(0).to_numpy()
        has_id = shard["id"].is_valid().to_numpy()
        starts, doc_ids, digests = [], [], []
        for chunk in chunk_texts(shard["text"]):
            words = TokenizedTexts(shard["text"][chunk], WHITESPACE_DELIMITED)
            windows = words.window_starts(self.block_words)
            hits = windows[
                is_anchor[
                    (self._probes(words)[windows] >> _FLAG_BITS) & (num_slots - 1)
                ]
            ]
            mask = coverage_mask(hits, slack + 1, len(words) + slack)[
                slack:
            ] & np.repeat(has_id[chunk], words.counts)
            offsets = words.window_starts(self.min_words)
            starts.append(offsets := offsets[mask[offsets]])
            doc_ids.append(np.repeat(ids[chunk], words.counts)[offsets])
            digests += _iter_digests(words, offsets, self.min_words)

        digests, doc_ids = np.frombuffer(
            b"".join(digests), _DIGEST_DTYPE
        ), np.concatenate(doc_ids)
        routes = digests["route"].astype(np.uint64)
        order = np.lexsort((digests["high"], routes << 32 | digests["low"]))
        offsets = run_starts(*(digests[field][order] for field in _DIGEST_DTYPE.names))
        claims = np.empty(len(offsets), _CLAIM_DTYPE)
        claim_of_passage = np.empty(len(order), np.int64)
        claims["high"], claims["low"] = (
            digests["high"][order[offsets]],
            digests["low"][order[offsets]],
        )
        claims["document"] = np.minimum.reduceat(doc_ids[order], offsets)
        claim_of_passage[order] = np.repeat(
            np.arange(len(offsets)), np.diff(offsets, append=len(order))
        )
        return _AnchorExtensions(
            starts,
            doc_ids,
            claim_of_passage,
            claims,
            routes[order[offsets]] * self.buckets >> 32,
        )

    def claim(self, shard: pa.Table, anchors: pa.Table) -> Letters:
        candidates = self._extend(shard, anchors)
        return Letters.of(
            shard["shard"][0].as_py(), candidates.buckets, candidates.claims
        )

    def cut(
        self, shard: pa.Table, anchors: pa.Table, claim_results: pa.Table
    ) -> list[tuple]:
        """Return each document's remaining text, original word count, removed word count and removed spans."""
        candidates = self._extend(shard, anchors)
        positions, _ = _bitmap_layout(
            np.diff(run_starts(candidates.buckets), append=len(candidates.buckets))
        )
        seen = np.unpackbits(
            Letters.unbundled(claim_results, np.uint8).by_sender().entries
        ).view(bool)[positions]
        repeated = seen[candidates.claim_of_passage] | (
            candidates.claims["document"][candidates.claim_of_passage]
            < candidates.documents
        )
        chunk_masks = np.split(repeated, np.cumsum([*map(len, candidates.starts)])[:-1])
        results = []
        for chunk, starts, is_repeat in zip(
            chunk_texts(shard["text"]), candidates.starts, chunk_masks, strict=True
        ):
            results += _remove_passages(
                TokenizedTexts(shard["text"][chunk], WHITESPACE_DELIMITED),
                starts[is_repeat],
                self.min_words,
            )
        return results


def _remove_passages(
    words: TokenizedTexts, starts: np.ndarray, length: int
) -> list[tuple]:
    """Merge overlapping or adjacent passages into maximal spans and remove them with their trailing whitespace."""
    docs = words.owners(starts)
    breaks = run_starts(docs, np.cumsum(np.diff(starts, prepend=0) > length))
    span_starts = starts[breaks].tolist()
    span_ends = (np.maximum.reduceat(starts, breaks) + length).tolist()
    results = []
    for doc, span_range in enumerate(
        pairwise(np.searchsorted(docs[breaks], np.arange(len(words.bounds))).tolist())
    ):
        position, limit, segments, removed = (
            words.origins[doc],
            words.origins[doc + 1] - 1,
            [],
            [],
        )
        for start, end in zip(
            span_starts[slice(*span_range)], span_ends[slice(*span_range)], strict=True
        ):
            segments.append(words.source[position : words.starts[start]])
            position = words.starts[end] if end < words.bounds[doc + 1] else limit
            removed.append((start - words.bounds[doc], end - start))
        segments.append(words.source[position:limit])
        results.append(
            (
                b"".join(segments),
                words.counts[doc],
                sum(count for _, count in removed),
                removed,
            )
        )
    return results


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = 50,
    *,
    shard_bytes: int = 8 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization; sequences are compared by digests of at
    least 96 bits. Duplicates are detected on the original input, so the first document containing a passage keeps it
    even if its other passages are removed. ``shard_bytes`` is the amount of text a task processes at a time.

    Returns all input rows and columns, with duplicate passages removed and the text otherwise unchanged. Adds n_words
    (before removal), n_removed and removed (the maximal spans, as zero-based first_word and n_words), replacing any
    existing columns with those names.

    Null text stays null and has zero words. Passages are not deduplicated within a document or between rows that share
    an id. Rows with a null id are left unchanged and cause no removals elsewhere. Long texts are never truncated, and
    empty input produces an empty result.
    """
    if min_words < 1:
        raise ValueError("a passage has at least one word")
    spark = documents.sparkSession
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    passthrough = {
        f"carried_{i}": name
        for i, name in enumerate(documents.columns)
        if name != text_column
    }
    input_df = documents.select(
        named(id_column).cast("long").alias("id"),
        named(text_column).cast("string").alias("text"),
        *(named(name).alias(alias) for alias, name in passthrough.items()),
    )
    build_batch = make_batch_builder(_RESULT_SCHEMA)
    with workbench(spark) as store:
        shards = split_into_shards(
            input_df, shard_bytes, multiple_of=get_shuffle_partitions(spark)
        )
        dedup = _ShardDeduplicator(min_words, shards.count)
        router = Post.between(shards.count)

        def dedup_shard(shard: pa.Table, replies: pa.Table) -> pa.Table:
            is_final = replies["final"].to_numpy()
            texts, *stats = zip(
                *dedup.cut(shard, replies.filter(~is_final), replies.filter(is_final)),
                strict=True,
            )
            texts = pa.array(
                texts, pa.binary(), mask=shard["text"].is_null().to_numpy()
            ).view(pa.string())
            return pa.table(
                [
                    *build_batch(texts, *stats).columns,
                    *shard.select(passthrough).columns,
                ],
                [*result_schema.names, *passthrough],
            )

        def query_buckets(
            requests: DataFrame,
            dtype: DTypeLike,
            handler: Callable,
            reply_dtype: DTypeLike,
        ) -> DataFrame:
            def process_bucket(bundles: pa.Table) -> pa.Table:
                return router.dispatch(handler(Letters.unbundled(bundles, dtype)))

            buckets = group_by_partition_id(
                delivered(requests, router, dtype), "stop", dedup.buckets
            )
            replies = delivered(
                buckets.applyInArrow(process_bucket, BUNDLE_SCHEMA), router, reply_dtype
            )
            return replies.withColumnRenamed("stop", "shard")

        texts = shards.grouped(shards.rows.select("shard", "text"))
        probes = texts.applyInArrow(
            lambda shard: router.dispatch(dedup.probe(shard)), BUNDLE_SCHEMA
        )
        anchors = store.table(
            query_buckets(probes, np.uint32, _find_anchors, np.uint32)
        )

        # The two remaining passes reuse the same shuffle of the corpus.
        corpus = shards.grouped()
        with_anchors = corpus.cogroup(shards.grouped(anchors))
        claims = with_anchors.applyInArrow(
            lambda shard, hits: router.dispatch(dedup.claim(shard, hits)), BUNDLE_SCHEMA
        )
        claim_results = query_buckets(claims, _CLAIM_DTYPE, _resolve_claims, np.uint8)
        replies = anchors.withColumn("final", lit(False)).union(
            claim_results.withColumn("final", lit(True))
        )
        schema = StructType([*result_schema, *input_df.select(*passthrough).schema])
        result = stage_as_parquet(
            corpus.cogroup(shards.grouped(replies)).applyInArrow(dedup_shard, schema)
        )

    aliases = {name: alias for alias, name in passthrough.items()} | {
        text_column: "text"
    }
    columns = [
        col(aliases[name]).alias(name)
        for name in documents.columns
        if name.lower() not in result_schema.names[1:]
    ]
    return result.select(*columns, *result_schema.names[1:])
