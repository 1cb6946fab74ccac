"""Triplet mining for contrastive training: an anchor, a same-class positive and a negative scoring nearly as high."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from fleetledger.llm.blocks import (
    BUFFERED_BLOCK_BYTES,
    STREAMED_BLOCK_BYTES,
    Arrays,
    cross_join_blocks,
    pack_blocks,
    prepare_vectors,
)
from fleetledger.llm.integer_vectors import unpack_vectors
from fleetledger.llm.kronecker import score_tiles
from fleetledger.llm.leaders import TopKAccumulator, sparse_nonzero, ranked
from fleetledger.llm.tasks import named
from fleetledger.operators.frames import summarize
from fleetledger.storage.workspace import stage_as_parquet, workbench

_POSITIVE_SCHEMA = "serial long, positive_id long, positive_score long"
_TRIPLET_SCHEMA = """serial long, place long, anchor_id long, positive_id long, positive_score long,
                     negative_id long, negative_score long"""


def _build_label_block(rows: pa.Table) -> dict[str, np.ndarray]:
    """Build a block sorted by label, so that the rows of each label are contiguous."""
    rows = rows.sort_by("label")
    scalar_columns = {
        f"{name}s": rows[name].to_numpy() for name in ("serial", "id", "label")
    }
    return scalar_columns | {"vectors": unpack_vectors(rows["vector"])}


def _build_anchor_block(rows: pa.Table) -> Arrays:
    """Extend ``_build_label_block`` with padded matrices that have one row per anchor and one column per positive."""
    rows = rows.sort_by("label")
    counts = pc.list_value_length(rows["positives"]).to_numpy()
    positives = pc.list_flatten(rows["positives"])
    block = _build_label_block(rows) | {
        "taken": np.arange(counts.max()) < counts[:, None]
    }
    for name in ("positive_id", "positive_score"):
        block[f"{name}s"] = np.zeros(block["taken"].shape, np.int64)
        block[f"{name}s"][block["taken"]] = pc.struct_field(positives, name).to_numpy()
    return block


def _label_slice(label: int, block: Arrays) -> slice:
    return slice(
        *(np.searchsorted(block["labels"], label, side) for side in ("left", "right"))
    )


def _find_positives(
    count: int, anchors: Arrays, blocks: Iterator[Arrays]
) -> Iterator[tuple]:
    top_k = TopKAccumulator(len(anchors["ids"]), count)
    for block in blocks:
        for label in np.intersect1d(anchors["labels"], block["labels"]):
            anchor_slice = _label_slice(label, anchors)
            block_slice = _label_slice(label, block)
            for rows, columns, scores in score_tiles(
                anchors["vectors"][anchor_slice], block["vectors"][block_slice]
            ):
                anchor_indices = anchor_slice.start + rows
                ids = block["ids"][block_slice][columns]
                top_k.offer(
                    anchor_indices,
                    ids,
                    scores,
                    ids != anchors["ids"][anchor_indices, None],
                )
                top_k.settle()
    anchor_indices, ids, scores = top_k.entries()
    yield anchors["serials"][anchor_indices], ids, scores


def _floor_percent(scores: np.ndarray, percent: int) -> np.ndarray:
    """Compute ``floor(scores * percent / 100)`` without overflowing an intermediate product."""
    return scores // 100 * percent + scores % 100 * percent // 100


def _find_negatives(
    count: int, band: tuple[int, int], anchors: Arrays, blocks: Iterator[Arrays]
) -> Iterator[tuple]:
    """Find the top negatives in each positive's band, computing each score once for all of the anchor's positives.

    Nearly all scores are too low for any of the anchor's top-k lists, and are pruned before checking individual bands.
    """
    positive_scores = anchors["positive_scores"]
    num_slots = anchors["taken"].shape[1]
    lower_bounds = -_floor_percent(-positive_scores, band[0])
    upper_bounds = np.where(
        anchors["taken"], _floor_percent(positive_scores, band[1]), lower_bounds - 1
    )
    lower_bounds[upper_bounds < lower_bounds] = np.iinfo(np.int64).max
    top_k = TopKAccumulator(positive_scores.size, count)
    max_scores = upper_bounds.max(axis=1, keepdims=True)
    for block in blocks:
        for rows, columns, scores in score_tiles(anchors["vectors"], block["vectors"]):
            min_scores = np.maximum(
                lower_bounds[rows], top_k.last_scores.reshape(-1, num_slots)[rows]
            )
            hit_rows, hit_columns = sparse_nonzero(
                (scores >= min_scores.min(axis=1, keepdims=True))
                & (scores <= max_scores[rows])
            )
            anchor_indices = rows[hit_rows]
            ids = block["ids"][columns][hit_columns]
            hit_scores = scores[hit_rows, hit_columns]
            label_differs = (
                anchors["labels"][anchor_indices]
                != block["labels"][columns][hit_columns]
            )
            for slot in range(num_slots):
                eligible = np.flatnonzero(
                    label_differs
                    & (hit_scores >= min_scores[hit_rows, slot])
                    & (hit_scores <= upper_bounds[anchor_indices, slot])
                )
                top_k.offer_each(
                    anchor_indices[eligible] * num_slots + slot,
                    ids[eligible],
                    hit_scores[eligible],
                )
            top_k.settle()
    flat_indices, ids, scores = top_k.entries()
    anchor_indices, slot = pair_indices = np.divmod(flat_indices, num_slots)
    positives = anchors["positive_ids"][pair_indices], positive_scores[pair_indices]
    yield anchors["serials"][anchor_indices], slot, anchors["ids"][
        anchor_indices
    ], *positives, ids, scores


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    *,
    positives: int = 5,
    negatives: int = 10,
    band: tuple[int, int] = (30, 90),
    scale: float = 256,
    block_bytes: int = STREAMED_BLOCK_BYTES,
    anchor_block_bytes: int = BUFFERED_BLOCK_BYTES,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Mine hard negatives for each anchor-positive pair: rows of other labels that score close to the positive.

    Labels are integers, a component ``x`` becomes ``floor(scale * x)``, and a score is an exact inner product with the
    anchor. An anchor's positives are the top ``positives`` rows with the same label and a different id. A positive's
    negatives are the top ``negatives`` rows of other labels within ``band``, an inclusive range in integer percentages
    of its score. The upper bound excludes rows that are probably mislabelled, and the lower bound excludes
    uninformative easy negatives. All rows are scored, several per multiplication, in one scan for each of the two steps.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score. Ties go to the
    smaller id. Pairs with an empty band, including all pairs scoring below zero, produce no rows.

    Rows with a null id, label or vector, or with a null or non-finite component, are skipped, and a null ``is_anchor``
    is treated as false. Empty or shorter vectors are zero-padded, and a vector whose norm is too large for 64-bit
    scores fails the job with a descriptive error. Duplicate rows count separately as anchors, positives and negatives.
    Other columns are ignored, and empty input gives no rows.
    """
    if min(positives, negatives) < 1 or not 0 <= band[0] < band[1] <= 100:
        raise ValueError(
            "the counts must be positive, and the band must rise within 0 to 100 per cent"
        )
    with workbench(vectors.sparkSession) as store:
        extra_columns = {
            "label": named(label_column).cast("long"),
            "is_anchor": is_anchor.eqNullSafe(True),
        }
        rows = prepare_vectors(
            vectors, scale, id_column, vector_column, store, **extra_columns
        )
        candidate_blocks = pack_blocks(
            rows, _build_label_block, store.table, block_bytes, spread=True
        )

        anchors = rows.filter("is_anchor")
        anchor_blocks = pack_blocks(
            anchors,
            _build_label_block,
            store.table,
            anchor_block_bytes,
            row_bytes=32 * positives,
        )
        merge = partial(ranked, ["serial"], "positive_score", "positive_id", positives)
        top_matches = cross_join_blocks(
            anchor_blocks,
            candidate_blocks,
            partial(_find_positives, positives),
            _POSITIVE_SCHEMA,
            merge,
            store,
        )
        positives_by_anchor = summarize(
            top_matches,
            ["serial"],
            positives="collect_list(struct(positive_id, positive_score))",
        )

        anchors_with_positives = store.table(
            anchors.join(positives_by_anchor, "serial")
        )
        row_bytes = 32 * positives * negatives
        anchor_blocks = pack_blocks(
            anchors_with_positives,
            _build_anchor_block,
            store.table,
            anchor_block_bytes,
            row_bytes=row_bytes,
        )
        merge = partial(
            ranked, ["serial", "place"], "negative_score", "negative_id", negatives
        )
        top_matches = cross_join_blocks(
            anchor_blocks,
            candidate_blocks,
            partial(_find_negatives, negatives, band),
            _TRIPLET_SCHEMA,
            merge,
            store,
        )
        columns = [
            "anchor_id",
            "positive_id",
            "rank",
            "negative_id",
            "positive_score",
            "negative_score",
        ]
        return stage_as_parquet(top_matches.select(*columns))
