import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from fleetledger.llm.hard_negatives import mine_hard_negatives
from fleetledger.llm.integer_vectors import squared_norms
from fleetledger.llm.kronecker import PackedCandidates
from tests.checking import assert_same_rows
from tests.llm.vectors import generate_edge_case_rows, dot, embeddings, quantize_vector

_RANGES = st.sampled_from(
    [
        (0, 1),
        (-1, 2),
        (5, 9),
        (-9, -4),
        (-160, 160),
        (-(2**14), 2**14),
        (-(2**29), 2**29),
    ]
)


@settings(deadline=None, database=None, max_examples=300)
@given(st.integers(0, 999), st.integers(1, 70), _RANGES, _RANGES)
def test_packed_dot_products_are_exact_up_to_bit_field_limits(
    seed, num_candidates, anchor_range, candidate_range
):
    rng = np.random.default_rng(seed)
    candidates = rng.integers(*candidate_range, (num_candidates, 5)).astype(np.int32)
    for anchors in (
        rng.integers(*anchor_range, (4, 5)).astype(np.int32),
        np.vstack([candidates, -candidates]),
    ):
        scores = PackedCandidates(candidates, int(squared_norms(anchors).max())).scores(
            anchors
        )
        assert (
            scores.tolist()
            == (anchors.astype(object) @ candidates.T.astype(object)).tolist()
        )


def test_packs_three_unit_vectors_per_machine_word():
    unit_vectors = np.full((10, 64), 32, np.int32)
    assert PackedCandidates(unit_vectors, 257**2).fields == 3


def test_triplets_match_brute_force_across_many_blocks(spark):
    rows = generate_edge_case_rows(260, 4, 256)
    valid_rows = [
        (vec_id, quantize_vector(vector, 256), label) for vec_id, vector, label in rows
    ]
    valid_rows, expected = [row for row in valid_rows if None not in row], []
    for anchor_id, anchor_vector, anchor_label in (
        row for row in valid_rows if row[0] % 5 == 0
    ):
        ranked = sorted(
            (-dot(anchor_vector, vector), vec_id, label)
            for vec_id, vector, label in valid_rows
        )
        positives = [
            (vec_id, -score)
            for score, vec_id, label in ranked
            if label == anchor_label and vec_id != anchor_id
        ]
        for positive_id, positive_score in positives[:3]:
            negatives = (
                (vec_id, -score)
                for score, vec_id, label in ranked
                if label != anchor_label
            )
            hard_negatives = [
                (vec_id, score)
                for vec_id, score in negatives
                if 30 * positive_score <= 100 * score <= 90 * positive_score
            ][:6]
            expected += [
                (anchor_id, positive_id, rank, vec_id, positive_score, score)
                for rank, (vec_id, score) in enumerate(hard_negatives, start=1)
            ]
    options = {
        "positives": 3,
        "negatives": 6,
        "block_bytes": 2000,
        "anchor_block_bytes": 9000,
    }
    assert len(expected) > 500
    assert_same_rows(
        mine_hard_negatives(embeddings(spark, rows), col("vec_id") % 5 == 0, **options),
        expected,
    )


def test_score_band_is_inclusive_and_empty_for_scores_below_zero(spark):
    positives = [(1, [10.0], 0), (2, [0.0], 0), (3, [-10.0], 0), (4, [11.0], 0)]
    negatives = [(20 + score, [float(score)], 1) for score in (-5, 0, 2, 3, 9, 10)]
    embeddings_df = embeddings(
        spark, [(0, [1.0] + [0.0] * 50_000, 0), *positives, *negatives]
    )
    expected = [
        (0, 1, 1, 29, 10, 9),
        (0, 1, 2, 23, 10, 3),
        (0, 2, 1, 20, 0, 0),
        (0, 4, 1, 29, 11, 9),
    ]
    assert_same_rows(
        mine_hard_negatives(embeddings_df, when(col("vec_id") == 0, True), scale=1),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert mine_hard_negatives(embeddings(spark, []), lit(True)).count() == 0


def test_top_k_across_many_tiles_handles_ties_and_narrow_score_bands(session_with):
    spark = session_with({"spark.sql.shuffle.partitions": "1"})
    rng = np.random.default_rng(0)
    vectors = rng.integers(-6, 7, (4000, 3))
    labels = rng.integers(1, 4, 4000)
    ids = rng.permutation(4000)
    # Label 0 has so few rows that its top positives span a wide range of scores, including some below zero.
    labels[ids < 6], expected = 0, []
    for anchor in np.flatnonzero(ids < 140):
        scores = vectors @ vectors[anchor]
        ranked = np.lexsort((ids, -scores))
        positives, negatives = (
            ranked[(labels[ranked] == labels[anchor]) == same_label]
            for same_label in (True, False)
        )
        for positive in positives[positives != anchor][:5]:
            positive_score = scores[positive]
            hard_negatives = negatives[
                (30 * positive_score <= 100 * scores[negatives])
                & (100 * scores[negatives] <= 90 * positive_score)
            ][:10]
            expected += [
                (
                    ids[anchor],
                    ids[positive],
                    rank,
                    ids[negative],
                    positive_score,
                    scores[negative],
                )
                for rank, negative in enumerate(hard_negatives, 1)
            ]
    embeddings_df = embeddings(
        spark,
        list(
            zip(
                ids.tolist(),
                vectors.astype(float).tolist(),
                labels.tolist(),
                strict=True,
            )
        ),
    )
    triplets_df = mine_hard_negatives(embeddings_df, col("vec_id") < 140, scale=1)
    assert_same_rows(triplets_df, [tuple(map(int, row)) for row in expected])
