import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetledger.llm.integer_vectors import quantize, unpack_vectors
from fleetledger.llm.leaders import TopKAccumulator
from fleetledger.llm.mtree import LEAF, MTree, augment_to_equal_norm
from fleetledger.llm.vector_search import VectorIndex, index_vectors, top_inner_products
from tests.checking import assert_same_rows
from tests.llm.vectors import (
    INVALID_VECTORS,
    generate_edge_case_rows,
    dot,
    embeddings,
    quantize_vector,
)


def test_components_are_floored_as_doubles_and_invalid_vectors_become_null():
    vectors = pa.array(
        [[9.0], [0.1, -0.1, -0.0], *INVALID_VECTORS, [], [1.0]], pa.list_(pa.float32())
    )[1:]
    packed = quantize(vectors, 256)
    assert packed.null_count == len(INVALID_VECTORS)
    assert unpack_vectors(packed.drop_null()).tolist() == [
        [25, -26, 0],
        [0, 0, 0],
        [256, 0, 0],
    ]
    assert unpack_vectors(packed[-1:], 2).tolist() == [[256, 0]]
    with pytest.raises(OverflowError, match="smaller"):
        quantize(pa.array([[1e300]]), 256)


def test_mtree_pages_respect_size_limit_and_store_correct_distances():
    vectors = np.random.default_rng(0).integers(-50, 50, (900, 5)).astype(np.int32)
    vectors[::3] = vectors[0]
    tree = MTree.build(np.arange(900), vectors, 6)
    points = augment_to_equal_norm(vectors)

    def validate_and_collect_subtree(page: int, parent: int | None) -> list[int]:
        entries = range(*tree.page_starts[page : page + 2])
        rows = []
        assert 0 < len(entries) <= 6
        for entry in entries:
            member = tree.members[entry]
            child = tree.children[entry]
            subtree_rows = (
                [member]
                if child == LEAF
                else validate_and_collect_subtree(child, member)
            )
            assert np.linalg.norm(
                points[subtree_rows] - points[member], axis=1
            ).max() == pytest.approx(tree.radii[entry])
            if parent is not None:
                assert np.linalg.norm(points[member] - points[parent]) == pytest.approx(
                    tree.parent_distances[entry]
                )
            rows += subtree_rows
        return rows

    assert sorted(validate_and_collect_subtree(0, None)) == list(range(900))


@settings(deadline=None, database=None)
@given(
    st.integers(0, 999),
    st.integers(1, 120),
    st.sampled_from([1, 3, 100, 2**30]),
    st.integers(2, 40),
)
def test_mtree_search_returns_exact_scores_and_breaks_ties_by_id(
    seed, num_vectors, max_magnitude, page_size
):
    rng = np.random.default_rng(seed)
    queries, vectors = np.split(
        rng.integers(-max_magnitude, max_magnitude, (num_vectors + 6, 3)).astype(
            np.int32
        ),
        [6],
    )
    queries[0], vectors[::2, :2] = 0, vectors[0, :2]
    ids = rng.permutation(num_vectors)
    top_k = TopKAccumulator(6, 4)
    MTree.build(ids, vectors, page_size).search(queries, top_k, np.arange(6))
    expected = []
    for query_id, query in enumerate(queries.tolist()):
        candidates = zip(ids, vectors.tolist(), strict=True)
        ranked = sorted(
            (-dot(query, vector), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        expected += [(query_id, vec_id, -neg_score) for neg_score, vec_id in ranked[:4]]
    assert list(zip(*top_k.entries(), strict=True)) == expected


def test_mtree_search_prunes_most_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-100, 100, (50, 32))[
        rng.integers(50, size=8000)
    ] + rng.integers(-5, 6, (8000, 32))
    queries = vectors[:200]
    top_k = TopKAccumulator(200, 5)
    num_scored = MTree.build(np.arange(8000), vectors, 128).search(queries, top_k)
    assert np.array_equal(top_k.scores, -np.sort(-queries @ vectors.T)[:, :5])
    assert num_scored < 0.1 * 200 * 8000


def test_reopened_index_matches_brute_force_across_many_trees_and_query_blocks(
    spark, output
):
    rows = generate_edge_case_rows(300, 4, 256)
    valid_rows = [
        row
        for vec_id, vector, _ in rows
        if None not in (row := (vec_id, quantize_vector(vector, 256)))
    ]
    expected = []
    for query_id, query in (row for row in valid_rows if row[0] % 2 == 0):
        top_k = sorted(
            (-dot(query, vector), vec_id)
            for vec_id, vector in valid_rows
            if vec_id != query_id
        )[:7]
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, start=1)
        ]

    df = embeddings(spark, rows)
    index_vectors(df, output, page_size=4, tree_bytes=2000)
    index = VectorIndex.open(spark, output)
    assert index.trees.count > 5
    with pytest.raises(FileExistsError):
        index_vectors(df, output)
    result_df = top_inner_products(
        df.filter("vec_id % 2 = 0"), index, 7, skip_own_id=True, block_bytes=9000
    )
    assert_same_rows(result_df, expected)


def test_handles_small_high_dimensional_and_empty_inputs(spark, output):
    small_df = embeddings(spark, [(1, [1.0] * 100_000, 0), (2, [-1.0], 0)])
    empty_df = embeddings(spark, [])
    index = index_vectors(small_df, scale=2)
    expected = [(1, 1, 1, 400_000), (1, 2, 2, -4), (2, 1, 2, 4), (2, 2, 1, -4)]
    assert_same_rows(top_inner_products(small_df, index, 5), expected)
    assert top_inner_products(empty_df, index, 5).count() == 0
    assert top_inner_products(small_df, index_vectors(empty_df), 5).count() == 0
    with pytest.raises(FileNotFoundError):
        VectorIndex.open(spark, output)
