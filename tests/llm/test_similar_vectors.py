import math

import numpy as np
import pyarrow as pa

from fleetledger.llm import similar_vectors
from fleetledger.llm.similar_vectors import StableHash, similar_vector_groups
from tests.checking import assert_same_rows
from tests.llm.corpora import find_connected_components, with_clashing_columns

_SCHEMA = "vec_id long, embedding array<double>"


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _rotate_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.standard_normal(vectors.shape)
    orthogonal = _normalize_vectors(
        noise - (noise * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_lsh_index_meets_target_recall_at_threshold():
    rng = np.random.default_rng(0)
    lengths = np.ones(3000)
    vectors = _normalize_vectors(rng.standard_normal((3000, 64)))
    index = StableHash.tuned(
        pa.table({"vector": list(vectors[:500])}), 50_000, 0.95, 1e-3, 0
    )
    keys = index.buckets(vectors, lengths)
    assert (keys == index.buckets(_rotate_vectors(vectors, 0.95, rng), lengths)).any(
        axis=1
    ).mean() > 0.995
    assert (keys == np.roll(keys, 1, axis=0)).any(axis=1).mean() < 0.005


def test_buckets_are_independent_of_batch_size_and_order():
    vectors = _normalize_vectors(np.random.default_rng(2).standard_normal((250, 64)))
    lengths = np.ones(250)
    index = StableHash(step=1.9, projections=20, tables=130, seed=0)
    batch_buckets = index.buckets(vectors, lengths)
    assert np.array_equal(batch_buckets, index.buckets(vectors[::-1], lengths)[::-1])
    assert np.array_equal(batch_buckets[-1:], index.buckets(vectors[-1:], lengths[-1:]))


def test_link_counts_and_groups_match_brute_force(strained):
    rng = np.random.default_rng(1)
    bases = _normalize_vectors(rng.standard_normal((60, 16)))
    chain = [bases[2]]
    for _ in range(8):
        chain.append(_rotate_vectors(chain[-1], 0.96, rng))
    tight, loose = (
        _rotate_vectors(np.tile(bases[base], (50, 1)), cosine, rng)
        for base, cosine in ((0, 0.999), (1, 0.972))
    )
    above_threshold = _rotate_vectors(bases[10:30], 0.9501, rng)
    below_threshold = _rotate_vectors(bases[30:50], 0.9499, rng)
    vectors = rng.permutation(
        np.vstack(
            [
                bases,
                chain,
                tight,
                loose,
                7 * above_threshold,
                below_threshold,
                [loose[0]] * 30,
            ]
        )
    )
    adjacency = _normalize_vectors(vectors) @ _normalize_vectors(vectors).T >= 0.95
    roots = find_connected_components(
        list(range(len(vectors))), np.argwhere(adjacency).tolist()
    )
    df = strained.createDataFrame(list(enumerate(vectors.tolist())), _SCHEMA)
    expected = [
        (vec_id, adjacency[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in roots.items()
    ]
    assert (
        sorted(similar_vector_groups(df, miss=1e-6, tile_rows=8).collect()) == expected
    )


def test_loose_cluster_scales_linearly(spark, tile_pair_counter):
    rng, pair_totals = np.random.default_rng(3), []
    for count in (500, 1000):
        random_vectors = _normalize_vectors(rng.standard_normal((200, 64)))
        vectors = np.vstack(
            [
                random_vectors[1:],
                _rotate_vectors(np.tile(random_vectors[0], (count, 1)), 0.99, rng),
            ]
        )
        df = spark.createDataFrame(enumerate(vectors.tolist()), _SCHEMA)
        pair_counts = tile_pair_counter(similar_vectors)
        link_counts = (vectors @ vectors.T >= 0.95).sum(axis=1) - 1
        assert_same_rows(
            similar_vector_groups(df).select("vec_id", "n_links"),
            enumerate(link_counts.tolist()),
        )
        pair_totals.append(sum(pair_counts))
    assert pair_totals[1] < 2.5 * pair_totals[0]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, [1e-300, 1e-300]),
    ]
    rows += [
        (None, [2.0, 2.0]),
        (None, [-1.0, 1.0]),
        (21, [1.0, 1.0, 0.0]),
        (22, [1.0] * 5000),
        (23, [3.0] * 5000),
    ]
    groups_df = similar_vector_groups(
        with_clashing_columns(spark.createDataFrame(rows, _SCHEMA))
    )
    expected = [(vec_id, 0, vec_id) for vec_id in range(12)] + [
        (20, 3, 20),
        (21, 3, 20),
        (21, 3, 20),
        (None, 3, 20),
    ]
    expected += [(None, 0, None), (21, 0, 21), (22, 1, 22), (23, 1, 22)]
    assert_same_rows(groups_df, [(*row, row[0] == row[2]) for row in expected])


def test_empty_input_returns_no_rows(spark):
    assert similar_vector_groups(spark.createDataFrame([], _SCHEMA)).count() == 0
