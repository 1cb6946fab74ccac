import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from fleetledger.llm.grid_cells import GridCellCache
from fleetledger.llm.vector_codes import (
    Codebooks,
    decode_vector,
    encode_vectors,
    train_codebooks,
)
from tests.checking import assert_same_rows, collect_rows
from tests.llm.vectors import (
    INVALID_VECTORS,
    generate_edge_case_rows,
    embeddings,
    quantize_vector,
)


def _find_nearest_centroid(
    subvector: list[int], codebook: list[list[int]]
) -> tuple[int, int]:
    """Return the squared distance and index of the nearest centroid, breaking ties by lowest index."""
    return min(
        (sum((x - y) ** 2 for x, y in zip(subvector, centroid, strict=True)), i)
        for i, centroid in enumerate(codebook)
    )


def _run_lloyd_kmeans(
    subvectors: list[list[int]], num_centroids: int, num_iterations: int
) -> list[list[int]]:
    codebook = subvectors[:num_centroids]
    for _ in range(num_iterations):
        clusters = [[] for _ in codebook]
        for subvector in subvectors:
            clusters[_find_nearest_centroid(subvector, codebook)[1]].append(subvector)
        means = (
            [sum(column) // len(cluster) for column in zip(*cluster, strict=True)]
            for cluster in clusters
        )
        codebook = [
            mean or centroid for mean, centroid in zip(means, codebook, strict=True)
        ]
    return codebook


@settings(deadline=None, database=None)
@given(
    st.integers(0, 999),
    st.integers(1, 4),
    st.sampled_from([2, 9, 300, 2**27]),
    st.sampled_from([1, 200, 10**5]),
)
def test_finds_first_nearest_centroid_for_any_cache_size(
    seed, dimension, max_magnitude, cache_bytes
):
    centroids, points = np.split(
        np.random.default_rng(seed).integers(
            -max_magnitude, max_magnitude, (70, dimension)
        ),
        [10],
    )
    actual = GridCellCache(centroids, cache_bytes).nearest(points)
    assert list(zip(*actual[::-1], strict=True)) == [
        _find_nearest_centroid(point, centroids.tolist()) for point in points.tolist()
    ]


def test_clustered_points_share_cells_and_need_few_distance_computations():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-2000, 2000, (64, 4))
    points = centroids[rng.integers(64, size=20_000)] + rng.integers(
        -100, 100, (20_000, 4)
    )
    cache = GridCellCache(centroids, 16 << 20)
    cache.nearest(points)
    assert cache.boxes_measured < len(
        points
    ) / 10 and cache.distances_measured < 5 * len(points)


def test_codebooks_and_codes_match_brute_force(session_with):
    spark = session_with({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    rows = generate_edge_case_rows(240, 7, 4096)
    vectors = [
        (
            vector
            if (vector := quantize_vector(row[1], 4096)) is None
            else (vector + [0] * 12)[:12]
        )
        for row in rows
    ]
    valid_rows = sorted(
        (row[0] is None, row[0], vector)
        for row, vector in zip(rows, vectors, strict=True)
        if vector
    )
    expected_codebooks = [
        _run_lloyd_kmeans(
            [vector[start : start + 3] for *_, vector in valid_rows], 9, 3
        )
        for start in range(0, 12, 3)
    ]

    df = embeddings(spark, rows)
    codebooks = train_codebooks(df, parts=4, entries=9, rounds=3, memo_bytes=2000)
    assert codebooks.entries.tolist() == expected_codebooks
    expected = []
    for row, vector in zip(rows, vectors, strict=True):
        nearest = [
            _find_nearest_centroid(vector[3 * i : 3 * i + 3], codebook)
            for i, codebook in enumerate(expected_codebooks)
            if vector
        ]
        code_and_error = (
            (bytes(index for _, index in nearest), sum(error for error, _ in nearest))
            if nearest
            else (None, None)
        )
        expected.append((row[0], *code_and_error, "extra"))
    assert_same_rows(
        encode_vectors(df, codebooks).select("vec_id", "code", "error", "vector"),
        expected,
    )


def test_saved_codebooks_encode_and_decode_unseen_vectors(spark, output):
    train_df = embeddings(spark, [(2, [0.5, -0.25], 0), (1, [-1.0, 2.0], 0)])
    train_codebooks(train_df, parts=2, rounds=1, scale=4).save(spark, output)
    codebooks = Codebooks.load(spark, output)
    assert codebooks.entries.tolist() == [[[-4], [2]], [[8], [-1]]]
    unseen_df = embeddings(
        spark,
        [(1, [0.75, 2.0], 0), (2, [-0.25], 0), (3, [0.5, 2.0, 1.0], 0), (4, None, 0)],
    )
    decoded_df = encode_vectors(unseen_df, codebooks).select(
        "vec_id", "error", decode_vector(col("code"), codebooks)
    )
    expected = [
        (1, 1, [0.625, 2.125]),
        (2, 10, [-0.875, -0.125]),
        (3, 16, [0.625, 2.125]),
        (4, None, None),
    ]
    assert_same_rows(decoded_df, expected)


def test_high_dimensional_vector_encodes_with_zero_error(spark):
    df = embeddings(spark, [(1, [0.25] * 100_001, 0), (2, [-0.25], 0)])
    encoded_df = encode_vectors(df, train_codebooks(df, parts=2, rounds=1))
    assert_same_rows(
        encoded_df.select("vec_id", "code", "error"), [(1, b"\0\0", 0), (2, b"\1\1", 0)]
    )


@pytest.mark.parametrize("vectors", [[], INVALID_VECTORS])
def test_codes_are_null_without_valid_vectors(spark, vectors):
    df = embeddings(spark, [(1, vector, 0) for vector in vectors])
    assert collect_rows(encode_vectors(df, train_codebooks(df)).select("code")) == [
        (None,)
    ] * len(vectors)
