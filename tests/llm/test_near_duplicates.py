from itertools import combinations

import numpy as np
import pytest

from fleetledger.llm import near_duplicates
from fleetledger.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from fleetledger.llm.setsketch import JointLikelihood, merge, sketch
from tests.checking import assert_same_rows
from tests.llm.corpora import (
    documents,
    replace_random_words,
    generate_words,
    find_connected_components,
    with_clashing_columns,
)


def _generate_hashes(seed: int, count: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(2**64, size=count, dtype=np.uint64)


def test_merged_sketches_equal_sketch_of_union():
    left = _generate_hashes(0, 3)
    right = _generate_hashes(1, 5000)
    sketches = sketch([left, right, left[:0]], 64)
    assert np.array_equal(
        merge(sketches[0], sketches[1]), sketch([np.concatenate([right, left])], 64)[0]
    )
    assert (
        np.array_equal(sketches[0], sketch([left], 64)[0])
        and sketches[0].all()
        and not sketches[2].any()
    )


@pytest.mark.parametrize(
    ("common", "left_only", "right_only"),
    [(800, 100, 100), (80, 0, 20), (300, 500, 200)],
)
def test_joint_likelihood_estimates_jaccard_and_filters_candidates(
    common, left_only, right_only
):
    unions = [
        _generate_hashes(seed, common + left_only + right_only) for seed in range(100)
    ]
    left = [hashes[: common + left_only] for hashes in unions]
    right = [hashes[left_only:] for hashes in unions]
    sizes = (
        np.full(100, common + n_exclusive) for n_exclusive in (left_only, right_only)
    )
    likelihood = JointLikelihood(sketch(left, 256), sketch(right, 256), *sizes)
    similarity = common / len(unions[0])
    assert (
        abs(likelihood.estimate().mean() - similarity) < 0.015
        and likelihood.estimate().std() < 0.035
    )
    assert set(likelihood.may_reach(0.8, 1e-6)) == {similarity >= 0.8}


def _brute_force_duplicates(rows: list[tuple], threshold_pct: int) -> list[tuple]:
    shingles = {}
    for doc_id, words in rows:
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(min(max(len(words) - 4, 1), len(words)))
        }
    shingle_ids = {
        shingle: i for i, shingle in enumerate(set().union(*shingles.values()))
    }
    bitsets = {
        doc_id: sum(1 << shingle_ids[shingle] for shingle in doc)
        for doc_id, doc in shingles.items()
        if doc
    }
    overlaps = (
        (a, b, (bitsets[a] & bitsets[b]).bit_count())
        for a, b in combinations(bitsets, 2)
    )
    edges = [
        (a, b)
        for a, b, n in overlaps
        if 100 * n >= threshold_pct * (len(shingles[a]) + len(shingles[b]) - n)
    ]
    roots = find_connected_components(list(shingles), edges)
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def test_groups_match_brute_force_near_threshold(strained):
    hub = generate_words("hub", 120)
    chain = [generate_words("chain", 100)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], f"c{step}", 1))
    outliers = [replace_random_words(hub, f"o{i}", 3) for i in range(15)]
    texts = (
        [hub] * 30
        + [replace_random_words(hub, i, 1 + i % 3) for i in range(60)]
        + chain
        + outliers
    )
    texts += [
        replace_random_words(outlier, f"p{i}", 1) for i, outlier in enumerate(outliers)
    ]
    texts += [
        generate_words("edge", 104),
        generate_words("edge", 89),
        generate_words("under", 104),
        generate_words("under", 88),
    ]
    texts += [
        [],
        [],
        ["a"],
        ["a"],
        ["a", "b"],
        ["a"] * 5,
        ["a"] * 50,
        *(generate_words(i, 40) for i in range(20)),
    ]
    rows = list(
        zip(
            np.random.default_rng(0).permutation(len(texts)).tolist(),
            texts,
            strict=True,
        )
    )
    assert_same_rows(
        near_duplicate_groups(documents(strained, rows), 0.85, tile_weight=6),
        _brute_force_duplicates(rows, 85),
    )


def _generate_templated_pages(count: int) -> list[tuple]:
    """Generate pages that share one site template, plus a near-duplicate of every tenth page.

    A few pages are so short that the template alone makes them near-duplicates.
    """
    pages = [
        generate_words("site", 300)
        + generate_words(page, 45 if page % 20 else 5 + page // 20 % 40)
        for page in range(count)
    ]
    return list(
        enumerate(
            pages
            + [
                replace_random_words(page, f"copy{i}", 1)
                for i, page in enumerate(pages[1::10])
            ]
        )
    )


def test_templated_pages_scale_linearly_without_missing_duplicates(
    spark, tile_pair_counter
):
    pair_totals = []
    for count in (500, 1000):
        rows = _generate_templated_pages(count)
        pair_counts = tile_pair_counter(near_duplicates)
        groups_df = near_duplicate_groups(documents(spark, rows), 0.85)
        pair_totals.append(sum(pair_counts))
        assert_same_rows(groups_df, _brute_force_duplicates(rows, 85))
    assert pair_totals[1] < 2.5 * pair_totals[0]


def test_handles_edge_case_rows(spark):
    long_doc = generate_words("long", 200_000)
    doc_a = generate_words(1, 30)
    doc_b = generate_words(2, 30)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, long_doc),
        (5, replace_random_words(long_doc, 0, 9)),
        (None, long_doc),
    ]
    rows += [(6, "One\tTWO"), (7, "one two"), (8, "É"), (9, "é")]
    rows += [(10, doc_a), (12, doc_a), (12, doc_a), (12, doc_b), (11, doc_b)]
    groups_df = near_duplicate_groups(with_clashing_columns(documents(spark, rows)))
    singletons = [
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        (None, 199_996, None),
        (8, 1, 8),
        (9, 1, 9),
    ]
    grouped = [
        (4, 199_996, 4),
        (5, 199_996, 4),
        (6, 1, 6),
        (7, 1, 6),
        (10, 26, 10),
        (11, 26, 10),
        *[(12, 26, 10)] * 3,
    ]
    assert_same_rows(
        groups_df, [(*row, row[0] == row[2]) for row in singletons + grouped]
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = with_clashing_columns(documents(spark, []))
    deduplicated_df = drop_near_duplicates(empty_df)
    assert deduplicated_df.dtypes == empty_df.dtypes and deduplicated_df.count() == 0
