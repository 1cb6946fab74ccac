import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from fleetledger.llm.components import EDGE_SCHEMA, connected_components
from fleetledger.llm.tiles import (
    compare_tiles,
    make_payload_loader,
    build_pivot_tiles,
    build_remaining_tiles,
    find_shared_buckets,
    iter_tile_pairs,
)
from fleetledger.storage.workspace import workbench
from tests.llm.corpora import find_connected_components


@pytest.mark.parametrize("links_per_task", [40, 10_000])
def test_connected_components_handles_long_path_star_self_loop_and_duplicate_edges(
    spark, links_per_task
):
    nodes = random.Random(1).sample(range(-500, 500), 200)
    edges = [
        *pairwise(nodes[:100]),
        *((nodes[100], leaf) for leaf in nodes[100:190]),
        *[tuple(nodes[190:192])] * 3,
    ]
    random.Random(2).shuffle(edges)
    with workbench(spark) as workspace:
        actual = connected_components(
            spark.createDataFrame(edges, EDGE_SCHEMA), workspace, links_per_task
        ).collect()
    expected_roots = find_connected_components(nodes, edges)
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected_roots.items() if node != root
    )


def test_tiles_cover_each_cross_component_pair_once_with_bounded_size(spark):
    buckets = {1: range(300), 2: range(280), 3: [0, 1, 2, 299], 4: [298, 299]}
    root_by_node = {node: 0 if node < 280 else node // 2 * 2 for node in range(300)}
    members = [(bucket, node, 1) for bucket, nodes in buckets.items() for node in nodes]
    members = spark.createDataFrame(members, "bucket long, node long, weight int")

    def generate_pairs(tiles):
        nodes = tiles["node"].to_numpy()
        bucket_ids = tiles["bucket"].to_numpy()
        return (
            (bucket_ids[left], nodes[left], nodes[right])
            for left, right in iter_tile_pairs(tiles)
        )

    with workbench(spark) as workspace:
        components_df = spark.createDataFrame(
            [edge for edge in root_by_node.items() if edge[0] != edge[1]], EDGE_SCHEMA
        )
        tiles_df = build_remaining_tiles(members, components_df, 8, workspace)
        actual = compare_tiles(
            tiles_df, generate_pairs, "bucket long, a long, b long"
        ).collect()
        max_tile_size = (
            tiles_df.groupBy("bucket", "row", "col")
            .count()
            .agg({"count": "max"})
            .first()[0]
        )
    all_pairs = [
        (bucket, a, b)
        for bucket, nodes in buckets.items()
        for a, b in combinations(nodes, 2)
    ]
    expected = [
        (bucket, a, b)
        for bucket, a, b in all_pairs
        if root_by_node[a] != root_by_node[b]
    ]
    assert Counter((bucket, *sorted(pair)) for bucket, *pair in actual) == Counter(
        expected
    )
    assert max_tile_size < 32


def test_payload_join_is_salted_for_hot_bucket_pivot(strained, capsys):
    entries_df = strained.range(2000).selectExpr(
        "7L AS bucket", "id AS node", "1 AS weight"
    )
    with workbench(strained) as workspace:
        members_df = find_shared_buckets(entries_df, workspace)
        loaded_df = make_payload_loader(members_df, workspace)(
            build_pivot_tiles(members_df),
            entries_df.selectExpr("node", "-node AS payload"),
        )
        loaded_df.explain()
        rows = loaded_df.collect()
    assert "_salt" in capsys.readouterr().out and all(
        row.payload == -row.node for row in rows
    )
    assert Counter(row.node for row in rows) == {
        0: 63,
        **dict.fromkeys(range(1, 2000), 1),
    }
