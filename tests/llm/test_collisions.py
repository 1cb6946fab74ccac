from collections import Counter

import numpy as np
import pytest

from fleetledger.llm import post
from fleetledger.llm.collisions import find_colliding_entries, partition_entries
from tests.building import create_dataframe
from tests.checking import assert_same_rows


@pytest.mark.parametrize(
    ("batch_rows", "shard_entries"), [(1, 40), (37, 3), (10_000, 10_000)]
)
def test_returns_exactly_the_colliding_entries_regardless_of_batching(
    session_with, monkeypatch, batch_rows, shard_entries
):
    monkeypatch.setattr(post, "_DIRECT_STATIONS", 100)
    spark = session_with(
        {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    )
    rng = np.random.default_rng(0)
    buckets = rng.permutation(
        [*rng.choice(rng.integers(-(2**62), 2**62, 500), 400), *[7] * 200]
    )
    entries = [(bucket, node << 33) for node, bucket in enumerate(buckets.tolist())]
    bucket_sizes = Counter(bucket for bucket, _ in entries)

    def extract_entries(batch):
        yield batch["bucket"].to_numpy(), batch["node"].to_numpy()

    entries_df = create_dataframe(spark, entries, "bucket long, node long").repartition(
        3
    )
    collisions_df = find_colliding_entries(
        entries_df, extract_entries, len(entries), shard_entries
    )
    assert_same_rows(
        collisions_df,
        [(bucket, node) for bucket, node in entries if bucket_sizes[bucket] > 1],
    )


def test_hot_bucket_is_distributed_evenly_across_shards():
    nodes = np.arange(90_000)
    shard_sizes = partition_entries(np.where(nodes % 3, nodes, 0), nodes, 30).sizes
    assert sum(shard_sizes) == len(nodes) and max(shard_sizes) < 1.1 * len(nodes) / 30
