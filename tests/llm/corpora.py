"""Small synthetic corpora for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that operators use for output or intermediate columns, plus one that needs quoting.
_CLASHING_COLUMNS = "id node root row shard bucket digest size words n_words score kept removed host rule verdict a.b`c".split()


def generate_words(seed: object, count: int, vocabulary: int = 10**6) -> list[str]:
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def replace_random_words(words: list[str], seed: object, num_edits: int) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` randomly chosen words replaced."""
    edit_indices = set(random.Random(str(seed)).sample(range(len(words)), num_edits))
    return [
        f"x{seed}x{index}" if index in edit_indices else word
        for index, word in enumerate(words)
    ]


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from ``rows``, joining each list of words into a space-separated string."""
    text_rows = [
        tuple(" ".join(value) if isinstance(value, list) else value for value in row)
        for row in rows
    ]
    return spark.createDataFrame(text_rows, schema).coalesce(2)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in _CLASHING_COLUMNS if name not in df.columns}
    )


def find_connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
