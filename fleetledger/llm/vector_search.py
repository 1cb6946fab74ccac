"""Exact maximum inner product search over a persisted forest of M-trees."""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fleetledger.llm.blocks import (
    BLOCK_SCHEMA,
    BUFFERED_BLOCK_BYTES,
    STREAMED_BLOCK_BYTES,
    Arrays,
    BlockTable,
    cross_join_blocks,
    pack_blocks,
    prepare_vectors,
)
from fleetledger.llm.integer_vectors import unpack_vectors
from fleetledger.llm.leaders import TopKAccumulator, ranked
from fleetledger.llm.mtree import MTree
from fleetledger.storage import files
from fleetledger.storage.tables import replace_table
from fleetledger.storage.workspace import (
    resolve_output_folder,
    stage_as_parquet,
    workbench,
)

_QUERIES_PER_BATCH = 2048
_MATCH_SCHEMA = "serial long, query_id long, match_id long, score long"


@dataclass(frozen=True)
class VectorIndex:
    """Vector index with one M-tree per block of rows. Components are stored multiplied by ``scale`` and floored."""

    trees: BlockTable
    scale: float

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "VectorIndex":
        if not (
            metadata_json := files.read_text_line(spark, f"{path}/trees/_index.json")
        ):
            raise FileNotFoundError(f"no finished vector index at {path}")
        metadata = json.loads(metadata_json)
        trees = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/trees")
        return cls(BlockTable(trees, metadata["trees"]), metadata["scale"])


def _tree(page_size: int, rows: pa.Table) -> Arrays:
    return vars(
        MTree.build(rows["id"].to_numpy(), unpack_vectors(rows["vector"]), page_size)
    )


def _build_query_block(rows: pa.Table) -> Arrays:
    return {
        "serials": rows["serial"].to_numpy(),
        "ids": rows["id"].to_numpy(),
        "vectors": unpack_vectors(rows["vector"]),
    }


def _search_trees(
    k: int, skip_own_id: bool, queries: Arrays, trees: Iterator[Arrays]
) -> Iterator[tuple]:
    serials = queries["serials"]
    ids = queries["ids"]
    vectors = queries["vectors"]
    batches = [
        slice(start, start + _QUERIES_PER_BATCH)
        for start in range(0, len(ids), _QUERIES_PER_BATCH)
    ]
    batch_accumulators = [
        (batch, TopKAccumulator(len(ids[batch]), k)) for batch in batches
    ]
    for tree_arrays in trees:
        for batch, top_k in batch_accumulators:
            MTree(**tree_arrays).search(
                vectors[batch], top_k, ids[batch] if skip_own_id else None
            )
    for batch, top_k in batch_accumulators:
        query_indices, match_ids, scores = top_k.entries()
        yield serials[batch][query_indices], ids[batch][
            query_indices
        ], match_ids, scores


def index_vectors(
    vectors: DataFrame,
    path: str | None = None,
    *,
    scale: float = 256,
    page_size: int = 128,
    tree_bytes: int = STREAMED_BLOCK_BYTES,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> VectorIndex:
    """Index all rows in M-trees of about ``tree_bytes`` each, written to the new folder ``path`` or a scratch folder.

    Each component ``x`` is quantised to ``floor(scale * x)``. Rows with a null id or vector, or a null or non-finite
    component, are dropped. Empty and shorter vectors are zero-padded. A vector whose norm is too large for 64-bit
    scores fails the job with a descriptive error. Duplicate rows are all indexed, other columns are ignored, and empty
    input produces an empty index.
    """
    if page_size < 2:
        raise ValueError("a page must hold at least two entries")
    spark = vectors.sparkSession
    folder = f"{resolve_output_folder(spark, path)}/trees"
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} exists; build the index in a new folder")
    with workbench(spark) as store:
        rows = prepare_vectors(vectors, scale, id_column, vector_column, store)
        write_table = partial(replace_table, path=folder)
        trees = pack_blocks(
            rows, partial(_tree, page_size), write_table, tree_bytes, spread=True
        )
    files.write_text_line(
        spark,
        f"{folder}/_index.json",
        json.dumps({"trees": trees.count, "scale": scale}),
    )
    return VectorIndex(trees, scale)


def top_inner_products(
    queries: DataFrame,
    index: VectorIndex,
    k: int,
    *,
    skip_own_id: bool = False,
    block_bytes: int = BUFFERED_BLOCK_BYTES,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the top ``k`` indexed rows by integer inner product for each query, or all rows if there are fewer.

    The result is exact. Queries search every tree in blocks of ``block_bytes``, pruning by the trees' covering radii
    and stored distances. Pruning skips most of a tightly clustered table, but almost nothing when the data is spread
    uniformly over many dimensions. With ``skip_own_id``, rows with the same id as the query are excluded.

    The output columns are query_id, rank (1-based), match_id and score. Ties are broken by the smaller id.

    Queries are quantised and filtered like the indexed rows. Each row is a separate query, so duplicate queries produce
    duplicate matches. Other columns are ignored. Empty ``queries`` or an empty index returns no rows.
    """
    if k < 1:
        raise ValueError("k must be positive")
    with workbench(queries.sparkSession) as store:
        rows = prepare_vectors(queries, index.scale, id_column, vector_column, store)
        query_blocks = pack_blocks(
            rows, _build_query_block, store.table, block_bytes, row_bytes=32 * k
        )
        search = partial(_search_trees, k, skip_own_id)
        merge = partial(ranked, ["serial"], "score", "match_id", k)
        top_matches = cross_join_blocks(
            query_blocks, index.trees, search, _MATCH_SCHEMA, merge, store
        )
        return stage_as_parquet(
            top_matches.select("query_id", "rank", "match_id", "score")
        )
