"""Product quantisation: each subvector is encoded as the one-byte index of its nearest centroid in a codebook.

All arithmetic uses integers, so codebooks and codes are independent of row order and partitioning.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, asc_nulls_last, lit, octet_length

from fleetledger.llm.grid_cells import GridCellCache
from fleetledger.llm.integer_vectors import (
    COMPONENT_BYTES,
    MAX_SQUARED_NORM,
    quantize,
    quantize_column,
    squared_norms,
    unpack_vectors,
)
from fleetledger.llm.tasks import make_batch_builder, named, temp_column_name
from fleetledger.operators.frames import summarize
from fleetledger.storage import files
from fleetledger.storage.workspace import workbench

_CACHE_BYTES = 32 << 20
_PARTIAL_SUM_SCHEMA = "component long, total long, members long"


@dataclass(frozen=True)
class Codebooks:
    """One codebook per subspace. ``entries[part, index]`` is a centroid, multiplied by ``scale`` and floored."""

    entries: np.ndarray
    scale: float

    def save(self, spark: SparkSession, path: str) -> None:
        payload = {
            "scale": self.scale,
            "shape": self.entries.shape,
            "components": self.entries.ravel().tolist(),
        }
        files.write_text_line(spark, path, json.dumps(payload))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Codebooks":
        if not (payload_json := files.read_text_line(spark, path)):
            raise FileNotFoundError(f"no codebooks at {path}")
        payload = json.loads(payload_json)
        return cls(
            np.array(payload["components"], np.int64).reshape(payload["shape"]),
            payload["scale"],
        )


def _squared_norm_limit(parts: int) -> int:
    """Return the squared norm below which distances to grid cells, and errors summed over subvectors, fit in 64 bits."""
    return MAX_SQUARED_NORM // (parts + 4)


class _CentroidAssigner:
    """Nearest-centroid lookup with one cache per codebook, reused across all batches of a task."""

    def __init__(self, entries: np.ndarray, memo_bytes: int):
        self.dimension = entries.shape[0] * entries.shape[2]
        self._memos = [
            GridCellCache(codebook, memo_bytes // len(entries)) for codebook in entries
        ]

    def assign(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest centroid index in every codebook, and its squared reconstruction error."""
        subvectors = np.split(vectors[:, : self.dimension], len(self._memos), axis=1)
        indices, errors = zip(
            *map(GridCellCache.nearest, self._memos, subvectors), strict=True
        )
        return np.stack(indices, axis=1), sum(errors) + squared_norms(
            vectors[:, self.dimension :]
        )


def _run_lloyd_iteration(
    rows: DataFrame, entries: np.ndarray, memo_bytes: int
) -> np.ndarray:
    """Run one iteration of Lloyd's algorithm. Each task emits at most one partial sum per codebook component."""
    make_batch, (parts, num_centroids, subvector_dim) = (
        make_batch_builder(_PARTIAL_SUM_SCHEMA),
        entries.shape,
    )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        assigner = _CentroidAssigner(entries, memo_bytes)
        totals = np.zeros(entries.size, np.int64)
        cluster_sizes = np.zeros(parts * num_centroids, np.int64)
        for batch in batches:
            vectors = unpack_vectors(batch["vector"], assigner.dimension).astype(
                np.int64
            )
            assignments = (
                assigner.assign(vectors)[0] + np.arange(parts) * num_centroids
            ).ravel()
            np.add.at(
                totals,
                (
                    assignments[:, None] * subvector_dim + np.arange(subvector_dim)
                ).ravel(),
                vectors.ravel(),
            )
            cluster_sizes += np.bincount(assignments, minlength=len(cluster_sizes))
        active_components = np.flatnonzero(np.repeat(cluster_sizes, subvector_dim))
        yield make_batch(
            active_components,
            totals[active_components],
            cluster_sizes[active_components // subvector_dim],
        )

    exact_sum_exprs = {
        "total": "sum(CAST(total AS DECIMAL(28, 0)))",
        "members": "sum(members)",
    }
    component_sums = summarize(
        rows.select("vector").mapInArrow(compute_partial_sums, _PARTIAL_SUM_SCHEMA),
        ["component"],
        **exact_sum_exprs,
    )
    means = component_sums.selectExpr(
        "component", "(total - pmod(total, members)) DIV members AS mean"
    ).toArrow()
    new_centroids = entries.copy()
    new_centroids.flat[means["component"].to_numpy()] = means["mean"].to_numpy()
    return new_centroids


def train_codebooks(
    vectors: DataFrame,
    *,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: float = 4096,
    memo_bytes: int = _CACHE_BYTES,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> Codebooks:
    """Train a codebook of ``entries`` centroids (at most 256) for each of ``parts`` equal, contiguous subspaces.

    Each component ``x`` is quantised to ``floor(scale * x)``. Centroids are initialised from the rows with the smallest
    ids. Each of the ``rounds`` iterations scans all rows once, assigns every subvector to its nearest centroid (the
    first if tied) and updates each centroid to the floored mean of its cluster. Empty clusters keep their centroid.

    Rows whose vector is null or has a null or non-finite component are dropped. Empty and shorter vectors are
    zero-padded to the maximum dimension, rounded up to a multiple of ``parts``. A vector whose norm is too large for
    64-bit distances fails the job with a descriptive error. Duplicate rows each count, null ids sort last, and ties on
    id are broken deterministically by vector. Other columns are ignored. The number of centroids is capped at the row
    count, so empty input returns empty codebooks.
    """
    if parts < 1 or not 1 <= entries <= 256:
        raise ValueError("there must be at least one part, with 1 to 256 entries")
    vector = quantize_column(named(vector_column), scale, _squared_norm_limit(parts))
    with workbench(vectors.sparkSession) as store:
        rows = store.table(
            vectors.select(named(id_column), vector)
            .toDF("id", "vector")
            .filter("vector IS NOT NULL")
        )
        (max_vector_bytes,) = rows.agg(F.max(octet_length("vector"))).first()
        subvector_dim = math.ceil((max_vector_bytes or 1) / COMPONENT_BYTES / parts)
        if max_vector_bytes is None:
            return Codebooks(np.zeros((parts, 0, subvector_dim), np.int64), scale)
        seeds = (
            rows.orderBy(asc_nulls_last("id"), "vector")
            .limit(entries)
            .toArrow()["vector"]
        )
        codebooks = (
            unpack_vectors(seeds, parts * subvector_dim)
            .astype(np.int64)
            .reshape(-1, parts, subvector_dim)
            .swapaxes(0, 1)
            .copy()
        )
        for _ in range(rounds):
            codebooks = _run_lloyd_iteration(rows, codebooks, memo_bytes)
    return Codebooks(codebooks, scale)


def encode_vectors(
    vectors: DataFrame,
    codebooks: Codebooks,
    *,
    memo_bytes: int = _CACHE_BYTES,
    vector_column: str = "embedding",
) -> DataFrame:
    """Add code (one byte per subvector: its nearest centroid, the first if tied) and error (summed squared distances).

    Both are null for a vector that is null or has a null or non-finite component, and for every row if the codebooks
    are empty. Shorter vectors are zero-padded; components beyond the codebook dimension count entirely as error.
    Rows, including duplicates, are encoded independently without a shuffle. Input columns are preserved unless an
    output column has the same name. Empty input returns no rows.
    """
    centroids = codebooks.entries
    scale = codebooks.scale
    parts = len(codebooks.entries)
    if not centroids.size:
        return vectors.withColumns(
            {"code": lit(None).cast("binary"), "error": lit(None).cast("long")}
        )

    @arrow_udf("code binary, error long")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        assigner = _CentroidAssigner(centroids, memo_bytes)
        for batch in batches:
            packed = quantize(batch, scale, _squared_norm_limit(parts))
            indices, errors = assigner.assign(
                unpack_vectors(packed.fill_null(b""), assigner.dimension).astype(
                    np.int64
                )
            )
            codes = pa.Array.from_buffers(
                pa.binary(parts),
                len(batch),
                [None, pa.py_buffer(indices.astype(np.uint8))],
            )
            columns = [codes.cast(pa.binary()), errors]
            yield pa.StructArray.from_arrays(
                columns, ["code", "error"], mask=packed.is_null()
            )

    result_column = temp_column_name()
    encoded = vectors.withColumn(
        result_column, encode_batches.asNondeterministic()(named(vector_column))
    )
    return encoded.withColumns(
        {name: named(result_column)[name] for name in ("code", "error")}
    ).drop(result_column)


def decode_vector(code: Column, codebooks: Codebooks) -> Column:
    """Reconstruct an approximate vector from its code, in the original units. A null code returns null."""
    parts, _, subvector_dim = codebooks.entries.shape
    # Correct for flooring, which lowers each component by half a quantisation step on average.
    centroids = (codebooks.entries + 0.5) / codebooks.scale

    @arrow_udf("array<double>")
    def decode_batch(codes: pa.Array) -> pa.Array:
        indices = np.frombuffer(
            b"".join(codes.drop_null().to_pylist()), np.uint8
        ).reshape(-1, parts)
        end_offsets = (
            np.cumsum(codes.is_valid().to_numpy(zero_copy_only=False))
            * parts
            * subvector_dim
        )
        components = centroids[np.arange(parts), indices].ravel()
        return pa.ListArray.from_arrays(
            np.append(0, end_offsets), components, mask=codes.is_null()
        )

    return decode_batch(code)
