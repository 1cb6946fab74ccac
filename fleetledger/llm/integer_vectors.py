"""Embeddings quantized to integer vectors, whose distances and inner products are exact on any machine."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from fleetledger.llm.arrays import lengths_to_offsets

COMPONENT_BYTES = 4

# Below this squared norm every component fits in 32 bits, and the difference of two inner products fits in 64.
MAX_SQUARED_NORM = 1 << 62


def quantize(
    vectors: pa.Array, scale: float, max_squared_norm: int = MAX_SQUARED_NORM
) -> pa.Array:
    """Quantize each vector to ``floor(scale * x)``, packed as bytes; null if it is null or has a non-finite value."""
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(np.float64)
    row_indices = np.repeat(np.arange(len(vectors)), lengths)
    is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
    is_valid[row_indices[~np.isfinite(values)]] = False
    with np.errstate(over="ignore"):
        components = np.floor(np.where(is_valid[row_indices], values, 0) * scale)
        if np.bincount(row_indices, components**2).max(initial=0) >= max_squared_norm:
            raise OverflowError(
                f"a vector is too long for exact 64-bit arithmetic at scale {scale}; use a smaller one"
            )
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * COMPONENT_BYTES),
        pa.py_buffer(components.astype("<i4")),
    ]
    packed = pa.Array.from_buffers(pa.large_binary(), len(vectors), buffers)
    return pc.if_else(is_valid, packed, None).cast(pa.binary())


def quantize_column(
    vector: Column, scale: float, max_squared_norm: int = MAX_SQUARED_NORM
) -> Column:
    """Apply ``quantize`` to a column. Spark stores and shuffles binary values far more cheaply than numeric arrays."""

    @arrow_udf("binary")
    def quantize_udf(vectors: pa.Array) -> pa.Array:
        return quantize(vectors, scale, max_squared_norm)

    # Mark the UDF nondeterministic, or the optimizer evaluates it a second time for a filter on its result.
    return quantize_udf.asNondeterministic()(vector)


def unpack_vectors(
    packed: pa.Array | pa.ChunkedArray, min_dimension: int = 1
) -> np.ndarray:
    """Unpack quantized vectors into an int32 matrix with one row per vector, zero-padding the shorter ones."""
    packed = packed.cast(pa.large_binary())
    packed = packed.combine_chunks() if isinstance(packed, pa.ChunkedArray) else packed
    lengths = pc.binary_length(packed).to_numpy() // COMPONENT_BYTES
    vectors = np.zeros((len(packed), lengths.max(initial=min_dimension)), np.int32)
    if lengths.any():
        _, offsets, data = packed.buffers()
        start = np.frombuffer(offsets, np.int64, 1, 8 * packed.offset)[0]
        vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = np.frombuffer(
            data, "<i4", lengths.sum(), start
        )
    return vectors


def resize_vectors(vectors: np.ndarray, dimension: int) -> np.ndarray:
    """Truncate or zero-pad vectors to ``dimension``, which preserves inner products with vectors of that dimension."""
    padding = dimension - vectors.shape[1]
    return (
        np.pad(vectors, ((0, 0), (0, padding)))
        if padding > 0
        else vectors[:, :dimension]
    )


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the exact sums of squares along the last axis."""
    return np.einsum("...i,...i->...", vectors, vectors, dtype=np.int64)
