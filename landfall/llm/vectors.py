"""Shared helpers for embedding operators: vector validation and Arrow-to-NumPy conversion."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null and all its components are finite. Never returns null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), F.lit(False)
    )


def max_dimension(*vector_arrays: pa.Array | pa.ChunkedArray) -> int:
    """Return the largest vector dimension across the given arrays."""
    return max(
        pc.max(pc.list_value_length(vectors)).as_py() or 0 for vectors in vector_arrays
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Build a matrix with one row per vector, zero-padded to ``width``."""
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        values
    )
    return matrix
