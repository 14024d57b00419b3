"""Vectors of a table as matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def vector_width(vectors: DataFrame, column: str = "embedding") -> int:
    """The largest number of components; 0 for an empty table."""
    return vectors.agg(F.max(F.size(column))).first()[0] or 0


def to_matrix(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """``(rows, matrix)``: the usable vectors in double precision and which rows they are.

    Null vectors and those with a null or non-finite component are left out.
    A vector with fewer than ``width`` components counts as if it ended in zeros.
    """
    lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(lengths)), lengths)
    matrix = np.zeros((len(lengths), width))
    matrix[row, np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    usable = vectors.is_valid().to_numpy(zero_copy_only=False) & np.isfinite(matrix).all(axis=1)
    rows = np.flatnonzero(usable)
    return rows, matrix[rows]
