"""Vectors as numpy arrays, and the rule which of them take part in comparisons."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, id_col: str, vector_col: str, *others: str) -> DataFrame:
    """Rows ``(id, vector, *others)`` whose vector can be compared, as doubles.

    Left out are rows without an id, and vectors that are null, all zeros, or hold null or
    non-finite components.  Vectors of different lengths cannot be compared with each other.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col(id_col).isNotNull() & finite & F.exists(vector, lambda x: x != 0)
    return table.where(usable).select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"), *others)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists of doubles as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.empty((0, 0))
