"""Vectors as whole numbers, so that products and distances are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Components must stay below it, so that sums over thousands of their products are exact, also as doubles.
LIMIT = 1 << 20


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vectors`` (``vec_id``, ``label``, ``embedding``) with ``floor(scale * x)`` of every component as ``vector``.

    Rows without an id take no part, nor do vectors that are null, empty or hold
    null or non-finite components. A component of ``LIMIT`` or more raises an
    error. Other columns are ignored.
    """
    wide = F.col("embedding").cast("array<double>")
    finite = F.forall(wide, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    large = F.exists(wide, lambda x: F.abs(x * scale) >= LIMIT)
    small = F.when(large, F.raise_error(F.lit(f"a vector's component reaches {LIMIT // scale}"))).otherwise(wide)
    return vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite).select(
        F.col("vec_id").cast("long"), "label", F.transform(small, lambda x: F.floor(x * scale)).alias("vector")
    )


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors of an Arrow column, all of one length, as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
