"""Embedding tables: which vectors can be compared, and their components as whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def comparable(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows whose vector is not empty and has neither null nor non-finite components.

    All vectors must have one length, that of the row with the smallest ``vec_id``; rows with
    vectors of another length cannot be compared with it and are left out as well.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = rows.where(F.coalesce(finite & (F.size(vector) > 0), F.lit(False)))
    first = rows.agg(F.min(F.struct("vec_id", F.size(vector).alias("length")))["length"]).first()[0]
    return rows.where(F.size(vector) == F.lit(first or 0))


def whole_components(vectors: pa.ListArray, scale: int, limit: int) -> np.ndarray:
    """``floor(scale * x)`` of each component, one row for each vector; ``limit`` is the largest size allowed."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    whole = np.floor(flat * scale)
    if len(whole) and np.abs(whole).max() > limit:
        raise ValueError(f"a component times {scale} is beyond {limit}: squared distances would not fit 64 bits")
    return whole.astype(np.int64).reshape(len(vectors), len(whole) // max(len(vectors), 1))
