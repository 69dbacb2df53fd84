"""Vectors as whole numbers, for searches and codes that are exact."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Components are multiplied by this and rounded down.
SCALE = 256


def usable(column: str) -> Column:
    """Whether there is a vector and all its components are finite numbers."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    return F.coalesce(F.col(column).isNotNull() & finite, F.lit(False))


def widest(vectors: DataFrame, column: str) -> int:
    """Components of the longest vector."""
    return vectors.agg(F.coalesce(F.max(F.size(column)), F.lit(0))).first()[0]


def whole_numbers(column: pa.Array, width: int, limit: int) -> np.ndarray:
    """Row per vector, filled with zeros up to ``width``. Numbers beyond ``limit``, whose
    products wouldn't fit 64 bits, count as ``limit``."""
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    out = np.zeros((len(column), width), dtype=np.int64)
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out[np.arange(width) < sizes[:, None]] = np.clip(values, -limit, limit)
    return out
