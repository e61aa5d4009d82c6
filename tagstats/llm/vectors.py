"""Embedding vectors as whole numbers, so that sums and products are exact in any order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 256


def is_finite(vector: Column) -> Column:
    """True for vectors without null, NaN or infinite components; not true for null vectors."""
    return F.forall(vector, lambda x: F.abs(x) < F.lit(float("inf")))  # NaN compares as greater


def whole_numbers(vector: Column) -> Column:
    """Each component times ``SCALE``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Arrays of ``width`` numbers each as the rows of a matrix."""
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return whole.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
