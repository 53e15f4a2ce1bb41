"""Reading vector columns for numeric work."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, vector_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id`` and ``v`` (array of doubles) of the vectors that can be compared.

    Leaves out vectors that are null, empty or zero, or hold null or non-finite components.
    """
    v = F.col(vector).cast("array<double>")
    # the sum of squares is null, NaN or infinite if a component is
    square = F.aggregate(v, F.lit(0.0), lambda total, x: total + x * x)
    return table.select(F.col(vector_id).alias("vec_id"), v.alias("v")).where(_finite(square) & (square > 0))


def _finite(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf"))


def matrix(column) -> np.ndarray:
    """Rows of equally long vectors as a matrix of doubles."""
    rows = list(column)
    return np.array(rows, dtype=np.float64).reshape(len(rows), -1)
