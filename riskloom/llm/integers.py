"""Embedding vectors as whole numbers, so that distances and scores are exact and the same on every machine."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LARGEST = 1 << 27   # squared distances of 64 components this large still fit 64 bits


def is_finite(vector: str) -> Column:
    """Whether a vector is there and none of its components is NULL, NaN or infinite."""
    def good(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    return F.coalesce(F.forall(vector, good), F.lit(False))


def whole(vector: str, scale: int) -> Column:
    """``floor(scale * x)`` of every component, computed as double. Components out of range are an error."""
    def number(x: Column) -> Column:
        scaled = F.floor(x.cast("double") * scale)
        return F.when(F.abs(x.cast("double") * scale) < LARGEST, scaled).otherwise(
            F.raise_error(F.lit(f"a component times {scale} is not below {LARGEST}"))).cast("int")

    return F.transform(vector, number)
