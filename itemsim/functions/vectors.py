"""Vector arithmetic on ``array<float|double>`` columns, in double precision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def vector_dot(a: Column, b: Column) -> Column:
    """Inner product; NULL when either side is NULL or the lengths differ."""
    prod = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.when(F.size(a) == F.size(b), F.aggregate(prod, F.lit(0.0), lambda acc, v: acc + v))


def vector_norm(a: Column) -> Column:
    """Euclidean norm in double."""
    return F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, v: acc + v.cast("double") * v.cast("double")))


def vector_sum(a: Column) -> Column:
    """Sum of the components in double."""
    return F.aggregate(a, F.lit(0.0), lambda acc, v: acc + v.cast("double"))


def vector_cosine(a: Column, b: Column) -> Column:
    """Cosine similarity; NULL for a zero vector or unequal lengths (never NaN)."""
    denom = vector_norm(a) * vector_norm(b)
    return F.when(denom > 0, vector_dot(a, b) / denom)


def vector_normalize(a: Column) -> Column:
    """Unit vector in the direction of ``a`` (double elements); NULL for a zero vector."""
    norm = vector_norm(a)
    return F.when(norm > 0, F.transform(a, lambda x: x.cast("double") / norm))


def vector_add(a: Column, b: Column) -> Column:
    """Element-wise sum in double."""
    return F.zip_with(a, b, lambda x, y: x.cast("double") + y.cast("double"))


def has_only_finite(a: Column) -> Column:
    """True when no element is NULL, NaN or infinite."""
    return F.forall(a, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
