"""Expressions for embeddings stored as array columns."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    array_size,
    coalesce,
    lit,
    sqrt,
)

INFINITY = float("inf")


def is_valid_vector(vector: Column | str, dim: int) -> Column:
    """Return true if the array has exactly ``dim`` elements, all finite, and false otherwise."""
    # NaN sorts above infinity. array_contains returns null if the array has a null and no match.
    neg_infinity = lit(-INFINITY).cast("float")
    all_finite = (array_max(vector) < INFINITY) & ~array_contains(vector, neg_infinity)
    return coalesce((array_size(vector) == dim) & all_finite, lit(False))


def is_zero(vector: Column | str) -> Column:
    return (array_min(vector) == 0) & (array_max(vector) == 0)


def l2_norm(vector: Column | str) -> Column:
    """Compute the Euclidean norm in double precision."""
    sum_squares = aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    return sqrt(sum_squares)


def vector_sum(vector: Column, weight: Column | None = None) -> Column:
    """Sum equal-length arrays element-wise, with partial aggregation before the shuffle."""
    return vector_to_array(Summarizer.sum(array_to_vector(vector), weight))
