"""Vectors held as ``array<double>``, which any Parquet reader understands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_min,
    array_repeat,
    array_size,
    coalesce,
    concat,
    get,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    zip_with,
)

from shelfscope.functions.missing import is_finite


def is_valid_vector(vector: Column, size: int) -> Column:
    """Check whether the array consists of exactly ``size`` finite numbers. Never returns null."""
    # array_contains returns null, not false, if there is no match and the array contains a null.
    no_missing_values = ~array_contains(vector, float("nan"))
    has_finite_bounds = is_finite(array_min(vector)) & is_finite(array_max(vector))
    return coalesce(
        (array_size(vector) == size) & no_missing_values & has_finite_bounds, lit(False)
    )


def zeros(size: Column | int) -> Column:
    """Return a zero vector of length ``size``."""
    return array_repeat(lit(0.0), size)


def one_hot(index: Column, size: int) -> Column:
    """One-hot encode ``index`` as a vector of length ``size``."""
    return concat(zeros(index), array(lit(1.0)), zeros(size - 1 - index))


def pad_or_truncate(vector: Column, size: int) -> Column:
    """Zero-pad or truncate a vector to length ``size``."""
    return array(*[coalesce(get(vector, i), lit(0.0)) for i in range(size)])


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two vectors of equal length."""
    products = zip_with(left, right, lambda a, b: a * b)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def cosine(left: Column, right: Column) -> Column:
    """Compute cosine similarity, clamped to [-1, 1]. Returns 0 if either vector is all zeros."""
    similarity = try_divide(dot(left, right), sqrt(dot(left, left) * dot(right, right)))
    return greatest(lit(-1.0), least(lit(1.0), coalesce(similarity, lit(0.0))))
