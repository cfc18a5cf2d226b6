"""Sparse-vector arithmetic that runs entirely in the JVM."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    floor,
    from_json,
    lit,
    sqrt,
    transform,
    try_divide,
    unwrap_udt,
    zip_with,
)


def indices(vector: Column | str) -> Column:
    """Return the indices of the stored entries of a sparse or dense MLlib vector."""
    fields = unwrap_udt(vector)
    return coalesce(fields["indices"], transform(fields["values"], lambda _, i: i))


def values(vector: Column | str) -> Column:
    """Return the stored values of an MLlib vector, in the same order as :func:`indices`."""
    return unwrap_udt(vector)["values"]


def as_arrays(vector: Column | str) -> list[Column]:
    """Unpack an MLlib vector into the array columns ``features`` and ``weights``."""
    return [indices(vector).alias("features"), values(vector).alias("weights")]


def array_sum(numbers: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + x)


def norm(numbers: Column | str) -> Column:
    """Return the L2 norm of a numeric array."""
    return sqrt(aggregate(numbers, lit(0.0), lambda acc, x: acc + x * x))


def dense_literal(numbers: Iterable[float]) -> Column:
    """Build an ``array<double>`` literal from JSON to avoid one JVM call per element."""
    return from_json(lit(json.dumps([float(x) for x in numbers])), "array<double>")


def dot(vector: Column | str, dense: Column) -> Column:
    """Return the dot product of an MLlib vector and a dense array of the same length."""
    return array_sum(
        zip_with(indices(vector), values(vector), lambda i, x: x * dense[i])
    )


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning 0 if the result is undefined, e.g. cosine similarity with a zero vector."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def quantize_score(score_col: str, decimals: int = 6) -> Column:
    """Scale a score by ``10**decimals`` and round it to the nearest integer.

    Rankings use this as a sort key so that floating-point error, which depends on summation
    order, does not break ties between equal scores.
    """
    return floor(col(score_col) * 10.0**decimals + 0.5)
