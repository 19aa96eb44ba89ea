"""Numeric helpers that safely handle narrow integer types, negative values and nulls."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_size, coalesce, lit, pmod

from gatehouse.functions.columns import as_column


def widen(col: Column | str) -> Column:
    """Cast an integer to bigint.

    Spark computes in the operands' type, so widen before multiplying to avoid overflow.
    """
    return as_column(col).cast("bigint")


def bucket(col: Column | str, num_buckets: int) -> Column:
    """Return ``col`` modulo ``num_buckets``, in ``[0, num_buckets)`` even for negative values."""
    if num_buckets <= 0:
        raise ValueError(f"buckets must be positive, got {num_buckets}")
    return pmod(widen(col), lit(num_buckets))


def is_finite(col: Column | str) -> Column:
    """Check whether a number is neither infinite nor NaN. Spark orders NaN above infinity."""
    number = as_column(col)
    return (number > float("-inf")) & (number < float("inf"))


def length_or_zero(col: Column | str) -> Column:
    """Return the length of an array, or 0 if the array is null."""
    return coalesce(array_size(col), lit(0))
