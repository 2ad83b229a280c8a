"""Exact integer division and validity checks for floating-point values."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    call_function,
    greatest,
    lit,
    pmod,
    size,
)


def div(number: Column, divisor: int) -> Column:
    """Divide, truncating toward zero. `/` casts to double, which cannot represent every 64-bit integer."""
    return call_function("div", number, lit(divisor))


def floor_div(number: Column, divisor: int) -> Column:
    return div(number - pmod(number, lit(divisor)), divisor)


def ceil_div(number: Column, divisor: int) -> Column:
    return floor_div(number + (divisor - 1), divisor)


def is_finite(number: Column) -> Column:
    """Check that a number is neither infinite nor NaN, which Spark orders above infinity."""
    return (number > -math.inf) & (number < math.inf)


def _max_abs(vector: Column) -> Column:
    return greatest(array_max(vector), -array_min(vector))


def is_finite_vector(vector: Column, dimensions: int) -> Column:
    """Check whether an array holds exactly `dimensions` finite numbers."""
    # array_contains returns null instead of false if the array has a null, so this rejects both NaNs and nulls.
    has_no_nan_or_null = ~array_contains(vector, lit(math.nan).cast("float"))
    return (
        (size(vector) == dimensions)
        & has_no_nan_or_null
        & (_max_abs(vector) < math.inf)
    )


def is_finite_nonzero_vector(vector: Column, dimensions: int) -> Column:
    """Check whether a vector is valid for cosine similarity: finite, nonzero and of the expected size."""
    return is_finite_vector(vector, dimensions) & (_max_abs(vector) > 0)
