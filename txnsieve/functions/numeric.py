"""Deterministic arithmetic that is robust to dirty data."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    count,
    lit,
    nullif,
    rint,
    signum,
    try_divide,
    when,
)

# Added to denominators to avoid division by zero.
EPSILON = 1e-9

_FRACTION_STEPS = float(2**20)


def is_finite(value: Column) -> Column:
    """Return whether a value is neither NaN nor infinite, or null for null. Spark orders NaN above infinity."""
    return F.abs(value.cast("double")) < float("inf")


def finite_or_zero(value: Column) -> Column:
    """Cast to double, replacing null, NaN and infinite values with 0."""
    return when(is_finite(value), value.cast("double")).otherwise(0.0)


def stable_sum(value: Column) -> Column:
    """Sum finite doubles deterministically, regardless of row order or partitioning.

    Each value is split into an integer part, a multiple of 2**-20 and a residual. The first two sum
    exactly as long as their totals fit in 53 bits, and the rounding error of the residuals is far
    below the result's least significant bit. This avoids the overflow risk of a decimal sum.
    """
    integer_part = rint(value)
    fraction = value - integer_part
    quantized_fraction = rint(fraction * _FRACTION_STEPS) / _FRACTION_STEPS
    return F.sum(integer_part) + (
        F.sum(quantized_fraction) + F.sum(fraction - quantized_fraction)
    )


def stable_mean(value: Column) -> Column:
    """Compute the mean using :func:`stable_sum`, or null if there are no non-null values."""
    return try_divide(stable_sum(value), count(value))


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide an integer or decimal by a count, rounding half up to two decimals without floating-point error."""
    hundredths = call_function(
        "div", F.abs(numerator) * 200 + denominator, nullif(denominator * 2, lit(0))
    )
    return signum(numerator) * hundredths / 100
