"""Exact means and percentages with a single half-up rounding step.

Spark averages integers as doubles and decimals to a few extra places; either can change the last
digit. These helpers use integer division instead, which also keeps the sums in 64-bit buffers.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from docklens.functions import ColumnOrName, as_column, reusable


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform integer division, avoiding the cast to double that ``/`` applies."""
    return F.call_function("div", dividend, divisor)


def decimal_from_unscaled(unscaled: Column, places: int) -> Column:
    """Convert an unscaled integer to a decimal: 1234 with two places becomes 12.34."""
    return unscaled.cast(DecimalType(18, 0)) * F.lit(Decimal(1).scaleb(-places))


@reusable
def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int
) -> Column:
    """Return the ratio of non-negative integers as a decimal, or null if the denominator is 0."""
    dividend = as_column(numerator).cast("long")
    divisor = F.when(as_column(denominator) > 0, as_column(denominator).cast("long"))
    scale = 10**places
    # Only the remainder is scaled, so that a very large sum cannot overflow.
    fraction = integer_divide(dividend % divisor * (2 * scale) + divisor, divisor * 2)
    return decimal_from_unscaled(
        integer_divide(dividend, divisor) * scale + fraction, places
    )


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to one decimal place."""
    return rounded_ratio(as_column(part).cast("long") * 100, total, 1)


@reusable
def mean_of_hundredths(value: ColumnOrName) -> Column:
    """Aggregate a scale-2 decimal to its mean, ignoring nulls and rounding to one place."""
    return rounded_ratio(F.sum(value) * 100, F.count(value) * 100, 1)


@reusable
def mean_rate_as_percentage(rate: ColumnOrName) -> Column:
    """Aggregate a scale-4 decimal rate to its mean as a percentage, ignoring nulls."""
    return rounded_ratio(F.sum(rate) * 10_000, F.count(rate) * 100, 1)


def exceeds_threshold(
    score: ColumnOrName, threshold: float, tolerance: float = 5e-11
) -> Column:
    """Check ``abs(score) > threshold``, allowing for floating-point error from summation order."""
    return F.abs(score) > threshold + tolerance
