"""Ratios and standard deviations rounded as exact decimals, half away from zero.

Binary floats can round ties such as 41 / 40 the wrong way, so these functions use decimal
arithmetic and only cast the rounded result to double.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    covar_pop,
    floor,
    lit,
    stddev_pop,
    try_divide,
    try_multiply,
    try_sum,
    when,
)

_INTEGER_DECIMAL_TYPE = "decimal(38,0)"
_SCALE_FACTOR = 10**6


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Round ``numerator / denominator`` to ``scale`` decimals; null if the denominator is 0."""
    ratio = try_divide(numerator.cast("decimal(28,6)"), denominator)
    return F.round(ratio, scale).cast("double")


def rounded_mean(values: Column, scale: int) -> Column:
    """Aggregate: return the rounded mean of the non-null values, or null if there are none."""
    return rounded_ratio(F.sum(values), F.count(values), scale)


def rounded_stddev(values: Column, scale: int) -> Column:
    """Aggregate: return the population standard deviation of decimals with at most six places.

    A floating-point estimate gives two rounding candidates. Comparing the variance with the square
    of their midpoint, using integers scaled by 10**6, selects the correct one. If that comparison
    overflows 38 digits, the estimate is rounded instead.
    """
    estimate = stddev_pop(values) * 10**scale
    lower = floor(estimate)
    count = F.count(values).cast(_INTEGER_DECIMAL_TYPE)
    scaled_sum = (F.sum(values) * _SCALE_FACTOR).cast(_INTEGER_DECIMAL_TYPE)
    sum_squares = try_multiply(try_sum(values * values), lit(_SCALE_FACTOR**2)).cast(
        _INTEGER_DECIMAL_TYPE
    )
    midpoint = count * ((lower * 2 + 1) * (_SCALE_FACTOR // 10**scale // 2))
    scaled_var = try_multiply(count, sum_squares) - try_multiply(scaled_sum, scaled_sum)
    round_up = coalesce(
        scaled_var >= try_multiply(midpoint, midpoint), estimate - lower >= 0.5
    )
    return (lower + round_up.cast("int")) / 10**scale


def correlation(x: Column, y: Column) -> Column:
    """Aggregate: return the Pearson correlation; a constant column gives null, not an error."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))


def total(values: Column) -> Column:
    """Aggregate: return the sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(values), lit(0))
