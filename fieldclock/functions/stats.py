"""Aggregates that are exact on constant data and return null instead of raising on insufficient data."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    regr_slope,
    regr_sxx,
    regr_sxy,
    regr_syy,
    signum,
    sqrt,
    stddev_samp,
    try_divide,
    var_pop,
    when,
)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def has_multiple_values(value: Column) -> Column:
    """Check whether a group has at least two distinct values. Rounding error makes variance unreliable for this."""
    return F.min(value) < F.max(value)


def mean(value: Column) -> Column:
    return when(has_multiple_values(value), avg(value)).otherwise(
        F.min(value).cast("double")
    )


def sample_std(value: Column) -> Column:
    """Return the sample standard deviation: null for a single value and exactly 0 for identical values."""
    return when(has_multiple_values(value), stddev_samp(value)).when(
        count(value) > 1, 0.0
    )


def rmse(actual: Column, predicted: Column, where: Column | None = None) -> Column:
    """Return the root mean squared error, optionally restricted to rows matching ``where``."""
    error = actual - predicted if where is None else when(where, actual - predicted)
    return sqrt(avg(error * error))


def r_squared(actual: Column, predicted: Column) -> Column:
    """Return the coefficient of determination, which may be negative."""
    error = actual - predicted
    return when(
        has_multiple_values(actual), 1 - try_divide(avg(error * error), var_pop(actual))
    )


def slope(y: Column, x: Column) -> Column:
    """Return the least-squares slope of ``y`` on ``x``, or null if ``x`` is constant."""
    return when(has_multiple_values(x), regr_slope(y, x))


def correlation(a: Column, b: Column) -> Column:
    """Return the Pearson correlation over non-null pairs, or null if either column is constant across them."""
    both_vary = has_multiple_values(when(b.isNotNull(), a)) & has_multiple_values(
        when(a.isNotNull(), b)
    )
    coefficient = try_divide(
        regr_sxy(a, b), sqrt(regr_sxx(a, b)) * sqrt(regr_syy(a, b))
    )
    return when(
        both_vary,
        when(F.abs(coefficient) > 1, signum(coefficient)).otherwise(coefficient),
    )


def ratio_of_sums(numerator: Column, denominator: Column) -> Column:
    return try_divide(F.sum(numerator), F.sum(denominator))
