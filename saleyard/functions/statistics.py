"""Aggregates that return null when undefined, instead of raising or returning numerical noise.

Constant columns are detected by comparing min and max, because floating-point error can make the
computed variance of identical values slightly positive.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    covar_pop,
    greatest,
    least,
    lit,
    rint,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

GRID_STEPS = 2**20


def quantize(value: Column) -> Column:
    """Round to multiples of 2^-20, so that sums up to 2^33 are exact in any summation order."""
    return rint(value * GRID_STEPS) / GRID_STEPS


def has_variance(value: Column) -> Column:
    """Check whether the group has at least two distinct values."""
    return F.min(value) < F.max(value)


def correlation(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation of two columns, which must be null in the same rows."""
    ratio = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(
        has_variance(x) & has_variance(y), greatest(lit(-1.0), least(lit(1.0), ratio))
    )


def rmse(predicted: Column, actual: Column) -> Column:
    """Compute the root mean squared error."""
    return sqrt(avg((predicted - actual) ** 2))


def r2(predicted: Column, actual: Column) -> Column:
    """Compute the coefficient of determination, ``1 - MSE / var_pop(actual)``."""
    unexplained = try_divide(avg((predicted - actual) ** 2), var_pop(actual))
    return when(has_variance(actual), 1 - unexplained)


def slope(y: Column, x: Column) -> Column:
    """Compute the slope of the least-squares regression of ``y`` on ``x``."""
    return when(has_variance(x), try_divide(covar_pop(x, y), var_pop(x)))


def intercept(y: Column, x: Column) -> Column:
    """Compute the intercept of the least-squares regression of ``y`` on ``x``."""
    return avg(y) - slope(y, x) * avg(x)


def slope_std_error(y: Column, x: Column) -> Column:
    """Compute the standard error of the slope, with n - 2 degrees of freedom."""
    residual_variance = (1 - correlation(x, y) ** 2) * var_pop(y)
    return sqrt(try_divide(residual_variance, var_pop(x) * (count(x) - 2)))
