"""Aggregate expressions for regression metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_absolute_error(error: Column) -> Column:
    return F.avg(F.abs(error))


def root_mean_squared_error(error: Column) -> Column:
    return F.sqrt(F.avg(error * error))


def r_squared(error: Column, actual: Column) -> Column:
    """Return the coefficient of determination, or null if ``actual`` has zero variance."""
    return 1 - F.try_divide(F.avg(error * error), F.var_pop(actual))
