"""Aggregates that return null, rather than NaN or an error, when a statistic is undefined."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, sqrt, try_divide, var_pop, when


def correlation_sql(left: str, right: str) -> str:
    """Build SQL for the Pearson correlation of two columns that contain only finite values.

    The built-in CORR raises in ANSI mode when either column is constant. Rounding error can give a constant
    column a tiny nonzero variance, so constant columns are detected by comparing MIN and MAX.
    """
    has_variance = f"MIN({left}) < MAX({left}) AND MIN({right}) < MAX({right})"
    corr_expr = f"TRY_DIVIDE(COVAR_POP({left}, {right}), STDDEV_POP({left}) * STDDEV_POP({right}))"
    return safe_correlation_sql(corr_expr, has_variance)


def safe_correlation_sql(corr_expr: str, has_variance: str) -> str:
    """Build SQL that clamps a correlation to [-1, 1], returning null on overflow or if either column is constant."""
    return f"CASE WHEN {has_variance} AND ABS({corr_expr}) < 2 THEN GREATEST(-1D, LEAST(1D, {corr_expr})) END"


def rmse(label: Column, prediction: Column) -> Column:
    """Compute the root mean squared error."""
    return sqrt(_mean_squared_error(label, prediction))


def r2(label: Column, prediction: Column) -> Column:
    """Compute the coefficient of determination (R-squared), or null if the label is constant."""
    unexplained_fraction = try_divide(
        _mean_squared_error(label, prediction), var_pop(label)
    )
    return when(F.min(label) < F.max(label), 1 - unexplained_fraction)


def _mean_squared_error(label: Column, prediction: Column) -> Column:
    error = label - prediction
    return avg(error * error)
