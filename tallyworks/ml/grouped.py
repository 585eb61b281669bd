"""Per-group linear regression using built-in aggregate functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    covar_pop,
    greatest,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tallyworks.ml.linear import COLLINEARITY_TOLERANCE


def fit_grouped_regressions(
    df: DataFrame,
    features: tuple[str, str],
    label: str,
    by: Sequence[str] = (),
    min_rows: int = 3,
) -> DataFrame:
    """Fit a closed-form least-squares regression of the label on two features for each group.

    Returns `row_count`, `intercept`, `coef_<feature>` and `rmse`. All but the count are null for a group with
    fewer than `min_rows` rows or no unique solution. Only covariances are shuffled, so there is no limit on
    the size or number of groups.
    """
    x, z = features
    var_x = var_pop(x)
    var_z = var_pop(z)
    cov_xz = covar_pop(x, z)
    cov_xy = covar_pop(x, label)
    cov_zy = covar_pop(z, label)
    determinant = var_x * var_z - cov_xz * cov_xz
    is_solvable = (
        (count("*") >= min_rows)
        & (F.min(x) < F.max(x))
        & (F.min(z) < F.max(z))
        & (determinant > COLLINEARITY_TOLERANCE * var_x * var_z)
    )
    coef_x = when(
        is_solvable, try_divide(var_z * cov_xy - cov_xz * cov_zy, determinant)
    )
    coef_z = when(
        is_solvable, try_divide(var_x * cov_zy - cov_xz * cov_xy, determinant)
    )
    residual_variance = var_pop(label) - coef_x * cov_xy - coef_z * cov_zy
    return df.groupBy(*by).agg(
        count("*").alias("row_count"),
        (avg(label) - coef_x * avg(x) - coef_z * avg(z)).alias("intercept"),
        coef_x.alias(f"coef_{x}"),
        coef_z.alias(f"coef_{z}"),
        when(is_solvable, sqrt(greatest(residual_variance, lit(0.0)))).alias("rmse"),
    )
