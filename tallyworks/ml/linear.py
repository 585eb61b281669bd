"""Fit and evaluate linear models from moments (row count, means and covariances).

MLlib scans the data three times per fit, and again for each additional penalty, fold and metric.
Here Spark aggregates it once, leaving a system with one equation per feature. The objective matches
MLlib's `LinearRegression`, so both produce the same model. The label is the last column of the moments.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tallyworks.operators.moments import Moments, compute_group_moments

MAX_ITERATIONS = 100
INTERCEPT = "intercept"
# Features are collinear, up to rounding error, if their correlation matrix has an eigenvalue this small.
COLLINEARITY_TOLERANCE = 1e-12


class Penalty(NamedTuple):
    """Regularization strength and elastic net mixing ratio (0 is pure L2, 1 is pure L1)."""

    reg_param: float
    elastic_net: float


class RegressionMetrics(NamedTuple):
    """Evaluation metrics for a regression model. `r2` is None if the label is constant."""

    rmse: float | None = None
    r2: float | None = None


NO_PENALTY = Penalty(0.0, 0.0)


@dataclass(frozen=True)
class LinearModel:
    """A linear model with unscaled `slopes` that passes through the training means in `fitted_on`."""

    fitted_on: Moments
    slopes: np.ndarray

    @property
    def features(self) -> Sequence[str]:
        return self.fitted_on.columns[:-1]

    def coefficients(self) -> dict[str, float]:
        """Return the coefficients and intercept in the original feature units."""
        *feature_means, label_mean = self.fitted_on.mean
        return self._terms(self.slopes, label_mean - self.slopes @ feature_means)

    def standardized_coefficients(self) -> dict[str, float]:
        """Return the coefficients and intercept for features scaled to mean 0 and sample standard deviation 1."""
        count = self.fitted_on.count
        sample_std = _standard_deviations(self.fitted_on)[:-1] * math.sqrt(
            count / max(count - 1, 1)
        )
        return self._terms(self.slopes * sample_std, self.fitted_on.mean[-1])

    def prediction(self) -> Column:
        """Return a column expression that computes the prediction from the feature columns."""
        coefficients = self.coefficients()
        return sum(
            (coefficients[name] * col(name) for name in self.features),
            lit(coefficients[INTERCEPT]),
        )

    def errors(self, moments: Moments) -> RegressionMetrics:
        """Compute RMSE and R2 from the moments of an evaluation dataset."""
        residual_weights = np.append(-self.slopes, 1.0)
        bias = residual_weights @ (moments.mean - self.fitted_on.mean)
        mse = (
            max(residual_weights @ moments.covariance @ residual_weights, 0.0)
            + bias * bias
        )
        label_variance = moments.covariance[-1, -1]
        return RegressionMetrics(
            math.sqrt(mse),
            float(1 - mse / label_variance) if label_variance > 0 else None,
        )

    def _terms(self, coefficients: np.ndarray, intercept: float) -> dict[str, float]:
        return {
            **dict(zip(self.features, (coefficients + 0.0).tolist(), strict=True)),
            INTERCEPT: float(intercept),
        }


def fit_linear_models(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    penalties: Sequence[Penalty],
    max_iterations: int = MAX_ITERATIONS,
) -> dict[Penalty, LinearModel | None]:
    """Fit a model per penalty in one pass over rows without missing values. Models are None if `df` is empty."""
    moments = compute_group_moments(df, [*features, label], lit(0)).get(0)
    return {
        penalty: moments and fit_from_moments(moments, penalty, max_iterations)
        for penalty in penalties
    }


def has_unique_fit(moments: Moments) -> bool:
    """Return whether the unregularized solution is unique, meaning no features are constant or collinear."""
    std = _standard_deviations(moments)[:-1]
    return bool(
        std.all()
        and np.linalg.eigvalsh(moments.covariance[:-1, :-1] / np.outer(std, std))[0]
        > COLLINEARITY_TOLERANCE
    )


def fit_from_moments(
    moments: Moments,
    penalty: Penalty = NO_PENALTY,
    max_iterations: int = MAX_ITERATIONS,
) -> LinearModel:
    """Fit a model by minimizing the regularized squared error. The penalty applies to the standardized features."""
    *feature_std, label_std = _standard_deviations(moments)
    if label_std == 0:
        return LinearModel(moments, np.zeros(len(feature_std)))
    scale = np.where(np.greater(feature_std, 0), feature_std, 1.0)
    l2_penalty = penalty.reg_param * (1 - penalty.elastic_net) / label_std
    hessian = moments.covariance[:-1, :-1] / np.outer(
        scale, scale
    ) + l2_penalty * np.eye(len(feature_std))
    cov_xy = moments.covariance[:-1, -1] / scale
    l1_penalty = penalty.reg_param * penalty.elastic_net
    weights = (
        _solve_lasso(hessian, cov_xy, l1_penalty, max_iterations)
        if l1_penalty
        else _solve_least_squares(hessian, cov_xy)
    )
    return LinearModel(moments, weights / scale)


def _solve_lasso(
    hessian: np.ndarray, cov_xy: np.ndarray, l1_penalty: float, max_iterations: int
) -> np.ndarray:
    """Minimize `w'Hw / 2 - c'w + l1_penalty * sum(|w|)`, where H is `hessian` and c is `cov_xy`.

    Coordinate descent with covariance updates (Friedman, Hastie and Tibshirani, 2010) identifies the active
    set and the signs of its weights. Solving the system on that set then gives the exact minimum.
    """
    weights = np.zeros_like(cov_xy)
    for _ in range(max_iterations):
        for index in np.flatnonzero(hessian.diagonal()):
            diagonal = hessian[index, index]
            residual_cov = (
                cov_xy[index] - hessian[index] @ weights + diagonal * weights[index]
            )
            weights[index] = (
                np.sign(residual_cov)
                * max(abs(residual_cov) - l1_penalty, 0)
                / diagonal
            )
        signs, active = np.sign(weights), weights != 0
        solution = np.zeros_like(weights)
        solution[active] = _solve_least_squares(
            hessian[np.ix_(active, active)], (cov_xy - l1_penalty * signs)[active]
        )
        if np.array_equal(np.sign(solution), signs) and np.all(
            np.abs(cov_xy - hessian @ solution)[~active] <= l1_penalty
        ):
            return solution
    return weights


def _solve_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    return np.linalg.lstsq(matrix, target, rcond=COLLINEARITY_TOLERANCE)[0]


def _standard_deviations(moments: Moments) -> np.ndarray:
    return np.sqrt(moments.covariance.diagonal().clip(min=0))
