"""Holdout evaluation and k-fold cross-validation for linear regression.

MLlib's `CrossValidator` scans the data about four times per parameter combination and fold: over a hundred
passes for a 3 x 3 grid. `cross_validate` computes the same scores in one pass, because both the fit and the
error of a linear model can be derived from the moments of each fold.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from statistics import fmean

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyworks.ml.linear import (
    MAX_ITERATIONS,
    NO_PENALTY,
    RegressionMetrics,
    LinearModel,
    Penalty,
    has_unique_fit,
    fit_from_moments,
)
from tallyworks.ml.pipelines import build_regression_pipeline
from tallyworks.operators.moments import compute_group_moments, merge_moments
from tallyworks.operators.splits import TRAIN
from tallyworks.sources.scratch import cached
from tallyworks.sources.tables import literal_table


@dataclass(frozen=True)
class HoldoutResult:
    """The fitted model (None if there is no unique fit) and each split's `row_count`, `rmse` and `r2`."""

    model: LinearModel | None
    errors: DataFrame


@dataclass(frozen=True)
class TuningResult:
    """The mean validation RMSE per penalty, the best penalty, and its model refitted on all folds.

    Scores are None if fewer than two folds are non-empty. The model is None if all folds are empty.
    """

    scores: Mapping[Penalty, float | None]
    best: Penalty
    model: LinearModel | None


def fit_and_evaluate(
    df: DataFrame, features: Sequence[str], label: str, penalty: Penalty = NO_PENALTY
) -> HoldoutResult:
    """Fit on the training `split` and evaluate on every split in one pass. Rows must have no missing values."""
    splits = compute_group_moments(df, [*features, label], col("split"))
    is_solvable = TRAIN in splits and (
        penalty.reg_param > 0 or has_unique_fit(splits[TRAIN])
    )
    model = fit_from_moments(splits[TRAIN], penalty) if is_solvable else None
    metrics = [
        (name, split.count, *(model.errors(split) if model else RegressionMetrics()))
        for name, split in splits.items()
    ]
    schema = "split string, row_count bigint, rmse double, r2 double"
    return HoldoutResult(
        model, literal_table(df.sparkSession, sorted(metrics, reverse=True), schema)
    )


def build_penalty_grid(
    reg_params: Sequence[float], elastic_nets: Sequence[float]
) -> tuple[Penalty, ...]:
    """Return every combination of regularization strength and L1 ratio."""
    return tuple(
        Penalty(float(reg_param), float(l1_ratio))
        for reg_param, l1_ratio in product(reg_params, elastic_nets)
    )


def cross_validate(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    grid: Sequence[Penalty],
    max_iterations: int = MAX_ITERATIONS,
) -> TuningResult:
    """Cross-validate each penalty by `fold` on rows without missing values. Ties resolve to the smaller penalty."""
    folds = list(compute_group_moments(df, [*features, label], col("fold")).values())
    if len(folds) < 2:
        scores, best = dict.fromkeys(grid), min(grid)
    else:
        splits = [
            (merge_moments(other for other in folds if other is not fold), fold)
            for fold in folds
        ]
        scores = {
            penalty: fmean(
                fit_from_moments(train, penalty, max_iterations).errors(test).rmse
                for train, test in splits
            )
            for penalty in grid
        }
        best = min(grid, key=lambda penalty: (scores[penalty], penalty))
    return TuningResult(
        scores,
        best,
        fit_from_moments(merge_moments(folds), best, max_iterations) if folds else None,
    )


def cross_validate_pipeline(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    grid: Sequence[Penalty],
    folds: int,
    parallelism: int = 2,
) -> CrossValidatorModel:
    """Run the grid search with MLlib's `CrossValidator`, for feature sets too large for a covariance matrix."""
    pipeline = build_regression_pipeline(features, label)
    regression = pipeline.getStages()[-1]
    param_maps = [
        {regression.regParam: reg_param, regression.elasticNetParam: l1_ratio}
        for reg_param, l1_ratio in grid
    ]
    validator = CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=param_maps,
        evaluator=RegressionEvaluator(labelCol=label),
        numFolds=folds,
        foldCol="fold",
        parallelism=parallelism,
    )
    with cached(df.select(*features, label, "fold")) as train_df:
        return validator.fit(train_df)
