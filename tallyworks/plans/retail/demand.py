"""Linear regression models that predict purchase quantity from price and hour of day."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyworks.functions.numbers import is_finite
from tallyworks.ml.grouped import fit_grouped_regressions
from tallyworks.ml.linear import INTERCEPT
from tallyworks.ml.pipelines import (
    compute_regression_metrics,
    fit,
    build_least_squares_pipeline,
    predict,
    get_unscaled_coefficients,
)
from tallyworks.ml.validation import fit_and_evaluate
from tallyworks.operators.splits import split_at_random, split_by_key, get_training_rows
from tallyworks.plans.retail.sales import with_hour
from tallyworks.sources.scratch import materialize

FEATURES = ("price", "hour")
LABEL = "quantity"
SPLIT_SEED = 42
MIN_COUNTRY_ROWS = 10


@dataclass(frozen=True)
class DemandModel:
    """A fitted pipeline (None if the training set is empty) and its predictions for all items."""

    model: PipelineModel | None
    predictions: DataFrame

    def coefficients(self) -> dict[str, float]:
        """Return the intercept and the unscaled coefficients for price and hour."""
        return get_unscaled_coefficients(self.model) if self.model else {}

    def report(self) -> DataFrame:
        """Return the coefficients with RMSE and R2 for the `train` and `test` splits."""
        return _with_coefficients(
            compute_regression_metrics(self.predictions, LABEL, by=["split"]),
            self.coefficients(),
        )


def prepare_observations(sales: DataFrame) -> DataFrame:
    """Build the features and label from sales with a finite price and a non-null quantity and timestamp."""
    valid_sales = sales.filter(is_finite(col("price"))).dropna(subset=[LABEL, "ts"])
    return with_hour(valid_sales).select("item_id", "country", *FEATURES, LABEL)


def train_on_random_split(
    sales: DataFrame, seed: int = SPLIT_SEED, train_share: float = 0.8
) -> DemandModel:
    """Fit on a random training split and generate predictions for all items."""
    # Fitting scans the data several times, so deduplicate once and materialize the result.
    items = materialize(prepare_observations(sales).drop("country").distinct())
    split_items = split_at_random(items, ["item_id"], seed, train_share).drop("fold")
    model = fit(
        build_least_squares_pipeline(FEATURES, LABEL), get_training_rows(split_items)
    )
    return DemandModel(model, predict(model, split_items))


def evaluate_on_key_split(sales: DataFrame) -> DataFrame:
    """Fit on items whose ID ends in 0 to 7, and return the coefficients and metrics for both splits."""
    holdout = fit_and_evaluate(
        split_by_key(prepare_observations(sales), "item_id"), FEATURES, LABEL
    )
    return _with_coefficients(
        holdout.errors, holdout.model.coefficients() if holdout.model else {}
    )


def fit_by_country(sales: DataFrame, min_rows: int = MIN_COUNTRY_ROWS) -> DataFrame:
    """Fit a separate regression for each country."""
    return fit_grouped_regressions(
        prepare_observations(sales), FEATURES, LABEL, by=["country"], min_rows=min_rows
    )


def _with_coefficients(metrics: DataFrame, coefficients: dict[str, float]) -> DataFrame:
    aliases = {
        INTERCEPT: INTERCEPT,
        **{feature: f"coef_{feature}" for feature in FEATURES},
    }
    coefficient_cols = [
        lit(coefficients.get(term)).cast("double").alias(name)
        for term, name in aliases.items()
    ]
    return metrics.select("split", "row_count", *coefficient_cols, "rmse", "r2")
