"""Linear regression of wine quality on standardized features: training, tuning, evaluation and scoring."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, substring_index, xxhash64

from tallyworks.functions.stats import r2, rmse
from tallyworks.ml import pipelines
from tallyworks.ml.linear import INTERCEPT, MAX_ITERATIONS, Penalty, fit_linear_models
from tallyworks.ml.validation import (
    HoldoutResult,
    TuningResult,
    cross_validate,
    fit_and_evaluate,
    build_penalty_grid,
)
from tallyworks.operators.splits import (
    get_test_rows,
    split_at_random,
    split_by_key,
    get_training_rows,
)
from tallyworks.plans.wine.lab_files import parse_lab_files, parse_lab_lines
from tallyworks.plans.wine.samples import (
    LABEL,
    filter_scorable,
    get_feature_columns,
    usable,
)
from tallyworks.sources.lines import read_line_table
from tallyworks.sources.scratch import materialize
from tallyworks.sources.tables import literal_table
from tallyworks.streaming.jobs import AppendJob

# The baseline model's penalty, the hyperparameter grid, and the seed for the random split.
BASE_PENALTY = Penalty(reg_param=0.01, elastic_net=0.0)
PENALTY_GRID = build_penalty_grid(
    reg_params=(0.01, 0.1, 1.0), elastic_nets=(0.0, 0.5, 1.0)
)
SPLIT_SEED = 1234


@dataclass(frozen=True)
class TrainingResult:
    """The saved model, its tuning results, its predictions tagged by `split`, and a one-row summary."""

    model: PipelineModel | None
    tuning: TuningResult
    predictions: DataFrame
    summary: DataFrame


def fit_scaler(samples: DataFrame) -> PipelineModel | None:
    """Fit a standard scaler on the usable samples. The model can be saved and applied to new data."""
    return pipelines.fit(
        pipelines.build_scaling_pipeline(get_feature_columns(samples)), usable(samples)
    )


def fit_quality_model(
    samples: DataFrame, penalty: Penalty = BASE_PENALTY
) -> PipelineModel | None:
    """Fit the regression pipeline on all usable samples, or return None if there are none."""
    return pipelines.fit(
        pipelines.build_regression_pipeline(
            get_feature_columns(samples), LABEL, penalty
        ),
        usable(samples),
    )


def coefficients(
    samples: DataFrame, grid: Sequence[Penalty], max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Return the standardized coefficients (change in quality per standard deviation) for each penalty in `grid`.

    On this scale the intercept is the mean quality. Coefficients shrink to 0 as the L1 penalty increases.
    """
    feature_columns = get_feature_columns(samples)
    null_coefficients = dict.fromkeys([*feature_columns, INTERCEPT])
    rows = [
        (*penalty, *term)
        for penalty, model in fit_linear_models(
            usable(samples), feature_columns, LABEL, grid, max_iterations
        ).items()
        for term in (
            model.standardized_coefficients() if model else null_coefficients
        ).items()
    ]
    schema = "reg_param double, elastic_net double, term string, coefficient double"
    return literal_table(samples.sparkSession, rows, schema)


def holdout_on_key_split(
    samples: DataFrame, penalty: Penalty = BASE_PENALTY
) -> HoldoutResult:
    """Split the usable samples by `sample_id`, fit on the training set, and evaluate on both sets."""
    return fit_and_evaluate(
        split_by_key(usable(samples), "sample_id"),
        get_feature_columns(samples),
        LABEL,
        penalty,
    )


def errors_by_quality(samples: DataFrame, penalty: Penalty = BASE_PENALTY) -> DataFrame:
    """Split by `sample_id` and return the test set's count, mean prediction and RMSE per actual quality score."""
    split_df = split_by_key(usable(samples), "sample_id")
    model = fit_linear_models(
        get_training_rows(split_df), get_feature_columns(samples), LABEL, [penalty]
    )[penalty]
    prediction = model.prediction() if model else lit(None).cast("double")
    grouped_by_label = (
        get_test_rows(split_df).withColumn("prediction", prediction).groupBy(LABEL)
    )
    return grouped_by_label.agg(
        count("*").alias("samples"),
        avg("prediction").alias("avg_prediction"),
        rmse(col(LABEL), col("prediction")).alias("rmse"),
    )


def tune_on_key_split(
    samples: DataFrame, grid: Sequence[Penalty] = PENALTY_GRID, folds: int = 3
) -> TuningResult:
    """Split by `sample_id`, cross-validate on the training set, and refit on that full set with the best penalty."""
    train_df = get_training_rows(
        split_by_key(usable(samples), "sample_id", folds=folds)
    )
    return cross_validate(train_df, get_feature_columns(samples), LABEL, grid)


def build_cv_score_table(spark: SparkSession, tuning: TuningResult) -> DataFrame:
    """Return one row per hyperparameter combination, with its cross-validated RMSE."""
    rows = [
        (*penalty, score, penalty == tuning.best)
        for penalty, score in tuning.scores.items()
    ]
    return literal_table(
        spark,
        rows,
        "reg_param double, elastic_net double, avg_rmse double, is_best boolean",
    )


def train_from_folder(
    spark: SparkSession,
    csv_dir: str,
    model_dir: str,
    columns: Sequence[str] | None = None,
) -> TrainingResult:
    """Run `train` on the lab files under `csv_dir`."""
    lines = read_line_table(spark, csv_dir)
    # The split is keyed on line_id, so use a deterministic hash that does not depend on how the files were read.
    line_hash = xxhash64(substring_index("file_name", "/", -1), "line_no", "line")
    return train(lines.withColumn("line_id", line_hash), model_dir, columns=columns)


def train(
    lines: DataFrame,
    model_dir: str,
    grid: Sequence[Penalty] = PENALTY_GRID,
    folds: int = 3,
    seed: int = SPLIT_SEED,
    columns: Sequence[str] | None = None,
) -> TrainingResult:
    """Parse and clean the lab files, tune on a random 80% split, evaluate on the rest, and save the model."""
    # Tuning and evaluation scan the samples several times, so materialize them to parse the text only once.
    samples = materialize(usable(parse_lab_files(lines, columns=columns)))
    split_df = split_at_random(samples, ["line_id"], seed, folds=folds)
    tuning = cross_validate(
        get_training_rows(split_df), get_feature_columns(samples), LABEL, grid
    )
    model = fit_quality_model(
        get_training_rows(split_df).select(*samples.columns), tuning.best
    )
    if model:
        pipelines.save_model(lines.sparkSession, model, model_dir)

    best_param_columns = [
        lit(value).alias(name) for name, value in tuning.best._asdict().items()
    ]
    predictions = pipelines.predict(model, split_df).select(
        "line_id", "split", LABEL, "prediction", *best_param_columns
    )
    train_count = lit(tuning.model.fitted_on.count if tuning.model else 0).cast(
        "bigint"
    )
    summary = get_test_rows(predictions).agg(
        (train_count + count("*")).alias("usable_rows"),
        train_count.alias("train_rows"),
        count("*").alias("test_rows"),
        *best_param_columns,
        rmse(col(LABEL), col("prediction")).alias("rmse"),
        r2(col(LABEL), col("prediction")).alias("r2"),
    )
    return TrainingResult(model, tuning, predictions, summary)


def score(model: PipelineModel | None, samples: DataFrame) -> DataFrame:
    """Predict quality for the scorable samples in a batch or stream, labeled or not, and drop the feature columns."""
    feature_columns = (
        pipelines.get_feature_names(model) if model else get_feature_columns(samples)
    )
    return pipelines.predict(model, filter_scorable(samples, feature_columns)).drop(
        *feature_columns
    )


def scoring_job(
    lines: DataFrame, folder: str, model: PipelineModel | None
) -> AppendJob:
    """Build a job that appends a prediction to a table for each scorable sample in a stream of lab file lines."""
    return AppendJob(score(model, parse_lab_lines(lines)), folder)
