"""Entry points that run the wine jobs on a directory of input tables. All output is written to scratch space."""

from __future__ import annotations

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyworks.functions.numbers import format_double
from tallyworks.ml.pipelines import load_model, save_model, standardize
from tallyworks.operators.placement import ensure_parallelism
from tallyworks.operators.profiling import (
    approximate_quantiles,
    correlate_columns,
    profile_columns,
)
from tallyworks.operators.splits import split_at_random
from tallyworks.plans.wine import analysis, lab_files, model, samples
from tallyworks.plans.wine.samples import LABEL, get_feature_columns
from tallyworks.sources.lines import CRLF, read_line_table, write_line_files
from tallyworks.sources.scratch import scratch_path
from tallyworks.sources.tables import load_table
from tallyworks.streaming.replay import run_over_table

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sample count and the mean, minimum and maximum quality."""
    return analysis.ask(_load_samples(spark, data_dir), analysis.QUALITY_SUMMARY)


def alcohol_quality_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between alcohol and quality."""
    return analysis.ask(_load_samples(spark, data_dir), analysis.ALCOHOL_CORRELATION)


def quality_by_alcohol_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean quality and wine count for each one-percent alcohol bin."""
    return analysis.ask(_load_samples(spark, data_dir), analysis.ALCOHOL_BINS)


def citric_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all wines with high citric acid and low volatile acidity, ranked by descending quality."""
    return analysis.build_numbered_shortlist(_load_samples(spark, data_dir))


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labeled samples with valid alcohol and pH readings."""
    return samples.clean(_load_samples(spark, data_dir))


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the usable samples, and the remaining samples by rejection reason."""
    return samples.cleaning_report(_load_samples(spark, data_dir))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing value counts and summary statistics for each feature and the label, before cleaning."""
    df = _load_samples(spark, data_dir)
    return profile_columns(df, [*get_feature_columns(df), LABEL])


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations among the features and label of the clean samples."""
    clean_df = samples.clean(_load_samples(spark, data_dir))
    return correlate_columns(clean_df, [*get_feature_columns(clean_df), LABEL])


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate quartiles of each feature per quality score."""
    usable_df = samples.usable(_load_samples(spark, data_dir))
    quartiles = approximate_quantiles(
        usable_df, get_feature_columns(usable_df), [LABEL], QUARTILES
    )
    return quartiles.withColumnsRenamed(
        {"column_name": "measure", "row_count": "samples"}
    )


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usable samples with each feature scaled to zero mean and unit variance."""
    usable_df = samples.usable(_load_samples(spark, data_dir))
    scaler = model.fit_scaler(usable_df)
    return standardize(scaler, usable_df) if scaler else usable_df


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random 80/20 split of the clean samples, with three folds in the training set."""
    clean_df = samples.clean(_load_samples(spark, data_dir)).select("sample_id", LABEL)
    return split_at_random(clean_df, ["sample_id"], model.SPLIT_SEED)


def ridge_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardized coefficients of the baseline model."""
    return model.coefficients(
        _load_samples(spark, data_dir), [model.BASE_PENALTY]
    ).select("term", "coefficient")


def elastic_net_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardized coefficients for each penalty with an L1 component."""
    l1_penalties = [
        penalty for penalty in model.PENALTY_GRID if penalty.elastic_net > 0
    ]
    return model.coefficients(_load_samples(spark, data_dir), l1_penalties)


def cv_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated RMSE of the nine hyperparameter combinations, with the best one flagged."""
    return model.build_cv_score_table(
        spark, model.tune_on_key_split(_load_samples(spark, data_dir))
    )


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline model's RMSE and R2 on the training and test sets."""
    return model.holdout_on_key_split(_load_samples(spark, data_dir)).errors


def errors_by_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual quality on the test set, grouped by actual score."""
    return model.errors_by_quality(_load_samples(spark, data_dir))


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict quality for every scorable sample using a saved and reloaded model."""
    return model.score(
        _save_and_reload_model(spark, data_dir), _load_samples(spark, data_dir)
    )


def scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict quality for a stream of lab file lines using a saved model."""
    job_factory = partial(
        model.scoring_job, model=_save_and_reload_model(spark, data_dir)
    )
    return run_over_table(spark, data_dir, "wine_csv_lines", job_factory)


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw lab files into a typed table."""
    return lab_files.ingest(
        _load_csv_lines(spark, data_dir), scratch_path(spark, "wines")
    )


def csv_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type of each column in the raw lab files, per file and across all files."""
    return lab_files.infer_column_types(_load_csv_lines(spark, data_dir))


def csv_inferred_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a directory of raw lab files with schema inference, returning values as strings alongside their types."""
    csv_dir = scratch_path(spark, "lab-files")
    write_line_files(load_table(spark, data_dir, "wine_csv_lines"), csv_dir)
    df = lab_files.read_inferred(read_line_table(spark, csv_dir, CRLF))
    string_columns = (
        format_double(df[name]) if dtype == "double" else df[name].cast("string")
        for name, dtype in df.dtypes
    )
    return df.select(*string_columns, lit([dtype for _, dtype in df.dtypes])).toDF(
        *df.columns, "column_types"
    )


def csv_sql_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four analyses of the raw lab files and return a one-row summary."""
    return analysis.publish_report(
        csv_ingest(spark, data_dir), scratch_path(spark, "wine-report")
    )


def quality_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the raw lab files and return its row counts, best penalty and test metrics."""
    return model.train(
        _load_csv_lines(spark, data_dir), scratch_path(spark, "wine-model")
    ).summary


def tuned_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tuned model's prediction and the actual quality for every usable sample in the raw lab files."""
    return model.train(
        _load_csv_lines(spark, data_dir), scratch_path(spark, "wine-model")
    ).predictions


def _load_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "wine_samples")


def _load_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(load_table(spark, data_dir, "wine_csv_lines"), "line_id")


def _save_and_reload_model(spark: SparkSession, data_dir: str) -> PipelineModel | None:
    fitted_model = model.fit_quality_model(_load_samples(spark, data_dir))
    if fitted_model is None:
        return None
    model_dir = scratch_path(spark, "wine-model")
    save_model(spark, fitted_model, model_dir)
    return load_model(model_dir)
