"""Build, fit, apply and persist MLlib pipelines for feature scaling and linear regression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tallyworks.functions.stats import r2, rmse
from tallyworks.ml.linear import INTERCEPT, MAX_ITERATIONS, NO_PENALTY, Penalty
from tallyworks.sources.outputs import replacing

_RAW_FEATURES_COL = "_raw_features"
_SCALED_FEATURES_COL = "_scaled_features"


def build_scaling_pipeline(features: Sequence[str]) -> Pipeline:
    """Build a pipeline that scales features to mean 0 and sample standard deviation 1, skipping incomplete rows."""
    return Pipeline(
        stages=[
            _build_assembler(features),
            StandardScaler(
                inputCol=_RAW_FEATURES_COL,
                outputCol=_SCALED_FEATURES_COL,
                withMean=True,
            ),
        ]
    )


def build_least_squares_pipeline(features: Sequence[str], label: str) -> Pipeline:
    """Build an unregularized linear regression pipeline, which needs no feature scaling."""
    return Pipeline(
        stages=[
            _build_assembler(features),
            LinearRegression(featuresCol=_RAW_FEATURES_COL, labelCol=label),
        ]
    )


def build_regression_pipeline(
    features: Sequence[str],
    label: str,
    penalty: Penalty = NO_PENALTY,
    max_iterations: int = MAX_ITERATIONS,
) -> Pipeline:
    """Build a scaling and linear regression pipeline. The scaler is fitted on training data only, avoiding leakage."""
    regression = LinearRegression(
        featuresCol=_SCALED_FEATURES_COL,
        labelCol=label,
        regParam=penalty.reg_param,
        elasticNetParam=penalty.elastic_net,
        maxIter=max_iterations,
    )
    return Pipeline(stages=[*build_scaling_pipeline(features).getStages(), regression])


def fit(pipeline: Pipeline, df: DataFrame) -> PipelineModel | None:
    """Fit the pipeline, or return None if `df` is empty."""
    return None if df.isEmpty() else pipeline.fit(df)


def predict(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Add a `prediction` column to a batch or streaming DataFrame. Predictions are null if `model` is None."""
    if model is None:
        return df.withColumn("prediction", lit(None).cast("double"))
    return model.transform(df).drop(_RAW_FEATURES_COL, _SCALED_FEATURES_COL)


def standardize(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Replace each feature column with its z-score, using the model's means and standard deviations."""
    scaled_df = model.transform(df).withColumn(
        _SCALED_FEATURES_COL, vector_to_array(_SCALED_FEATURES_COL)
    )
    z_scores = {
        name: col(_SCALED_FEATURES_COL)[index]
        for index, name in enumerate(get_feature_names(model))
    }
    return scaled_df.withColumns(z_scores).select(*df.columns)


def get_feature_names(model: PipelineModel) -> list[str]:
    """Return the model's input column names in training order."""
    return model.stages[0].getInputCols()


def get_unscaled_coefficients(model: PipelineModel) -> dict[str, float]:
    """Return the coefficients and intercept in the original feature units."""
    _, *scalers, regression = model.stages
    slopes, intercept = regression.coefficients.toArray().tolist(), regression.intercept
    for scaler in scalers:
        feature_std = scaler.std.toArray().tolist()
        slopes = [
            slope / std if std else 0.0
            for slope, std in zip(slopes, feature_std, strict=True)
        ]
        intercept -= float(scaler.mean.toArray() @ slopes)
    return {
        **dict(zip(get_feature_names(model), slopes, strict=True)),
        INTERCEPT: intercept,
    }


def compute_regression_metrics(
    predictions_df: DataFrame, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count, RMSE and R2 for each group in one pass."""
    actual = col(label)
    predicted = col("prediction")
    return predictions_df.groupBy(*by).agg(
        count("*").alias("row_count"),
        rmse(actual, predicted).alias("rmse"),
        r2(actual, predicted).alias("r2"),
    )


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save the feature order, scaling and coefficients together, overwriting any existing model."""
    with replacing(spark, path, "model"):
        model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a model written by `save_model`, using the active Spark session."""
    return PipelineModel.load(path)


def _build_assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(
        inputCols=list(features), outputCol=_RAW_FEATURES_COL, handleInvalid="skip"
    )
