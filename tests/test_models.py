"""Test the regression jobs against MLlib and a NumPy reference computed on all rows."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tallyworks.ml import pipelines
from tallyworks.ml.grouped import fit_grouped_regressions
from tallyworks.ml.linear import Penalty
from tallyworks.ml.validation import (
    cross_validate,
    cross_validate_pipeline,
    fit_and_evaluate,
)
from tallyworks.operators.splits import split_by_key
from tallyworks.plans.retail import queries as retail
from tallyworks.plans.retail.demand import train_on_random_split
from tallyworks.plans.retail.expected_sql import LOADED_ITEMS
from tallyworks.plans.wine import model
from tallyworks.plans.wine import queries as wine
from tallyworks.plans.wine.expected_sql import PARSED_LAB_LINES
from tallyworks.plans.wine.lab_files import DEFAULT_COLUMNS
from tallyworks.plans.wine.samples import usable
from tallyworks.sources.tables import literal_table, load_table
from tests.support import (
    assert_same_rows,
    at,
    collect_rows,
    run_sql,
    make_sale_row,
    table,
)

MEASUREMENT_COLUMNS = list(DEFAULT_COLUMNS[:-1])
RIDGE = Penalty(0.01, 0.0)


def load_valid_wines(data_dir, sql="FROM wine_samples"):
    wines = run_sql(sql, data_dir).to_pandas()
    return wines[
        np.isfinite(wines[MEASUREMENT_COLUMNS]).all(axis=1)
        & (wines.alcohol > 0)
        & (wines.ph > 0)
    ]


def load_labeled_wines(data_dir, sql="FROM wine_samples"):
    return load_valid_wines(data_dir, sql).dropna(subset="quality")


class ReferenceElasticNet:
    """Elastic net fitted by proximal gradient descent, implemented independently of the code under test."""

    def __init__(
        self, rows, penalty=RIDGE, features=MEASUREMENT_COLUMNS, label="quality"
    ):
        self.features, self.label = features, label
        x = rows[features].to_numpy(float)
        y = rows[label].to_numpy(float)
        std = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), np.inf)
        z = (x - x.mean(axis=0)) / std
        hessian = (
            z.T @ z / len(y)
            + np.eye(len(std)) * penalty.reg_param * (1 - penalty.elastic_net) / y.std()
        )
        cov_zy = z.T @ (y - y.mean()) / len(y)
        step_size = 1 / np.linalg.norm(hessian, 2)
        weights = np.zeros(len(std))
        for _ in range(5000):
            updated = weights + step_size * (cov_zy - hessian @ weights)
            weights = np.sign(updated) * (
                abs(updated) - step_size * penalty.reg_param * penalty.elastic_net
            ).clip(min=0)
        self.slopes = weights / std
        self.intercept = y.mean() - x.mean(axis=0) @ self.slopes
        self.standardized = [
            *zip(features, self.slopes * x.std(axis=0, ddof=1), strict=True),
            ("intercept", y.mean()),
        ]

    def predict(self, rows):
        return rows[self.features].to_numpy(float) @ self.slopes + self.intercept

    def errors(self, rows):
        actual = rows[self.label].to_numpy(float)
        mse = np.mean((actual - self.predict(rows)) ** 2)
        return math.sqrt(mse), 1 - mse / actual.var() if np.ptp(actual) else None


def scores(reference, wines, key_column):
    labels = [
        None if math.isnan(quality) else int(quality) for quality in wines.quality
    ]
    return list(
        zip(
            wines[key_column].tolist(),
            labels,
            reference.predict(wines).tolist(),
            strict=True,
        )
    )


def test_ridge_coefficients(spark, filled_dir):
    assert_same_rows(
        wine.ridge_coefficients(spark, filled_dir),
        ReferenceElasticNet(load_labeled_wines(filled_dir)).standardized,
    )


def test_elastic_net_coefficients(spark, filled_dir):
    wines = load_labeled_wines(filled_dir)
    grid = [
        Penalty(reg_param, l1_ratio)
        for reg_param in (0.01, 0.1, 1.0)
        for l1_ratio in (0.5, 1.0)
    ]
    expected = {
        (*penalty, term): value
        for penalty in grid
        for term, value in ReferenceElasticNet(wines, penalty).standardized
    }
    actual = {
        row[:3]: row[3]
        for row in collect_rows(wine.elastic_net_coefficients(spark, filled_dir))
    }
    assert actual == pytest.approx(expected, abs=1e-9)
    assert [key for key in expected if actual[key] == 0] == [
        key for key in expected if expected[key] == 0
    ]


def test_holdout_metrics(spark, filled_dir):
    wines = load_labeled_wines(filled_dir)
    train = wines[wines.sample_id % 10 < 8]
    test = wines[wines.sample_id % 10 >= 8]
    reference = ReferenceElasticNet(train)
    expected_by_split = [
        ("train", len(train), *reference.errors(train)),
        ("test", len(test), *reference.errors(test)),
    ]
    assert_same_rows(wine.holdout_metrics(spark, filled_dir), expected_by_split)
    expected_by_quality = [
        (
            int(quality),
            len(group),
            reference.predict(group).mean(),
            reference.errors(group)[0],
        )
        for quality, group in test.groupby("quality")
    ]
    assert_same_rows(wine.errors_by_quality(spark, filled_dir), expected_by_quality)


def test_cross_validated_grid_search(spark, filled_dir):
    wines = load_labeled_wines(filled_dir)
    train = wines[wines.sample_id % 10 < 8]
    fold_masks = [train.sample_id % 3 == fold for fold in range(3)]
    cv_rmse = {
        penalty: np.mean(
            [
                ReferenceElasticNet(train[~mask], penalty).errors(train[mask])[0]
                for mask in fold_masks
            ]
        )
        for penalty in model.PENALTY_GRID
    }
    expected = [
        (*penalty, rmse, penalty == min(cv_rmse, key=cv_rmse.get))
        for penalty, rmse in cv_rmse.items()
    ]
    assert_same_rows(wine.cv_grid(spark, filled_dir), expected)
    cv_result = model.tune_on_key_split(load_table(spark, filled_dir, "wine_samples"))
    assert_same_rows(
        cv_result.model.standardized_coefficients().items(),
        ReferenceElasticNet(train, cv_result.best).standardized,
    )


def test_single_pass_cross_validation_matches_mllib(spark, odd_dir):
    df = usable(load_table(spark, odd_dir, "wine_samples")).withColumn(
        "fold", expr("int(pmod(sample_id, 2))")
    )
    features = ["alcohol", "ph", "volatile_acidity"]
    grid = [Penalty(0.3, 0.0), Penalty(0.1, 0.5)]
    cv_result = cross_validate(df, features, "quality", grid)
    mllib_result = cross_validate_pipeline(df, features, "quality", grid, folds=2)
    assert list(cv_result.scores.values()) == pytest.approx(
        mllib_result.avgMetrics, abs=1e-4
    )
    assert cv_result.model.coefficients() == pytest.approx(
        pipelines.get_unscaled_coefficients(mllib_result.bestModel), abs=1e-3
    )


def test_cross_validation_breaks_ties_by_smallest_penalty(spark):
    df = spark.range(30).selectExpr("double(id) AS x", "5 AS y", "int(id % 3) AS fold")
    grid = [Penalty(1.0, 0.0), Penalty(0.1, 1.0), Penalty(0.1, 0.5)]
    cv_result = cross_validate(df, ["x"], "y", grid)
    assert (cv_result.best, cv_result.model.coefficients()) == (
        grid[2],
        {"x": 0.0, "intercept": 5.0},
    )


def test_saved_model_scores_batch_and_streaming_input(spark, filled_dir):
    reference = ReferenceElasticNet(load_labeled_wines(filled_dir))
    batch_wines = load_valid_wines(filled_dir)
    stream_wines = load_valid_wines(filled_dir, PARSED_LAB_LINES)
    assert_same_rows(
        wine.saved_model_scoring(spark, filled_dir),
        scores(reference, batch_wines, "sample_id"),
    )
    assert_same_rows(
        wine.scoring_stream(spark, filled_dir),
        scores(reference, stream_wines, "line_id"),
    )


def test_training_uses_only_train_split_and_overwrites_saved_model(
    spark, filled_dir, tmp_path
):
    previous_model = model.fit_scaler(load_table(spark, filled_dir, "wine_samples"))
    pipelines.save_model(spark, previous_model, str(tmp_path))
    result = model.train(load_table(spark, filled_dir, "wine_csv_lines"), str(tmp_path))

    wines = load_labeled_wines(filled_dir, PARSED_LAB_LINES)
    is_test = wines.line_id.isin(
        [row[0] for row in collect_rows(result.predictions.where("split = 'test'"))]
    )
    train, test = wines[~is_test], wines[is_test]
    reference = ReferenceElasticNet(train, result.tuning.best)
    assert len(test) == pytest.approx(len(wines) / 5, abs=2 * math.sqrt(len(wines)))
    expected_summary = (
        len(wines),
        len(train),
        len(test),
        *result.tuning.best,
        *reference.errors(test),
    )
    assert_same_rows(result.summary, [expected_summary], tolerance=1e-3)
    ols_metrics = ReferenceElasticNet(wines, Penalty(0.0, 0.0)).errors(wines)
    assert reference.errors(test) == pytest.approx(
        ols_metrics, abs=0.02 + 4 / math.sqrt(len(test))
    )
    saved_model = pipelines.load_model(str(tmp_path))
    assert pipelines.get_unscaled_coefficients(
        saved_model
    ) == pipelines.get_unscaled_coefficients(result.model)


def test_fitted_scaler_standardizes_new_rows(spark):
    def create_wines_df(*rows):
        return literal_table(
            spark,
            rows,
            "sample_id bigint, alcohol double, ph double, tannin double, quality int",
        )

    scaler = model.fit_scaler(
        create_wines_df(
            (1, 9, 3, 0.1, 5), (2, 11, 3, 0.3, 5), (3, 13, 3, 0.5, 6), (4, 99, 0, 9, 6)
        )
    )
    assert_same_rows(
        pipelines.standardize(scaler, create_wines_df((9, 15, 4, 0.2, None))),
        [(9, 2.0, 0.0, -0.5, None)],
    )


def test_wine_split_covers_clean_samples_in_expected_proportions(spark, filled_dir):
    rows = collect_rows(wine.train_test_split(spark, filled_dir))
    assert_same_rows(
        [row[:2] for row in rows],
        wine.clean_rows(spark, filled_dir).select("sample_id", "quality"),
    )
    fractions = {("test", None): 0.2, **{("train", fold): 0.8 / 3 for fold in range(3)}}
    expected = {subset: fraction * len(rows) for subset, fraction in fractions.items()}
    assert Counter(row[2:] for row in rows) == pytest.approx(
        expected, abs=2 * math.sqrt(len(rows))
    )


def test_quantity_predictions_match_ols_fit_on_train_split(spark, filled_dir):
    predictions_df = retail.quantity_predictions(spark, filled_dir)
    items_sql = f"SELECT item_id, price, hour, quantity FROM ({LOADED_ITEMS}) WHERE hour + quantity IS NOT NULL"
    assert_same_rows(
        predictions_df.drop("split", "prediction"),
        collect_rows(run_sql(items_sql, filled_dir)),
    )

    rows = predictions_df.toPandas()
    train = rows[rows.split == "train"]
    ols = ReferenceElasticNet(train, Penalty(0.0, 0.0), ["price", "hour"], "quantity")
    assert len(train) == pytest.approx(0.8 * len(rows), abs=2 * math.sqrt(len(rows)))
    assert rows.prediction.to_numpy() == pytest.approx(ols.predict(rows), rel=1e-9)
    expected = [
        (split, len(group), ols.intercept, *ols.slopes, *ols.errors(group))
        for split, group in rows.groupby("split")
    ]
    assert_same_rows(retail.quantity_training(spark, filled_dir), expected)


@pytest.mark.parametrize("second_feature", ["0.1D", "0.1D * id + 7"])
def test_rank_deficient_fit_has_no_coefficients(spark, second_feature):
    df = spark.range(50).selectExpr(
        "id", "double(id) AS x", f"{second_feature} AS z", "id % 7 AS y"
    )
    assert collect_rows(fit_grouped_regressions(df, ("x", "z"), "y")) == [
        (50, None, None, None, None)
    ]
    holdout = fit_and_evaluate(split_by_key(df, "id"), ["x", "z"], "y")
    assert holdout.model is None
    assert collect_rows(holdout.errors) == [
        ("train", 40, None, None),
        ("test", 10, None, None),
    ]


@pytest.mark.parametrize(
    "prices", [[60.0], [60.0, 70.0]], ids=["constant", "in step with the hour"]
)
def test_quantity_predictions_match_group_means_with_collinear_features(spark, prices):
    price_indexes = [item_id % len(prices) for item_id in range(60)]
    rows = [
        make_sale_row(item_id, price=prices[i], ts=at(1, i), quantity=item_id % 7)
        for item_id, i in enumerate(price_indexes)
    ]
    predictions_df = train_on_random_split(
        table(spark, "retail_items", rows)
    ).predictions
    means_df = (
        predictions_df.where("split = 'train'")
        .groupBy("price")
        .avg("quantity", "prediction")
    )
    assert all(
        predicted == pytest.approx(actual, abs=1e-6)
        for _, actual, predicted in collect_rows(means_df)
    )


def test_tuned_predictions_match_reference_fit_on_train_split(spark, filled_dir):
    actual = wine.tuned_predictions(spark, filled_dir).toPandas()
    wines = load_labeled_wines(filled_dir, PARSED_LAB_LINES).merge(
        actual, on=["line_id", "quality"], how="outer"
    )
    (penalty,) = set(map(Penalty, actual.reg_param, actual.elastic_net))
    assert (
        len(wines)
        == len(actual)
        == pytest.approx(
            5 * sum(actual.split == "test"), abs=10 * math.sqrt(len(actual))
        )
    )
    assert np.allclose(
        wines.prediction,
        ReferenceElasticNet(wines[wines.split == "train"], penalty).predict(wines),
        atol=0.005,
    )
