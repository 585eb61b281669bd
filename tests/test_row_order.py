"""Statistics over a subset must not depend on excluded rows or on row order. The sentinel values are synthetic."""

import numpy as np
import pytest

from tallyworks.operators.profiling import correlate_columns
from tallyworks.plans.retail.demand import evaluate_on_key_split
from tallyworks.plans.wine import model
from tallyworks.sources.tables import literal_table
from tests.support import NAN, at, collect_rows, make_sale_row, table
from tests.test_models import ReferenceElasticNet

FEATURES = ["density", "ph", "alcohol"]


@pytest.fixture(params=[(True, 1), (True, 5), (False, 1), (False, 5)], ids=str)
def arranged(request):
    """Return a builder that puts sentinel rows before or after the regular rows, in one or more partitions."""
    sentinels_first, num_partitions = request.param

    def build_df(make_table, regular_rows, sentinel_rows):
        return make_table(
            sentinel_rows + regular_rows
            if sentinels_first
            else regular_rows + sentinel_rows
        ).coalesce(num_partitions)

    return build_df


def wines(spark, arranged, sentinel_ids, sentinel_alcohol=10.0):
    rng = np.random.default_rng(0)
    signal = rng.normal(size=2000)
    noise = rng.normal(size=(3, 2000))
    feature_values = (
        0.996 + 0.002 * (signal + noise[0] / 2),
        3.3 + noise[1] / 9,
        10 + signal + noise[2] / 2,
    )
    quality = np.rint(6 + signal + noise[0] / 2).astype(int).tolist()
    regular_rows = list(zip(range(2000), *feature_values, quality, strict=True))
    sentinel_rows = [
        (sample_id, 999999.0, 3.3, sentinel_alcohol, 6) for sample_id in sentinel_ids
    ]
    schema = "sample_id bigint, density double, ph double, alcohol double, quality int"
    return arranged(
        lambda rows: literal_table(spark, rows, schema), regular_rows, sentinel_rows
    )


def test_incomplete_pairs_do_not_affect_correlation(spark, arranged):
    samples = wines(spark, arranged, range(3000, 3060), sentinel_alcohol=NAN)
    expected = samples.toPandas()[["alcohol", "density"]].dropna().corr().iloc[0, 1]
    assert correlate_columns(
        samples, ["alcohol", "density"]
    ).first().correlation == pytest.approx(expected, rel=1e-9)


def test_holdout_rows_do_not_affect_wine_model_fit(spark, arranged):
    samples = wines(spark, arranged, range(3009, 3609, 10))
    train = samples.where("sample_id % 10 < 8").toPandas()
    rmse_by_split = {
        row[0]: row[2]
        for row in collect_rows(model.holdout_on_key_split(samples).errors)
    }
    residuals = (
        ReferenceElasticNet(train, features=FEATURES).predict(train) - train.quality
    )
    assert rmse_by_split["train"] == pytest.approx(
        np.sqrt(np.mean(residuals**2)), rel=1e-9
    )


def test_validation_fold_does_not_affect_fit_on_training_folds(spark, arranged):
    samples = wines(spark, arranged, range(3000, 4800, 30))
    train = samples.where("sample_id % 10 < 8").toPandas()

    def compute_rmse(penalty, fold):
        fold_train = train[train.sample_id % 3 != fold]
        fold_val = train[train.sample_id % 3 == fold]
        return np.sqrt(
            np.mean(
                (
                    ReferenceElasticNet(fold_train, penalty, FEATURES).predict(fold_val)
                    - fold_val.quality
                )
                ** 2
            )
        )

    expected = {
        penalty: np.mean([compute_rmse(penalty, fold) for fold in range(3)])
        for penalty in model.PENALTY_GRID
    }
    assert model.tune_on_key_split(samples).scores == pytest.approx(expected, rel=1e-6)


def test_holdout_rows_do_not_affect_demand_model_fit(spark, arranged):
    prices = np.random.default_rng(1).uniform(50, 100, 2000).tolist()
    regular_rows = [
        make_sale_row(n, price=price, quantity=int(price // 10), ts=at(1, n % 24))
        for n, price in enumerate(prices)
    ]
    sentinel_rows = [make_sale_row(n, price=1e12) for n in range(3009, 3609, 10)]
    sales = arranged(
        lambda rows: table(spark, "retail_items", rows), regular_rows, sentinel_rows
    )
    actual = evaluate_on_key_split(sales).first()
    train = np.array(
        [
            (1, price, n % 24, price // 10)
            for n, price in enumerate(prices)
            if n % 10 < 8
        ]
    )
    expected = np.linalg.lstsq(train[:, :3], train[:, 3])[0]
    assert [actual.intercept, actual.coef_price, actual.coef_hour] == pytest.approx(
        expected, rel=1e-7
    )
