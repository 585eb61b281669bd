"""Sales by price band.

A banding rule is any function that maps a price column to a label column. `price_band` is the default.
To use a plain Python function as a rule, wrap it with `make_label_udf` or `make_label_pandas_udf`:

    band_counts(sales, make_label_udf(band_of_price))
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnan, when

# Inclusive lower bounds of the high and mid bands.
HIGH_BAND_MIN_PRICE = 75
MID_BAND_MIN_PRICE = 40


def price_band(price: Column) -> Column:
    """Label a price `high`, `mid`, `low`, or `unknown` if null. NaN is `low`, although Spark sorts it above all numbers."""
    return (
        when(price.isNull(), "unknown")
        .when(isnan(price) | (price < MID_BAND_MIN_PRICE), "low")
        .when(price < HIGH_BAND_MIN_PRICE, "mid")
        .otherwise("high")
    )


def band_of_price(price: float | None) -> str:
    """Scalar Python equivalent of `price_band`, usable as a template for custom rules."""
    if price is None:
        return "unknown"
    bands = (("high", HIGH_BAND_MIN_PRICE), ("mid", MID_BAND_MIN_PRICE))
    return next((band for band, min_price in bands if price >= min_price), "low")


def bands_of_prices(prices: pd.Series) -> pd.Series:
    """Vectorized equivalent of `price_band`, for use with `make_label_pandas_udf`."""
    values = prices.to_numpy(float, na_value=np.nan)
    conditions = {
        "unknown": prices.isna(),
        "high": values >= HIGH_BAND_MIN_PRICE,
        "mid": values >= MID_BAND_MIN_PRICE,
    }
    return pd.Series(np.select(list(conditions.values()), list(conditions), "low"))


def band_counts(
    sales: DataFrame, rule: Callable[[Column], Column] = price_band
) -> DataFrame:
    """Count sales per price band, sorted by band name."""
    return _count_bands(sales, rule).orderBy("price_band")


def band_shares_by_category(
    sales: DataFrame, rule: Callable[[Column], Column] = price_band
) -> DataFrame:
    """Return each price band's count and share of sales within each category."""
    category_total = F.sum("cnt").over(Window.partitionBy("category"))
    return _count_bands(sales, rule, "category").withColumn(
        "band_share", col("cnt") / category_total
    )


def _count_bands(
    sales: DataFrame, rule: Callable[[Column], Column], *group_cols: str
) -> DataFrame:
    return sales.groupBy(*group_cols, rule(col("price")).alias("price_band")).agg(
        count("*").alias("cnt")
    )
