"""The sales schema, and the filters and derived columns used by the revenue jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, hour
from pyspark.sql.types import StructType

from tallyworks.functions.numbers import finite_or_null, is_finite
from tallyworks.sources.daily import DAY_COLUMN

# Field order matches the CSV exports.
SALE_SCHEMA = (
    StructType()
    .add("order_id", "long")
    .add("item_id", "long")
    .add("category", "string")
    .add("country", "string")
    .add("price", "double")
    .add("quantity", "integer")
    .add("ts", "timestamp_ntz")
)
SALE_COLUMNS = tuple(SALE_SCHEMA.names)

# All markets the shop sells in, followed by the default reporting filters.
MARKETS = ("CA", "US", "UK", "DE", "FR", "JP", "CN")
TARGET_MARKETS = ("CA", "US")
PRICE_THRESHOLD = 50.0


def with_revenue(sales: DataFrame) -> DataFrame:
    """Add unrounded `revenue`, which is null if the quantity is null or the price is null or non-finite."""
    return sales.withColumn("revenue", finite_or_null(col("price")) * col("quantity"))


def with_hour(sales: DataFrame) -> DataFrame:
    """Add `hour`, from 0 to 23."""
    return sales.withColumn("hour", hour("ts"))


def with_day(sales: DataFrame) -> DataFrame:
    """Add `ds`, the date of the sale."""
    return sales.withColumn(DAY_COLUMN, col("ts").cast("date"))


def is_in_scope(
    price_threshold: float = PRICE_THRESHOLD, markets: Sequence[str] = TARGET_MARKETS
) -> Column:
    """Return a predicate matching sales in `markets` with a finite price above `price_threshold`."""
    price = col("price")
    return (price > price_threshold) & is_finite(price) & col("country").isin(*markets)


def enrich(
    sales: DataFrame,
    price_threshold: float = PRICE_THRESHOLD,
    markets: Sequence[str] = TARGET_MARKETS,
) -> DataFrame:
    """Filter to sales in `markets` priced above `price_threshold`, and add `revenue` and `hour`.

    `SALE_COLUMNS` come first, and any extra columns are preserved.
    """
    in_scope_sales = sales.filter(is_in_scope(price_threshold, markets))
    extra_cols = [name for name in sales.columns if name not in SALE_COLUMNS]
    return with_hour(with_revenue(in_scope_sales.select(*SALE_COLUMNS, *extra_cols)))
