"""Synthetic sales data for testing the jobs at a configurable scale."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, floor, get, lit, make_dt_interval

from tallyworks.functions.numbers import deterministic_rand
from tallyworks.plans.retail.exports import export_sales
from tallyworks.plans.retail.sales import MARKETS

# Data generation parameters.
CATEGORIES = ("Books", "Games", "Electronics", "Grocery", "Clothing")
ITEMS_PER_ORDER = 10
LOWEST_PRICE, PRICE_LIMIT = 10, 100
MAX_QUANTITY = 4
HOURS_COVERED = 72
PRICE_SEED, QUANTITY_SEED = 42, 7

_ROWS_PER_TASK = 5_000_000


def synthetic_sales(
    spark: SparkSession, num_rows: int, end_ts: dt.datetime | None
) -> DataFrame:
    """Deterministically generate `num_rows` sales over the three days ending at `end_ts` (UTC)."""
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_rows // _ROWS_PER_TASK
    )
    item_id = col("id")

    def pick_round_robin(choices: Sequence[str]) -> Column:
        return get(lit(list(choices)), (item_id % len(choices)).cast("int"))

    age = make_dt_interval(hours=(item_id % HOURS_COVERED).cast("int"))
    return spark.range(0, num_rows, numPartitions=num_partitions).select(
        expr(f"id DIV {ITEMS_PER_ORDER}").alias("order_id"),
        item_id.alias("item_id"),
        pick_round_robin(CATEGORIES).alias("category"),
        pick_round_robin(MARKETS).alias("country"),
        (
            LOWEST_PRICE
            + deterministic_rand(PRICE_SEED, item_id) * (PRICE_LIMIT - LOWEST_PRICE)
        ).alias("price"),
        (1 + floor(deterministic_rand(QUANTITY_SEED, item_id) * MAX_QUANTITY))
        .cast("int")
        .alias("quantity"),
        (lit(end_ts and end_ts.isoformat()).cast("timestamp_ntz") - age).alias("ts"),
    )


def land_synthetic_sales(
    spark: SparkSession, num_rows: int, end_ts: dt.datetime | None, csv_dir: str
) -> DataFrame:
    """Write synthetic sales as CSV partitioned by day, overwriting earlier output, and return the written rows."""
    return export_sales(synthetic_sales(spark, num_rows, end_ts), csv_dir, gather=False)
