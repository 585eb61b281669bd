"""Windowed tick aggregations for both batch and streaming DataFrames.

A tick has a counter (`tick_value`), an event time (`ts`) and an arrival time (`received_at`). Its `value` is
the counter's last digit. Windows are aligned to the epoch, with an inclusive start and an exclusive end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window

WINDOW_WIDTH = "10 seconds"
MOVING_WIDTH = "30 seconds"


def last_digit() -> Column:
    """Return `tick_value % 10`, which preserves the sign of `tick_value`."""
    return (col("tick_value") % 10).cast("int")


def window_counts(ticks: DataFrame, window_duration: str = WINDOW_WIDTH) -> DataFrame:
    """Count ticks per tumbling window and value."""
    grouped = ticks.withColumn("value", last_digit()).groupBy(
        window("ts", window_duration), "value"
    )
    return with_window_bounds(grouped.agg(count("*").alias("cnt")))


def moving_sums(
    ticks: DataFrame,
    window_duration: str = MOVING_WIDTH,
    slide_duration: str = WINDOW_WIDTH,
) -> DataFrame:
    """Count ticks and sum their values per sliding window."""
    grouped = ticks.groupBy(window("ts", window_duration, slide_duration))
    return with_window_bounds(
        grouped.agg(count("*").alias("cnt"), F.sum(last_digit()).alias("moving_sum"))
    )


def sort_by_window(counts: DataFrame) -> DataFrame:
    """Sort window counts by window start, then by value."""
    return counts.orderBy("window_start", "value")


def with_window_bounds(totals: DataFrame) -> DataFrame:
    """Flatten the `window` struct into `window_start` and `window_end` columns."""
    bounds = [
        col(f"window.{field}").alias(f"window_{field}") for field in ("start", "end")
    ]
    return totals.select(*bounds, "*").drop("window")
