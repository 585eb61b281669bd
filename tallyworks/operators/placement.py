"""Helpers for controlling partitioning and avoiding repeated expression evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit

from tallyworks.functions.membership import null_safe_isin

LARGE_GROUP_ROWS = 50_000
MAX_LISTED_GROUPS = 10_000


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, however often it is referenced downstream.

    Spark inlines a regular column's expression into each filter that references it.
    It does not inline the output of a generator, such as this single-element explode.
    """
    return df.withColumn(name, explode(array(expr)))


def ensure_parallelism(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a scan by `unique_key` if it has fewer partitions than cores; otherwise return it unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, unique_key)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def split_large_groups(
    df: DataFrame,
    key: str,
    max_group_rows: int = LARGE_GROUP_ROWS,
    max_keys: int = MAX_LISTED_GROUPS,
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into small groups, which fit in a single task, and large groups (None if there are none).

    Large groups need a plan that distributes each group across tasks. If there are more than `max_keys`
    large groups, all rows are returned in the second DataFrame.
    """
    large_groups_df = df.groupBy(key).count().filter(col("count") > max_group_rows)
    large_keys = [row[key] for row in large_groups_df.take(max_keys + 1)]
    if not large_keys:
        return df, None
    is_large = (
        null_safe_isin(key, large_keys) if len(large_keys) <= max_keys else lit(True)
    )
    return df.filter(~is_large), df.filter(is_large)
