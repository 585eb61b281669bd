"""Deduplication by key, keeping the latest row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, struct


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the row with the greatest `order_by` values per key, with nulls sorting lowest. Supports streaming.

    Partial aggregation runs before the shuffle, so even a heavily skewed key shuffles only one row per task.
    Named `aggregates` are computed over all rows for the key and appended as extra columns.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("_latest")
    per_key = df.groupBy(*keys).agg(
        latest, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return per_key.select(*keys, "_latest.*", *aggregates).select(
        *df.columns, *aggregates
    )
