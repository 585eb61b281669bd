"""Compute row numbers and ranks without shuffling a large group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    dense_rank,
    desc_nulls_last,
    floor,
    monotonically_increasing_id,
    spark_partition_id,
)

from tallyworks.operators.joins import null_safe_join, lookup_join
from tallyworks.sources.scratch import materialize
from tallyworks.sources.tables import literal_table


def descending_rank(value_col: str, within: Sequence[str]) -> Column:
    """Return the dense rank by `value_col` in descending order, with nulls last.

    Each group is ranked in a single task, which suits aggregated data. See `distributed_dense_rank` for large groups.
    """
    return dense_rank().over(
        Window.partitionBy(*within).orderBy(desc_nulls_last(value_col))
    )


def distributed_dense_rank(
    df: DataFrame,
    value_col: str,
    within: Sequence[str],
    output_col: str,
    bucket_width: float,
) -> DataFrame:
    """Add the `descending_rank` of a numeric column for groups too large for a single task.

    Each group's distinct values are split into buckets of `bucket_width`, which are ranked in parallel. Ranks
    are offset by the number of distinct values in higher buckets, then joined back to the input.
    """
    bucket_keys = [*within, "_band"]
    values_df = (
        df.select(*within, value_col)
        .distinct()
        .withColumn("_band", floor(col(value_col) / bucket_width))
    )
    bucket_window = Window.partitionBy(*within).orderBy(desc_nulls_last("_band"))
    rank_offset = (F.sum("count").over(bucket_window) - col("count")).alias("_above")
    offsets_df = (
        values_df.groupBy(*bucket_keys).count().select(*bucket_keys, rank_offset)
    )
    rank = (
        (col("_above") + descending_rank(value_col, bucket_keys))
        .cast("int")
        .alias(output_col)
    )
    ranks_df = materialize(
        null_safe_join(values_df, offsets_df, bucket_keys, "inner").select(
            *within, value_col, rank
        )
    )
    return lookup_join(df, ranks_df, [*within, value_col])


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column], n: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return the top `n` rows, overall or per group, numbered from 1 in `sort_position`.

    Each task keeps only its local top `n` rows per group before the shuffle. Spark applies this optimization
    for `n` up to `spark.sql.optimizer.windowGroupLimitThreshold` (1000 by default).
    """
    if not within:
        df = df.orderBy(*order_by).limit(n)
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.withColumn("sort_position", row_number).filter(col("sort_position") <= n)


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column], output_col: str = "sort_position"
) -> DataFrame:
    """Add a global 1-based row number in the given sort order as the first column.

    The sort range-partitions the data, and each partition is numbered independently. The result is materialized
    so the IDs survive executor loss, then offset by the row counts of the preceding partitions.
    """
    id_cols = {"_slice": spark_partition_id(), "_id": monotonically_increasing_id()}
    sorted_df = materialize(df.orderBy(*order_by).withColumns(id_cols))
    # This collects only one row per shuffle partition, regardless of data size.
    partition_stats = sorted(
        sorted_df.groupBy("_slice").agg(F.min("_id"), count("*")).collect()
    )
    starts = accumulate((row_count for _, _, row_count in partition_stats), initial=1)
    offsets_df = literal_table(
        df.sparkSession,
        [
            (partition_id, start - first_id)
            for (partition_id, first_id, _), start in zip(
                partition_stats, starts, strict=False
            )
        ],
        "_slice int, _shift bigint",
    )
    row_number = (col("_id") + col("_shift")).alias(output_col)
    return sorted_df.join(broadcast(offsets_df), "_slice").select(
        row_number, *df.columns
    )
