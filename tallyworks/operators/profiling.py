"""Descriptive statistics for numeric columns. Each function aggregates its input once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    percentile_approx,
    posexplode,
    stddev_samp,
    struct,
    when,
)

from tallyworks.functions.numbers import finite_or_null, is_finite
from tallyworks.functions.stats import safe_correlation_sql
from tallyworks.operators.moments import column_moments
from tallyworks.sources.scratch import materialize
from tallyworks.sources.tables import literal_table

# Each column uses one bit of a bigint bitmask.
_MAX_CORRELATED_COLUMNS = 63


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column's null, non-finite and finite values, and compute summary statistics of the finite ones."""
    values_df = df.select(
        posexplode(array(*columns).cast("array<double>")).alias("position", "value")
    )
    profiles_df = (
        values_df.withColumn("finite", finite_or_null(col("value")))
        .groupBy("position")
        .agg(
            (count("*") - count("value")).alias("null_count"),
            (count("value") - count("finite")).alias("non_finite_count"),
            count("finite").alias("finite_count"),
            avg("finite").alias("avg_value"),
            stddev_samp("finite").alias("stddev_value"),
            F.min("finite").alias("min_value"),
            F.max("finite").alias("max_value"),
        )
    )
    names_df = literal_table(
        df.sparkSession, enumerate(columns), "position int, column_name string"
    )
    named_profiles_df = names_df.join(profiles_df, "position", "left").drop("position")
    return named_profiles_df.fillna(
        0, ["null_count", "non_finite_count", "finite_count"]
    )


def correlate_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over the rows where both values are finite.

    Rows are grouped by a bitmask of their finite columns. Each pair pools the groups with both bits set,
    which avoids duplicating rows per pair. The correlation is null for fewer than two rows or a constant column.
    """
    columns = sorted(columns)
    if len(columns) > _MAX_CORRELATED_COLUMNS:
        raise ValueError(
            f"at most {_MAX_CORRELATED_COLUMNS} columns can be correlated at once"
        )
    finite_mask = sum(
        when(is_finite(col(name)), 1 << bit).otherwise(0)
        for bit, name in enumerate(columns)
    )
    moments_df = materialize(column_moments(df, columns, finite_mask))
    exploded_df = moments_df.selectExpr(
        "*",
        "covariances[position] AS variance",
        "POSEXPLODE(covariances) AS (partner, shared)",
    )
    finite_pairs_df = exploded_df.filter(
        "position <> partner AND BIT_GET(group, position) = 1 AND BIT_GET(group, partner) = 1"
    )
    pair_keys = least("position", "partner").alias("a"), greatest(
        "position", "partner"
    ).alias("b")
    column_stats = struct("row_count", "mean", "low", "high", "variance", "shared")
    pair_moments_df = finite_pairs_df.groupBy("group", *pair_keys).agg(
        min_by(column_stats, "position").alias("x"),
        max_by(column_stats, "position").alias("y"),
    )
    pooled_means = (
        expr(f"SUM(x.row_count * {side}.mean) / SUM(x.row_count) AS {side}_mean")
        for side in "xy"
    )
    grouped_pairs = pair_moments_df.join(
        broadcast(pair_moments_df.groupBy("a", "b").agg(*pooled_means)), ["a", "b"]
    ).groupBy("a", "b")

    pairs = [
        (a, b, columns[a], columns[b]) for a, b in combinations(range(len(columns)), 2)
    ]
    names_df = literal_table(
        df.sparkSession, pairs, "a int, b int, column_a string, column_b string"
    )
    return (
        names_df.join(grouped_pairs.agg(*_pooled_pair_statistics()), ["a", "b"], "left")
        .fillna({"pairs": 0})
        .drop("a", "b")
    )


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    quantiles: Mapping[str, float],
    accuracy: int = 1000,
) -> DataFrame:
    """Compute `row_count` and the named quantiles per group and column, with a relative rank error of 1/accuracy."""
    sketches = [
        struct(
            lit(name).alias("column_name"),
            percentile_approx(name, list(quantiles.values()), accuracy).alias("values"),
        )
        for name in columns
    ]
    aggregated_df = df.groupBy(*by).agg(
        count("*").alias("row_count"), array(*sketches).alias("sketches")
    )
    quantile_cols = [
        col("values")[index].alias(name) for index, name in enumerate(quantiles)
    ]
    return aggregated_df.select(*by, "row_count", inline("sketches")).select(
        *by, "column_name", "row_count", *quantile_cols
    )


def _pooled_pair_statistics() -> list[Column]:
    """Build aggregates for a column pair's row count and correlation, pooling the per-group moments `x` and `y`."""
    has_variance = " AND ".join(f"MIN({side}.low) < MAX({side}.high)" for side in "xy")
    norms = (
        f"SQRT(SUM(x.row_count * ({side}.variance + POW({side}.mean - {side}_mean, 2))))"
        for side in "xy"
    )
    correlation = f"TRY_DIVIDE(SUM(x.row_count * (x.shared + (x.mean - x_mean) * (y.mean - y_mean))), {' * '.join(norms)})"
    return [
        F.sum("x.row_count").alias("pairs"),
        expr(safe_correlation_sql(correlation, has_variance)).alias("correlation"),
    ]
