"""Compute the means and covariances of many columns in one aggregation.

These are sufficient statistics for correlation and linear regression, and their size depends
only on the number of columns.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallyworks.sources.catalog import quoted


@dataclass(frozen=True)
class Moments:
    """The row count, means and population covariance matrix of a set of columns."""

    columns: Sequence[str]
    count: int
    mean: np.ndarray
    covariance: np.ndarray


def compute_group_moments(
    df: DataFrame, columns: Sequence[str], group: Column
) -> dict[Hashable, Moments]:
    """Collect per-group moments to the driver. Expects finite values and a low-cardinality `group`, such as a fold."""
    rows_by_group = defaultdict(list)
    for row in sorted(
        column_moments(df, columns, group).collect(), key=lambda row: row.position
    ):
        rows_by_group[row.group].append(row)
    return {
        key: _assemble_moments(columns, column_stats)
        for key, column_stats in rows_by_group.items()
    }


def merge_moments(partials: Iterable[Moments]) -> Moments:
    """Merge the moments of disjoint sets of rows into the moments of their union."""
    partials = list(partials)
    counts = [partial.count for partial in partials]
    # Shift by the first mean so that the variance of a constant column stays exactly zero.
    offsets = np.array([partial.mean - partials[0].mean for partial in partials])
    mean_offset = np.average(offsets, axis=0, weights=counts)
    second_moments = [
        partial.covariance + np.outer(delta, delta)
        for partial, delta in zip(partials, offsets - mean_offset, strict=True)
    ]
    covariance = np.average(second_moments, axis=0, weights=counts)
    return Moments(
        partials[0].columns, sum(counts), partials[0].mean + mean_offset, covariance
    )


def column_moments(df: DataFrame, columns: Sequence[str], group: Column) -> DataFrame:
    """Compute `row_count`, `mean`, `low`, `high` and `covariances` with all columns, per `group` and column `position`.

    Spark updates each covariance around its group's running means, so neither values outside the group nor
    row order cause a loss of precision. The mean of a constant column is exactly its value.
    """
    value_cols = [f"value_{position}" for position in range(len(columns))]
    values_df = df.select(
        group, *(col(quoted(name)).cast("double") for name in columns)
    ).toDF("group", *value_cols)
    # Use one group per matrix row instead of one aggregate per cell to keep the generated code small and fast.
    covariances_sql = ", ".join(f"COVAR_POP(own, {name})" for name in value_cols)
    return (
        values_df.selectExpr(
            "*", f"POSEXPLODE(ARRAY({', '.join(value_cols)})) AS (position, own)"
        )
        .groupBy("group", "position")
        .agg(
            F.count("*").alias("row_count"),
            expr("IF(MIN(own) < MAX(own), AVG(own), MIN(own))").alias("mean"),
            F.min("own").alias("low"),
            F.max("own").alias("high"),
            expr(f"ARRAY({covariances_sql})").alias("covariances"),
        )
    )


def _assemble_moments(columns: Sequence[str], column_stats: list[Row]) -> Moments:
    has_variance = np.array([row.low < row.high for row in column_stats])
    covariance = np.array([row.covariances for row in column_stats]) * np.outer(
        has_variance, has_variance
    )
    mean = np.array([row.mean for row in column_stats])
    return Moments(
        tuple(columns), column_stats[0].row_count, mean, (covariance + covariance.T) / 2
    )
