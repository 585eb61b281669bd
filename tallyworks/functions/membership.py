"""Null-safe membership predicates."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import col


def null_safe_isin(col_name: str, values: Collection) -> Column:
    """Check whether a column is in `values`, with None matching null. Never null; supports predicate pushdown."""
    column = col(col_name)
    in_values = column.isin(sorted(value for value in values if value is not None))
    return (
        column.isNull() | in_values
        if None in values
        else column.isNotNull() & in_values
    )
