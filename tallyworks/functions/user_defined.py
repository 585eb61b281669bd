"""Wrap user-supplied Python functions as UDFs.

Built-in expressions are faster; use these for logic that is only available in Python. Both wrappers transfer data
in Arrow batches and distinguish null from NaN, which a standard pandas UDF cannot do.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

ColumnFunction = Callable[[Column], Column]


def make_label_udf(label_fn: Callable[[Any], str | None]) -> ColumnFunction:
    """Create a UDF from a function that maps one value to a label. Nulls are passed as None."""

    @arrow_udf("string")
    def label_udf(values: pa.Array) -> pa.Array:
        return pa.array([label_fn(value) for value in values.to_pylist()], pa.string())

    return label_udf


def make_label_pandas_udf(label_fn: Callable[[pd.Series], pd.Series]) -> ColumnFunction:
    """Create a vectorized UDF from a function that maps a Series of values to labels.

    The Series is Arrow-backed, so `isna()` is true only for nulls, not for NaN.
    """

    @arrow_udf("string")
    def label_udf(values: pa.Array) -> pa.Array:
        return pa.array(
            label_fn(pd.Series(pd.arrays.ArrowExtensionArray(values))), pa.string()
        )

    return label_udf
