"""Floating-point helpers with explicit handling of NaN and infinity."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    get,
    isnan,
    lit,
    printf,
    regexp_replace,
    sequence,
    shiftrightunsigned,
    transform,
    when,
    xxhash64,
)

_RANDOM_BITS = 48


def is_finite(value: Column) -> Column:
    """Check whether a value is finite: false for NaN and infinity, null for null input."""
    return F.abs(value) < math.inf


def all_finite(col_names: Iterable[str]) -> Column:
    """Check whether all the named columns are finite."""
    return reduce(operator.and_, (is_finite(col(name)) for name in col_names))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinity with null so that aggregates ignore them."""
    return when(is_finite(value), value)


def exceeds(value: Column, threshold: float) -> Column:
    """Check `value > threshold`, treating NaN as greater than any number.

    Spark already orders NaN last, but many Parquet writers leave NaN out of their min/max statistics,
    so a plain comparison would skip a row group whose only match is a NaN.
    """
    return (value > threshold) | isnan(value)


def deterministic_rand(seed: int, *key_cols: Column) -> Column:
    """Return a pseudo-random number in [0, 1) derived from the seed and the row's key columns.

    Unlike `rand`, it does not depend on partitioning, so it is stable across task retries and table rewrites.
    """
    bits = shiftrightunsigned(xxhash64(lit(seed), *key_cols), 64 - _RANDOM_BITS)
    return bits / float(1 << _RANDOM_BITS)


def format_double(number: Column) -> Column:
    """Format a double as its shortest round-trip string, in scientific notation for magnitudes < 0.001 or >= 1e7.

    Before Java 19, a plain cast emits unnecessary digits for some very large numbers, such as 2e23.
    """
    precisions = sequence(lit(1), lit(16))
    candidates = transform(
        precisions, lambda precision: printf(format_string("%%.%de", precision), number)
    )
    shortest = get(
        F.filter(candidates, lambda candidate: candidate.try_cast("double") == number),
        0,
    )
    is_large = is_finite(number) & (F.abs(number) >= 1e7)
    return when(is_large, regexp_replace(shortest, r"e\+0?", "E")).otherwise(
        number.cast("string")
    )
