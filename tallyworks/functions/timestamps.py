"""Convert between UTC `timestamp_ntz` and `timestamp` values, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, timestamp_seconds, unix_micros

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_instant(utc_time: Column) -> Column:
    """Convert a UTC `timestamp_ntz` to `timestamp`, the only type that watermarks accept."""
    return timestamp_seconds((utc_time - expr(_EPOCH)).cast("decimal(18,6)"))


def to_utc_time(instant: Column) -> Column:
    """Convert a `timestamp` to a UTC `timestamp_ntz`."""
    return expr(_EPOCH) + expr("INTERVAL '0.000001' SECOND") * unix_micros(instant)
