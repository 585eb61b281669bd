"""Strict parsing of strings into typed values. Invalid input becomes null instead of raising.

Spark's casts are too permissive for raw data: they trim whitespace, accept `1d` and `0x1p3` as numbers and a bare
year as a timestamp, and discard the offset for `timestamp_ntz`. Each cast is therefore guarded by a regex.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_dt_interval,
    regexp_extract,
    regexp_substr,
    replace,
    rpad,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
)

INTEGER_PATTERN = r"[+-]?[0-9]++"
NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
NUMBER_OR_NAN_PATTERN = f"{NUMBER_PATTERN}|NaN"
_LOCAL_TIME_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]++)?)?"
)
_OFFSET_PATTERN = r"Z|[+-](?:[01][0-9]|2[0-3])(?::?[0-5][0-9])?"


def whole(pattern: str) -> str:
    """Anchor a pattern to match the entire string. `$` would allow a trailing newline."""
    return rf"\A(?:{pattern})\z"


def parse_number(text: Column) -> Column:
    """Parse a decimal number with an optional sign, decimal point and exponent."""
    return _cast_if_matches(text, NUMBER_PATTERN, DoubleType())


def parse_utc_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp into a UTC `timestamp_ntz`, assuming UTC if it has no offset."""
    local_time = regexp_extract(
        text, whole(f"({_LOCAL_TIME_PATTERN})(?:{_OFFSET_PATTERN})?"), 1
    ).try_cast("timestamp_ntz")
    offset_text = rpad(
        replace(regexp_substr(text, lit(r"[+-][0-9:]++\z")), lit(":")), 5, "0"
    )
    offset_hhmm = coalesce(offset_text.try_cast("int"), lit(0))
    utc_offset = make_dt_interval(
        hours=(offset_hhmm / 100).cast("int"), mins=offset_hhmm % 100
    )
    return local_time - when(text.endswith("Z"), make_dt_interval()).otherwise(
        utc_offset
    )


def parse_columns(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to the types in `schema`. Empty, malformed and overflowing values become null."""
    typed_df = raw_df.withColumns(
        {field.name: _parse(col(field.name), field.dataType) for field in schema}
    )
    # Check for overflow in a separate projection to avoid parsing each value twice.
    doubles = {
        field.name: col(field.name)
        for field in schema
        if field.dataType == DoubleType()
    }
    return typed_df.withColumns(
        {name: when(F.abs(value) != math.inf, value) for name, value in doubles.items()}
    )


def _parse(text: Column, data_type: DataType) -> Column:
    match data_type:
        case StringType():
            return when(text != "", text)
        case IntegralType():
            return _cast_if_matches(text, INTEGER_PATTERN, data_type)
        case DoubleType():
            return _cast_if_matches(text, NUMBER_OR_NAN_PATTERN, data_type)
        case TimestampNTZType():
            return parse_utc_time(text)
    raise TypeError(f"cannot parse raw text as {data_type.simpleString()}")


def _cast_if_matches(text: Column, pattern: str, data_type: DataType) -> Column:
    return when(text.rlike(whole(pattern)), text.try_cast(data_type.simpleString()))
