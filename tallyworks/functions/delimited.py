"""Split individual CSV lines that may be malformed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from tallyworks.functions.parsing import whole

_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf'(?:{_QUOTED}|[^",]*+)'


def has_valid_quoting(line: Column) -> Column:
    """Check whether a CSV line's quoting conforms to RFC 4180."""
    return ~line.contains('"') | line.rlike(whole(f"{_FIELD}(?:,{_FIELD})*+"))


def split_record(line: Column) -> Column:
    """Split a CSV line into unquoted fields, preserving trailing empty fields."""
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(rf"\G({_QUOTED}|[^,]*+),")
    )
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)
