"""Parse JSON with an unknown schema while preserving the original text of its values.

Policies compare settings by exact string match, which Spark's built-in JSON functions cannot support: they
normalize `1.50` to `1.5`, accept trailing content after the first value and, for VARIANT, reject duplicate keys.
Documents are therefore decoded in Python, one Arrow batch at a time, and all downstream processing stays in Spark.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from itertools import count
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_ARRAY_WILDCARD = "*"


def extract_json_values(document: Column, path_lists: Sequence[Sequence[str]], list_index: Column | None = None) -> Column:
    """Extract the values at the given dotted paths as an array of (path_no, path, text).

    `list_index` selects the path list for each row and defaults to the first; a null index selects no paths.
    `path_no` is a running index across all lists, which are serialized with the task rather than with each row.

    A path segment is an object key, a zero-based array index, or `*` for all elements, which is replaced by each
    element's index in the returned path. A path with no non-null value is returned once, with null text. Objects
    and arrays are returned as compact JSON. The result is null unless the document is exactly one valid JSON object.
    """
    counter = count()
    path_specs = {i: [(next(counter), path, path.split(".")) for path in paths] for i, paths in enumerate(path_lists)}

    @F.arrow_udf("array<struct<path_no: int, path: string, text: string>>")
    def json_values_at(documents: pa.Array, list_indexes: pa.Array) -> pa.Array:
        # Store three entries per value: a flat list converts to Arrow much faster than a list of tuples.
        flat_matches, offsets = [], []
        for root, index in zip(decode_objects(documents), list_indexes.tolist(), strict=True):
            offsets.append(None if root is None else len(flat_matches) // 3)
            if root is not None:
                _collect_path_values(root, path_specs.get(index, ()), flat_matches)
        fields = [pa.array(flat_matches[i::3], dtype) for i, dtype in enumerate([pa.int32(), pa.string(), pa.string()])]
        matches = pa.StructArray.from_arrays(fields, ["path_no", "path", "text"])
        return pa.ListArray.from_arrays(pa.array([*offsets, len(matches)], pa.int32()), matches)

    return json_values_at(document, F.lit(0) if list_index is None else list_index)


def decode_objects(texts: pa.Array) -> Iterator[dict[str, Any] | None]:
    """Decode each string as a single JSON object, yielding None if it is not one. Duplicate keys keep the last value.

    Numbers are kept as their original bytes, which also distinguishes them from strings.
    """
    decode = json.JSONDecoder(parse_int=str.encode, parse_float=str.encode, parse_constant=_reject_json_constant).decode
    for text in texts.to_numpy(zero_copy_only=False):
        try:
            decoded = decode(text or "")
        except (ValueError, RecursionError):
            decoded = None
        yield decoded if isinstance(decoded, dict) else None


def scalar_text(value: Any) -> str | None:
    """Return a decoded string, or the original text of a number or boolean. Return None for other types."""
    if isinstance(value, str):
        # JSON escapes can produce lone surrogates, which UTF-8 cannot encode.
        return value if value.isascii() else value.encode(errors="replace").decode()
    if isinstance(value, bytes):
        return value.decode()
    if isinstance(value, bool):
        return "true" if value else "false"
    return None


def number_to_float(value: Any) -> float | None:
    """Convert a decoded number to a float. Return None for other types, including numeric strings."""
    return float(value) if isinstance(value, bytes) else None


def _collect_path_values(root: dict[str, Any], path_specs: Sequence[tuple[int, str, list[str]]], flat_matches: list) -> None:
    """Append the path number, resolved path and text of each matching value to `flat_matches`."""
    for path_no, path, segments in path_specs:
        if _ARRAY_WILDCARD in segments:
            matches = ((".".join(resolved), _get_text_at_path(root, resolved)) for resolved in _expand_wildcards(root, segments))
            for match in [match for match in matches if match[1] is not None] or [(path, None)]:
                flat_matches += path_no, *match
        else:
            flat_matches += path_no, path, _get_text_at_path(root, segments)


def _expand_wildcards(root: dict[str, Any], segments: list[str]) -> list[list[str]]:
    """Expand each `*` segment into one path per index of the corresponding array."""
    if _ARRAY_WILDCARD not in segments:
        return [segments]
    pos = segments.index(_ARRAY_WILDCARD)
    elements = _get_value_at_path(root, segments[:pos])
    indexes = range(len(elements)) if isinstance(elements, list) else ()
    return [resolved for i in indexes for resolved in _expand_wildcards(root, [*segments[:pos], str(i), *segments[pos + 1 :]])]


def _get_value_at_path(value: Any, segments: list[str]) -> Any:
    for segment in segments:
        if isinstance(value, dict):
            value = value.get(segment)
        elif isinstance(value, list) and segment.isdecimal() and int(segment) < len(value):
            value = value[int(segment)]
        else:
            return None
    return value


def _get_text_at_path(root: dict[str, Any], segments: list[str]) -> str | None:
    value = _get_value_at_path(root, segments)
    text = scalar_text(value)
    if text is None and value is not None:
        return json.dumps(value, default=_parse_json_number, separators=(",", ":"))
    return text


def _parse_json_number(written: bytes) -> int | float:
    try:
        return int(written)
    except ValueError:
        return float(written)


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
