"""Parse raw lab files: semicolon-delimited, with a quoted header and occasional non-numeric values.

The functions take a line table; use `tallyworks.sources.lines.read_line_table` to load one from a directory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    coalesce,
    col,
    count,
    get,
    lit,
    lower,
    nullif,
    posexplode,
    sort_array,
    split,
    struct,
    translate,
    when,
)
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from tallyworks.errors import HeaderMismatchError
from tallyworks.functions.parsing import (
    INTEGER_PATTERN,
    NUMBER_OR_NAN_PATTERN,
    parse_columns,
    whole,
)
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.placement import with_column_evaluated_once
from tallyworks.plans.wine.samples import LABEL
from tallyworks.sources.lines import data_lines, get_header_lines
from tallyworks.sources.outputs import publish_table

WINE_VIEW = "wine_data"

# Default lab file columns, used when no header specifies them.
DEFAULT_COLUMNS = (
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "ph",
    "sulphates",
    "alcohol",
    "quality",
)

_SEPARATOR = ";"
# Ordered from narrowest to widest: each type accepts all values of the preceding types.
_TYPE_WIDENING_ORDER = ["int", "bigint", "double", "string"]


def parse_lab_files(
    lines: DataFrame,
    keep: Sequence[str] = ("line_id",),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Parse each data line into a typed row: the `keep` columns followed by the header columns.

    Raises `HeaderMismatchError` if the headers have different column sets and `columns` is not given. Each file is
    parsed using its own header. A header without the label is treated as malformed, and its file is read by position.
    """
    return _cast_cells(*_resolve_column_positions(lines, columns), keep)


def parse_lab_lines(
    lines: DataFrame,
    columns: Sequence[str] = DEFAULT_COLUMNS,
    keep: Sequence[str] = ("line_id",),
) -> DataFrame:
    """Parse lines like `parse_lab_files`, for a batch or streaming DataFrame with a known column order."""
    return _cast_cells(
        data_lines(lines),
        {name: lit(position) for position, name in enumerate(columns)},
        keep,
    )


def build_lab_schema(columns: Sequence[str] = DEFAULT_COLUMNS) -> StructType:
    """Build a schema with an integer label and double features, regardless of any non-numeric values in the files."""
    return StructType(
        [
            StructField(name, IntegerType() if name == LABEL else DoubleType())
            for name in columns
        ]
    )


def ingest(
    lines: DataFrame, table_dir: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Write the parsed rows to a table, register it as the `wine_data` temp view, and return it."""
    published_df = publish_table(
        parse_lab_files(lines, keep=(), columns=columns), table_dir
    )
    published_df.createOrReplaceTempView(WINE_VIEW)
    return published_df


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column, per file and across all files (where file_name is null)."""
    cells = data_lines(lines).select(
        "file_name", posexplode(_split_cells()).alias("position", "cell")
    )
    column_stats = (
        cells.filter(col("cell") != "")
        .groupBy("file_name", "position")
        .agg(
            F.max(_infer_type_rank(col("cell"))).alias("rung"),
            count("*").alias("cells"),
        )
    )
    header_df = _parse_headers(lines).select(
        "file_name", posexplode("names").alias("position", "column_name")
    )
    return (
        header_df.join(column_stats, ["file_name", "position"], "left")
        .groupingSets(
            [["file_name", "column_name"], ["column_name"]], "file_name", "column_name"
        )
        .agg(
            coalesce(
                get(lit(_TYPE_WIDENING_ORDER), F.max("rung")), lit("string")
            ).alias("inferred_type"),
            coalesce(F.sum("cells"), lit(0)).alias("filled_cells"),
        )
    )


def read_inferred(lines: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Parse the data lines with an inferred schema and register the result as the `wine_data` temp view.

    Types are inferred across all files, as in `infer_column_types`. Columns are resolved as in `parse_lab_files`,
    but a non-numeric value is preserved and widens its column to string.
    """
    records, positions = _resolve_column_positions(lines, columns)
    cells = [
        nullif(get("cells", position), lit("")).alias(name)
        for name, position in positions.items()
    ]
    raw_df = with_column_evaluated_once(records, "cells", _split_cells()).select(*cells)
    non_null_cells = raw_df.select(
        posexplode(array(*positions)).alias("position", "cell")
    ).dropna()
    type_ranks = dict(
        non_null_cells.groupBy("position")
        .agg(F.max(_infer_type_rank(col("cell"))))
        .collect()
    )
    df = raw_df.select(
        *(
            raw_df[i].cast(_TYPE_WIDENING_ORDER[type_ranks.get(i, -1)])
            for i in range(len(positions))
        )
    )
    df.createOrReplaceTempView(WINE_VIEW)
    return df


def _split_cells() -> Column:
    return split("line", _SEPARATOR)


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's normalized column `names`: unquoted, lowercased and with spaces replaced by underscores."""
    names = split(lower(translate("line", ' "', "_")), _SEPARATOR)
    return get_header_lines(lines).groupBy("file_name").agg(F.min(names).alias("names"))


def _resolve_column_positions(
    lines: DataFrame, columns: Sequence[str] | None
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the data lines and a mapping from each column name to its position in a line."""
    headers = _parse_headers(lines).filter(array_contains("names", LABEL))
    name_set = sort_array(array_distinct("names"))
    min_max_exprs = F.min("names"), F.max("names"), F.min(name_set), F.max(name_set)
    min_header, max_header, min_set, max_set = headers.agg(*min_max_exprs).first()
    if columns is None:
        if min_set != max_set:
            raise HeaderMismatchError(
                f"only some lab files have {sorted({*min_set} ^ {*max_set})}; name the columns"
            )
        use_default_columns = (
            min_header is None
            or min_header != max_header
            and min_set == sorted(DEFAULT_COLUMNS)
        )
        columns = DEFAULT_COLUMNS if use_default_columns else min_header
    if min_header is None or min_header == max_header == list(columns):
        return data_lines(lines), {
            name: lit(position) for position, name in enumerate(columns)
        }
    names = coalesce("names", lit(list(columns)))
    positions = {name: array_position(names, name).cast("int") - 1 for name in columns}
    return lookup_join(data_lines(lines), headers, ["file_name"]), positions


def _cast_cells(
    records: DataFrame, positions: dict[str, Column], keep: Sequence[str]
) -> DataFrame:
    cells = {name: get("cells", position) for name, position in positions.items()}
    typed_df = parse_columns(
        records.withColumn("cells", _split_cells()).withColumns(cells),
        build_lab_schema(list(positions)),
    )
    return with_column_evaluated_once(typed_df, "sample", struct(*positions)).select(
        *keep, "sample.*"
    )


def _infer_type_rank(cell: Column) -> Column:
    integer_rank = when(cell.try_cast("int").isNotNull(), 0).when(
        cell.try_cast("bigint").isNotNull(), 1
    )
    return (
        when(cell.rlike(whole(INTEGER_PATTERN)), integer_rank.otherwise(2))
        .when(cell.rlike(whole(NUMBER_OR_NAN_PATTERN)), 2)
        .otherwise(3)
    )
