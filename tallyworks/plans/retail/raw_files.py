"""Load raw sales files, which may contain malformed lines.

The input can be a directory or a line table (see `tallyworks.sources.lines`). A permissive load
keeps every field that can be parsed; a validated load accepts only valid lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, size, when

from tallyworks.errors import MalformedRecordError
from tallyworks.functions.delimited import has_valid_quoting
from tallyworks.plans.retail.reports import sort_by_revenue_desc, ranked_categories
from tallyworks.plans.retail.sales import SALE_COLUMNS, SALE_SCHEMA, enrich
from tallyworks.sources.csv_files import (
    parse_csv_lines,
    read_multi_line_csv,
    read_raw_csv,
)
from tallyworks.sources.daily import DAY_COLUMN, extract_partition_date, publish_daily
from tallyworks.sources.lines import data_lines
from tallyworks.sources.outputs import publish_table

VALID = "sound"


@dataclass(frozen=True)
class ValidatedLoad:
    """Valid, typed rows with their source partition date, and quarantined lines with their raw text and reason."""

    sales: DataFrame
    quarantine: DataFrame


def read_sales_files(
    spark: SparkSession, csv_dir: str, multi_line: bool = False
) -> DataFrame:
    """Read a CSV directory into one typed row per data line, with its `file_name`.

    Use `multi_line` for exports, whose records are well-formed but may span multiple lines.
    """
    return (read_multi_line_csv if multi_line else read_raw_csv)(
        spark, csv_dir, SALE_SCHEMA
    )


def parse_sales_lines(lines: DataFrame) -> DataFrame:
    """Parse the data lines of a line table into typed sale columns, keeping the raw `fields`."""
    return parse_csv_lines(data_lines(lines), SALE_SCHEMA)


def ingest(raw_sales: DataFrame, table_dir: str) -> DataFrame:
    """Write permissively parsed sales, partitioned by the date in their source path, and read them back."""
    return publish_daily(
        raw_sales.select(
            *SALE_COLUMNS, extract_partition_date(col("file_name")).alias(DAY_COLUMN)
        ),
        table_dir,
    )


def publish_revenue_report(raw_sales: DataFrame, report_dir: str) -> DataFrame:
    """Write and return the ranked category report for the enriched sales, sorted by descending revenue."""
    report = ranked_categories(enrich(raw_sales.select(*SALE_COLUMNS)))
    return sort_by_revenue_desc(publish_table(sort_by_revenue_desc(report), report_dir))


def load_validated(
    lines: DataFrame, output_dir: str, strict: bool = False
) -> ValidatedLoad:
    """Validate the data lines of a line table and write them partitioned by `reason`, in a single pass.

    A line is rejected for `bad_quoting`, the wrong `field_count`, or a `bad_value` in `bad_column`.
    With `strict`, any rejected line raises `MalformedRecordError` before anything is written.
    """
    validated = validate_lines(lines)
    is_valid = col("reason") == VALID
    if strict and (rejected := validated.filter(~is_valid).first()):
        raise MalformedRecordError(
            f"{rejected.reason} in line {rejected.line_no} of {rejected.file_name}"
        )
    published = publish_table(
        validated.withColumn("line", when(~is_valid, col("line"))),
        output_dir,
        ["reason"],
    )
    return ValidatedLoad(
        sales=published.filter(is_valid).select(
            "line_id",
            *SALE_COLUMNS,
            extract_partition_date(col("file_name")).alias(DAY_COLUMN),
        ),
        quarantine=published.filter(~is_valid).drop(*SALE_COLUMNS),
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse the data lines of a line table and add a `reason` column, set to `VALID` for well-formed lines."""
    parsed = parse_sales_lines(lines)
    parse_failures = [
        when(col(name).isNull() & (get("fields", position) != ""), name)
        for position, name in enumerate(SALE_COLUMNS)
    ]
    reason = (
        when(~has_valid_quoting(col("line")), "bad_quoting")
        .when(size("fields") != len(SALE_COLUMNS), "field_count")
        .when(col("first_unreadable").isNotNull(), "bad_value")
        .otherwise(VALID)
    )
    validated = parsed.withColumn(
        "first_unreadable", coalesce(*parse_failures)
    ).withColumn("reason", reason)
    bad_column = when(col("reason") == "bad_value", col("first_unreadable")).alias(
        "bad_column"
    )
    return validated.select(
        "line_id", "file_name", "line_no", "reason", bad_column, "line", *SALE_COLUMNS
    )
