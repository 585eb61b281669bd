"""Identify request lines in server logs and parse their fields.

The entire line must match the format `Request: GET /catalog | Duration: 0.0312s | Status: 200`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, regexp_replace, split, when

from tallyworks.functions.parsing import whole
from tallyworks.operators.placement import with_column_evaluated_once
from tallyworks.sources.outputs import publish_table

REQUEST_LINE_PATTERN = (
    r"Request: (\S+) ([^\n]*?) \| Duration: ([0-9]+\.[0-9]{4})s \| Status: ([0-9]{3})"
)
# Column name and data type of each capture group, in order.
REQUEST_FIELDS = {
    "method": "string",
    "path": "string",
    "duration_seconds": "double",
    "status": "int",
}


@dataclass(frozen=True)
class RequestTable:
    """A persisted table of parsed log lines, partitioned into requests and unmatched lines."""

    stored: DataFrame

    def lines(self) -> DataFrame:
        """Return all lines. Request fields are null for unmatched lines."""
        return self.stored.drop("kind", "raw_line")

    def requests(self) -> DataFrame:
        return self.stored.filter(col("kind") == "request").drop(
            "kind", "is_request", "raw_line"
        )

    def unmatched(self) -> DataFrame:
        """Return the non-request lines, with their original text in `raw_line`."""
        return self.stored.filter(col("kind") == "unmatched").drop(
            "kind", "is_request", *REQUEST_FIELDS
        )


def read_log_files(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read plain text log files. Each line is read once, so no `line_id` is needed for deduplication."""
    return spark.read.option("recursiveFileLookup", "true").text(log_dir).toDF("line")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Replace `line` with `is_request` and the four request fields. Unmatched lines keep their text in `raw_line`."""
    # Fields cannot contain newlines, so one match can extract all four, newline-delimited.
    # Unmatched lines yield empty fields.
    pattern_with_fallback = f"{whole(REQUEST_LINE_PATTERN)}|(?s:.+)"
    fields = split(
        regexp_replace("line", pattern_with_fallback, "$1\n$2\n$3\n$4"), "\n"
    )
    is_request = (get("_fields", 0) != "").eqNullSafe(True)
    typed_fields = {
        name: when(is_request, get("_fields", position).try_cast(data_type))
        for position, (name, data_type) in enumerate(REQUEST_FIELDS.items())
    }
    columns = {
        "is_request": is_request,
        **typed_fields,
        "raw_line": when(~is_request, col("line")),
    }
    return (
        with_column_evaluated_once(lines, "_fields", fields)
        .withColumns(columns)
        .drop("line", "_fields")
    )


def parse_distinct_lines(lines: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Deduplicate lines if they have a `line_id`, then parse them. Extra columns are dropped unless listed."""
    if "line_id" not in lines.columns:
        return parse_lines(lines.select(*passthrough_columns, "line"))
    return parse_lines(lines.select("line_id", *passthrough_columns, "line").distinct())


def publish_requests(lines: DataFrame, table_dir: str) -> RequestTable:
    """Parse the lines and write them to a table in a single pass."""
    parsed_df = parse_distinct_lines(lines, *lines.drop("line_id", "line").columns)
    classified_df = parsed_df.withColumn(
        "kind", when(col("is_request"), "request").otherwise("unmatched")
    )
    return RequestTable(publish_table(classified_df, table_dir, partition_by=["kind"]))
