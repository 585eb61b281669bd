"""Read and write directories of delimited files with headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get
from pyspark.sql.types import DateType, StructField, StructType

from tallyworks.functions.delimited import split_record
from tallyworks.functions.parsing import parse_columns
from tallyworks.operators.placement import with_column_evaluated_once
from tallyworks.sources.daily import DAY_COLUMN
from tallyworks.sources.lines import LF, read_data_lines
from tallyworks.sources.outputs import rebalance_by, replacing, get_table_signature

_NO_TRIM_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Quotes are escaped by doubling. Without the second option, Spark treats NUL as an escape character and drops it.
_RFC_4180_OPTIONS = {
    **_NO_TRIM_OPTIONS,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}
# Fail fast, since a malformed record means the export was tampered with.
_EXPORT_OPTIONS = {
    **_RFC_4180_OPTIONS,
    "multiLine": "true",
    "lineSep": LF,
    "mode": "FAILFAST",
}
# Spark's default format drops microseconds.
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Multiline CSV files are not splittable and are each read by a single task, so cap the rows per file.
_ROWS_PER_FILE = 2_000_000


def write_daily_csv(df: DataFrame, path: str, rebalance: bool = True) -> None:
    """Write a DataFrame as CSV partitioned by `ds`, overwriting any previous export.

    Disable `rebalance` to avoid a shuffle when each input partition is known to contain only a few dates.
    """
    with replacing(df.sparkSession, path, get_table_signature("CSV", df)):
        writer = (
            (rebalance_by(df, DAY_COLUMN) if rebalance else df)
            .write.mode("overwrite")
            .partitionBy(DAY_COLUMN)
        )
        writer.options(
            **_RFC_4180_OPTIONS,
            lineSep=LF,
            timestampNTZFormat=_TIME_FORMAT,
            maxRecordsPerFile=_ROWS_PER_FILE,
            partitionOverwriteMode="static",
        ).csv(path)


def read_daily_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export written by `write_daily_csv`, including the `ds` partition column.

    Empty strings are read as null; all other values round-trip unchanged. A malformed record fails the read.
    """
    schema_with_partition = StructType([*schema, StructField(DAY_COLUMN, DateType())])
    return spark.read.schema(schema_with_partition).options(**_EXPORT_OPTIONS).csv(path)


def read_multi_line_csv(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read well-formed CSV files, such as exports, whose quoted fields may span lines. Adds a `file_name` column."""
    records = (
        spark.read.schema(schema)
        .options(**_EXPORT_OPTIONS, recursiveFileLookup="true")
        .csv(path)
    )
    return records.withColumn("file_name", col("_metadata.file_path"))


def read_raw_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    line_end: str = LF,
    streaming: bool = False,
) -> DataFrame:
    """Read possibly malformed CSV files with one record per line. Adds a `file_name` column.

    Spark's built-in CSV parser is unsuitable here: even in permissive mode it fails on lines with too many fields.
    """
    records = parse_csv_lines(read_data_lines(spark, path, line_end, streaming), schema)
    return records.select(*schema.names, "file_name")


def parse_csv_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Split each RFC 4180 `line` into a `fields` string array and add the typed columns defined by `schema`.

    Invalid or missing fields become null without affecting the other fields. Extra fields are ignored.
    """
    records = with_column_evaluated_once(lines, "fields", split_record(col("line")))
    string_columns = {
        name: get("fields", position) for position, name in enumerate(schema.names)
    }
    return parse_columns(records.withColumns(string_columns), schema)


def read_inferred_csv(
    spark: SparkSession, path: str, separator: str = ","
) -> DataFrame:
    """Read well-formed CSV files with Spark's schema inference and normalize the column names for SQL.

    Inference requires an extra pass, and a single non-numeric value widens a numeric column to string.
    """
    df = spark.read.options(sep=separator, header=True, inferSchema=True).csv(path)
    return df.toDF(*(name.lower().replace(" ", "_") for name in df.columns))
