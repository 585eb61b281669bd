"""Input tables, each stored as `<name>.parquet` in one data directory. All timestamps are in UTC."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SALE_SCHEMA = (
    "item_id bigint, order_id bigint, category string, country string, price double, quantity int, "
    "ts timestamp_ntz"
)
_FILE_LINE_SCHEMA = "line_id bigint, file_name string, line_no int, line string"

SCHEMAS = {
    "retail_items": _SALE_SCHEMA,
    "retail_updates": f"update_id bigint, batch_no int, changed_at timestamp_ntz, {_SALE_SCHEMA}",
    "retail_csv_lines": _FILE_LINE_SCHEMA,
    "category_depts": "category string, dept string",
    "wine_samples": (
        "sample_id bigint, fixed_acidity double, volatile_acidity double, citric_acid double, "
        "residual_sugar double, chlorides double, free_sulfur_dioxide double, total_sulfur_dioxide double, "
        "density double, ph double, sulphates double, alcohol double, quality int"
    ),
    "wine_csv_lines": _FILE_LINE_SCHEMA,
    "rate_ticks": "tick_value bigint, ts timestamp_ntz, received_at timestamp_ntz",
    "request_log_lines": "line_id bigint, host string, logged_at timestamp_ntz, line string",
    "cluster_specs": (
        "spec_id bigint, cluster_id bigint, policy_name string, submitted_at timestamp_ntz, config string"
    ),
    "policy_rules": (
        "rule_id bigint, policy_name string, attr_path string, rule_type string, fixed_value string, "
        "allowed_values array<string>, regex_pattern string, min_value double, max_value double, "
        "default_value string, is_optional boolean, is_hidden boolean"
    ),
    "policy_files": "file_id bigint, workspace_id bigint, policy_name string, body string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, which avoids schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: int | str
) -> DataFrame:
    """Read an input table as a stream, directly from its existing files."""
    # A file stream requires a directory or a glob. The table may be a single file, so braces make its name a glob.
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(**options)
        .parquet(table_path(data_dir, f"{{{name}}}"))
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows. Arrow gives Spark size statistics and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
