"""Job outputs that are overwritten on each run.

Spark's overwrite mode deletes everything at the target path. To prevent data loss from a mistyped path, each
output records its kind in a marker file and can only overwrite an output of the same kind.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyworks.errors import UnexpectedFilesError
from tallyworks.sources.files import Location

_MARKER = "_TALLYWORKS_OUTPUT"


@contextmanager
def replacing(spark: SparkSession, path: str, kind: str) -> Iterator[None]:
    """Guard a write in overwrite mode. The path must be missing, empty, or hold an output of this `kind`."""
    output = Location(spark, path)
    marker = output / _MARKER
    is_replaceable = (
        marker.read_text() == kind if marker.exists() else not output.names()
    )
    if not is_replaceable:
        raise UnexpectedFilesError(
            f"{path} holds something other than an earlier {kind}; refusing to replace it"
        )
    _ensure_marker(marker, kind)
    try:
        yield
    finally:
        # Overwriting the whole directory deletes the marker, even if the write then fails.
        _ensure_marker(marker, kind)


def get_table_signature(file_format: str, df: DataFrame) -> str:
    """Return a signature that identifies a job's output table by its file format and column names."""
    return f"{file_format} table of {', '.join(df.columns)}"


def publish_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table, overwriting any previous output, and read it back."""
    _overwrite(df, path, partition_by, "static")
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def overwrite_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Overwrite only the Parquet partitions present in `df`, using dynamic partition overwrite."""
    _overwrite(df, path, [partition_by], "dynamic")


def rebalance_by(df: DataFrame, *columns: str) -> DataFrame:
    """Rebalance by the output partition columns, so tasks do not each write a small file to every partition.

    Unlike `repartition`, a rebalance lets Spark split a skewed partition across several tasks.
    """
    return df.hint("rebalance", *columns)


def _overwrite(
    df: DataFrame, path: str, partition_by: Sequence[str], mode: str
) -> None:
    with replacing(df.sparkSession, path, get_table_signature("Parquet", df)):
        df.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(
            *partition_by
        ).parquet(path)


def _ensure_marker(marker: Location, kind: str) -> None:
    if not marker.exists():
        marker.create_text(kind)
