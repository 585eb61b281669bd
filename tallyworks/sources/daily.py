"""Tables partitioned by day, with one `ds=YYYY-MM-DD` directory per partition."""

from __future__ import annotations

import datetime as dt
import re
from contextlib import suppress

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    date_sub,
    lit,
    regexp_extract,
)

from tallyworks.sources.files import Location
from tallyworks.sources.outputs import rebalance_by, publish_table, overwrite_partitions

DAY_COLUMN = "ds"
_DAY_PARTITION_PATTERN = DAY_COLUMN + r"=([0-9]{4}-[0-9]{2}-[0-9]{2})"
# The partition value Spark uses for rows with a null date.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def extract_partition_date(file_name: Column) -> Column:
    """Extract the date from the innermost `ds=` directory of a file path, or null if it is missing or invalid."""
    partition_dir = regexp_extract(file_name, rf"\A(?:.*/)?({DAY_COLUMN}=[^/]*)/", 1)
    return regexp_extract(partition_dir, rf"\A{_DAY_PARTITION_PATTERN}\z", 1).try_cast(
        "date"
    )


def publish_daily(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as a Parquet table partitioned by `ds` and read it back."""
    return publish_table(
        rebalance_by(rows, DAY_COLUMN), path, partition_by=[DAY_COLUMN]
    )


def list_partition_dates(spark: SparkSession, path: str) -> list[dt.date]:
    """List the partition dates in ascending order, using only the directory names."""
    dates = []
    for name in Location(spark, path).names():
        if match := re.fullmatch(_DAY_PARTITION_PATTERN, name):
            with suppress(ValueError):
                dates.append(dt.date.fromisoformat(match[1]))
    return dates


def build_recent_days_filter(spark: SparkSession, path: str, days: int) -> Column:
    """Build a partition-pruning filter for the `days` calendar days up to and including the latest partition."""
    if days < 1:
        raise ValueError("days must be at least 1")
    latest_date = max(list_partition_dates(spark, path), default=None)
    return col(DAY_COLUMN) > date_sub(lit(latest_date).cast("date"), days)


def collect_distinct_days(rows: DataFrame) -> set[dt.date | None]:
    """Collect the distinct `ds` values. The result is bounded by the date range, regardless of the row count."""
    return {row[DAY_COLUMN] for row in rows.select(DAY_COLUMN).distinct().collect()}


def rewrite_days(rows: DataFrame, path: str, stale_days: set[dt.date | None]) -> None:
    """Overwrite the partitions present in `rows` and empty any remaining `stale_days`. Others are unchanged."""
    observation = Observation()
    written_days = collect_set(
        coalesce(col(DAY_COLUMN).cast("string"), lit(_NULL_PARTITION))
    ).alias("days")
    overwrite_partitions(
        rebalance_by(rows, DAY_COLUMN).observe(observation, written_days),
        path,
        DAY_COLUMN,
    )
    for day in {str(day or _NULL_PARTITION) for day in stale_days}.difference(
        observation.get["days"]
    ):
        rows.drop(DAY_COLUMN).limit(0).write.mode("overwrite").parquet(
            f"{path}/{DAY_COLUMN}={day}"
        )
