"""Write and read date-partitioned sales exports and archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyworks.plans.retail.reports import daily_country_totals
from tallyworks.plans.retail.sales import (
    SALE_COLUMNS,
    SALE_SCHEMA,
    with_day,
    with_revenue,
)
from tallyworks.sources.csv_files import read_daily_csv, write_daily_csv
from tallyworks.sources.daily import DAY_COLUMN, build_recent_days_filter, publish_daily


def export_sales(sales: DataFrame, csv_dir: str, gather: bool = True) -> DataFrame:
    """Write sales as date-partitioned CSV, overwriting any previous export, and read them back."""
    write_daily_csv(with_day(sales.select(*SALE_COLUMNS)), csv_dir, gather)
    return read_daily_csv(sales.sparkSession, csv_dir, SALE_SCHEMA)


def archive_sales(sales: DataFrame, table_dir: str) -> DataFrame:
    """Write sales as date-partitioned Parquet, overwriting any previous archive, and read them back."""
    return publish_daily(with_day(sales.select(*SALE_COLUMNS)), table_dir)


def recent_days_report(spark: SparkSession, table_dir: str, days: int = 3) -> DataFrame:
    """Return totals per day and country for an archive's most recent days, pruning all other partitions."""
    archive = spark.read.schema(
        StructType([*SALE_SCHEMA]).add(DAY_COLUMN, "date")
    ).parquet(table_dir)
    return daily_country_totals(
        with_revenue(archive.filter(build_recent_days_filter(spark, table_dir, days)))
    )
