"""Gold table of revenue per day, country and category, refreshed incrementally from the silver table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from tallyworks.functions.membership import null_safe_isin
from tallyworks.plans.retail.reports import revenue_by
from tallyworks.sources.daily import DAY_COLUMN, collect_distinct_days, rewrite_days
from tallyworks.sources.files import Location
from tallyworks.sources.versioned import VersionedTable

_DAILY_REVENUE_SCHEMA = f"{DAY_COLUMN} date, country string, category string, orders bigint, units bigint, revenue double"


class DailyRevenueTable:
    """A date-partitioned Parquet table at `path` that tracks the last processed silver version."""

    def __init__(self, silver: VersionedTable, path: str):
        self._silver = silver
        self._path = path
        self._progress = Location(silver.spark, path) / "_progress"

    def read(self) -> DataFrame:
        df = self._silver.spark.read.schema(_DAILY_REVENUE_SCHEMA).parquet(self._path)
        return df.select(DAY_COLUMN, *df.drop(DAY_COLUMN).columns)

    def refresh(self) -> None:
        """Refresh to the latest silver version, overwriting only the affected date partitions.

        The refresh is idempotent because partitions are fully rebuilt and completion is recorded last. An interrupted
        refresh is completed first, as it may have written changes that later versions have reverted.
        """
        for version in (self._last("started"), self._silver.describe().version):
            processed_version = self._last("finished")
            if version != processed_version:
                self._record("started", version)
                self._advance(processed_version, version)
                self._record("finished", version)

    def _advance(self, processed_version: int | None, version: int) -> None:
        items = self._silver.read(version)
        changed_partitions = (
            None
            if processed_version is None
            else self._silver.partitions_touched(processed_version, version)
        )
        if changed_partitions is None:
            rewrite_days(
                _aggregate_daily_totals(items),
                self._path,
                (
                    set()
                    if processed_version is None
                    else collect_distinct_days(self.read())
                ),
            )
        elif days := {day and dt.date.fromisoformat(day) for day in changed_partitions}:
            rewrite_days(
                _aggregate_daily_totals(items.filter(null_safe_isin(DAY_COLUMN, days))),
                self._path,
                days,
            )

    def _last(self, event: str) -> int | None:
        return max(map(int, (self._progress / event).names()), default=None)

    def _record(self, event: str, version: int) -> None:
        (self._progress / event / str(version)).touch()


def _aggregate_daily_totals(items: DataFrame) -> DataFrame:
    return revenue_by(items, DAY_COLUMN, "country", "category")
