"""The silver table: enriched sales with one row per item, versioned as batches of corrections are merged.

A correction is a full replacement sale row with an `update_id`, a delivery `batch_no` and a `changed_at`
timestamp. Corrections that fail the enrichment filters are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    lit,
    when,
)

from tallyworks.errors import (
    MergeKeyConflictError,
    OutOfOrderBatchError,
    VersionSupersededError,
)
from tallyworks.operators.upsert import latest_per_key
from tallyworks.plans.retail.sales import SALE_COLUMNS, enrich, with_day
from tallyworks.sources.catalog import TableName
from tallyworks.sources.daily import DAY_COLUMN
from tallyworks.sources.layers import Bucketed
from tallyworks.sources.outputs import overwrite_partitions
from tallyworks.sources.versioned import Version, VersionedTable

KEY = ["item_id"]
ENRICHED_COLUMNS = (*SALE_COLUMNS, "revenue", "hour")
# A later batch takes precedence, even over a correction with a more recent `changed_at`.
DELIVERY_ORDER = ["batch_no", "changed_at", "update_id"]


def get_silver_table(
    spark: SparkSession, path: str, name: TableName | None = None
) -> VersionedTable:
    """Return the table at `path`, with `ENRICHED_COLUMNS` and `ds`, bucketed by item and partitioned by day."""
    return VersionedTable(spark, path, KEY, name, Bucketed(partition_by=DAY_COLUMN))


def load(table: VersionedTable, sales: DataFrame) -> Version:
    """Overwrite the table with the enriched sales, creating a new version."""
    return table.overwrite(with_day(enrich_and_deduplicate(sales)))


def enrich_and_deduplicate(sales: DataFrame) -> DataFrame:
    """Return the enriched sales with duplicate item rows removed."""
    return filter_and_enrich(sales.select(*SALE_COLUMNS).distinct())


def filter_and_enrich(df: DataFrame) -> DataFrame:
    """Filter sales or corrections to in-scope rows with a non-null `item_id`, and enrich them."""
    return enrich(df.filter(col("item_id").isNotNull()))


def get_latest_item_candidates(
    sales: DataFrame, corrections: DataFrame, n: int
) -> DataFrame:
    """Return a subset of the fully corrected table that includes its `n` most recent rows.

    After keeping the latest correction per item, the nth most recent `ts` among them is a safe lower bound
    for the sales scan. No bound is applied if fewer than `n` of them have a timestamp.
    """
    latest_corrections = latest_per_key(
        filter_and_enrich(corrections), KEY, DELIVERY_ORDER
    ).select(*ENRICHED_COLUMNS)
    top_corrections = (
        latest_corrections.orderBy(desc_nulls_last("ts"), "item_id").limit(n).toArrow()
    )
    items = filter_and_enrich(sales.select(*SALE_COLUMNS))
    if len(top_corrections) == n > 0 and (min_ts := top_corrections["ts"][-1].as_py()):
        items = items.filter(col("ts") >= lit(min_ts.isoformat()).cast("timestamp_ntz"))
    uncorrected = items.distinct().join(
        filter_and_enrich(corrections).select(*KEY), KEY, "left_anti"
    )
    return uncorrected.unionByName(
        sales.sparkSession.createDataFrame(top_corrections, latest_corrections.schema)
    ).select(*ENRICHED_COLUMNS)


def merge(
    table: VersionedTable,
    corrections: DataFrame,
    batch_no: int | None = None,
    strict: bool = False,
) -> Version:
    """Upsert the latest correction for each item, creating one new version.

    With `strict`, raise `MergeKeyConflictError` without changing the table if `find_key_conflicts` returns any rows.
    """
    if strict and (conflict := find_key_conflicts(corrections).first()):
        raise MergeKeyConflictError(
            f"{conflict.problem}: item {conflict.item_id}, batch {conflict.batch_no}"
        )
    changes = filter_and_enrich(corrections).select(*ENRICHED_COLUMNS, *DELIVERY_ORDER)
    return table.merge(with_day(changes), DELIVERY_ORDER, batch_no)


def merge_batches(
    table: VersionedTable,
    corrections: DataFrame,
    quarantine_dir: str | None = None,
    strict: bool = False,
    after_each: Callable[[], object] | None = None,
) -> list[Version]:
    """Merge the batches numbered above the last merged batch in ascending order, creating one version each.

    A rerun after a failure resumes from the failed batch. Corrections with a null `item_id` cannot be applied and
    are written to `quarantine_dir`, partitioned by batch. An out-of-order batch (lower-numbered but never merged)
    is quarantined in full, as it would overwrite newer corrections. With `strict` or without `quarantine_dir`, it
    raises `OutOfOrderBatchError` instead.
    """
    table.refresh_names()
    # This collects only one row per batch, regardless of batch size.
    incoming = sorted(
        row.batch_no for row in corrections.select("batch_no").distinct().collect()
    )
    last_merged = table.last_batch_no()
    pending = [
        batch_no
        for batch_no in incoming
        if last_merged is None or batch_no > last_merged
    ]
    out_of_order = (
        sorted(set(incoming).difference(pending, table.merged_batches()))
        if pending != incoming
        else []
    )
    if out_of_order and (strict or not quarantine_dir):
        raise OutOfOrderBatchError(
            f"batches {out_of_order} were never merged, but batch {last_merged} has been"
        )
    batch_col = col("batch_no")
    if quarantine_dir:
        should_quarantine = (
            batch_col.isin(out_of_order)
            | batch_col.isin(pending) & col("item_id").isNull()
        )
        overwrite_partitions(
            corrections.filter(should_quarantine), quarantine_dir, "batch_no"
        )
    versions = []
    for batch_no in pending:
        versions.append(
            merge(table, corrections.filter(batch_col == batch_no), batch_no, strict)
        )
        if after_each:
            after_each()
    return versions


def roll_back_version(table: VersionedTable, version: int) -> Version:
    """Roll back `version`, which must be the latest, by restoring the previous one. Repeating the call is a no-op.

    The rolled-back version stays readable, and its batch becomes pending again so a fixed batch can be merged.
    """
    previous_version = max(table.describe(version).version - 1, 0)
    latest = table.describe()
    if latest.version == version:
        return table.restore(previous_version)
    if (latest.version, latest.restored_from) != (version + 1, previous_version):
        raise VersionSupersededError(
            f"version {version} cannot be undone; the table is at version {latest.version}"
        )
    table.refresh_names()
    return latest


def get_item_changes(
    table: VersionedTable, old_version: int, new_version: int
) -> DataFrame:
    """Return items inserted, updated or deleted (e.g. by a rollback) between two versions, excluding no-op updates."""
    old, new = col("old"), col("new")
    is_update = old.isNotNull() & new.isNotNull()
    changed_cols = [
        when(is_update & ~old[name].eqNullSafe(new[name]), name)
        for name in SALE_COLUMNS
    ]
    return table.changes_between(old_version, new_version).select(
        "item_id",
        when(is_update, "update")
        .when(old.isNull(), "insert")
        .otherwise("delete")
        .alias("change_type"),
        array_compact(array(*changed_cols)).alias("changed_columns"),
        old["revenue"].alias("old_revenue"),
        new["revenue"].alias("new_revenue"),
    )


def find_key_conflicts(corrections: DataFrame) -> DataFrame:
    """Return the merge keys in each batch that are null, have conflicting updates or have duplicate rows."""
    key_counts = corrections.groupBy("batch_no", "item_id").agg(
        count("*").alias("source_rows"),
        count_distinct("update_id").alias("distinct_updates"),
    )
    conflict_type = (
        when(col("item_id").isNull(), "null_key")
        .when(col("distinct_updates") > 1, "conflict")
        .when(col("source_rows") > 1, "repeated_row")
    )
    classified = key_counts.select(
        "batch_no",
        "item_id",
        conflict_type.alias("problem"),
        "source_rows",
        "distinct_updates",
    )
    return classified.filter(col("problem").isNotNull())
