"""Structured Streaming jobs for retail sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from tallyworks.operators.upsert import latest_per_key
from tallyworks.plans.retail.reports import units_and_revenue
from tallyworks.plans.retail.sales import SALE_COLUMNS, SALE_SCHEMA, enrich
from tallyworks.plans.retail.silver import (
    ENRICHED_COLUMNS,
    KEY,
    filter_and_enrich,
    enrich_and_deduplicate,
)
from tallyworks.sources.csv_files import read_raw_csv
from tallyworks.sources.layers import Bucketed
from tallyworks.sources.lines import LF
from tallyworks.streaming.dedupe import deduplicate_by_key
from tallyworks.streaming.jobs import AppendJob, UpsertJob

_GROUP_KEYS = ["country", "category"]


def build_ingest_job(
    spark: SparkSession, csv_dir: str, folder: str, line_sep: str = LF
) -> AppendJob:
    """Build a job that streams raw sales files from `csv_dir` and appends the enriched sales to a table."""
    sales = read_raw_csv(spark, csv_dir, SALE_SCHEMA, line_sep, streaming=True)
    return AppendJob(enrich(sales.select(*SALE_COLUMNS)), folder)


def revenue_job(sales: DataFrame, folder: str) -> UpsertJob:
    """Build a job that maintains exact orders, units and revenue per country and category, ignoring duplicate sales.

    Streaming does not support distinct aggregations, so each sale is split into an item fact for the sums and
    an order fact for the order count. Both are deduplicated before aggregation.
    """
    facts = enrich(sales).selectExpr(
        *_GROUP_KEYS,
        """STACK(2,
            false, item_id, quantity, revenue,
            true, order_id, NULL, NULL
        ) AS (is_order, id, quantity, revenue)""",
    )
    unique_facts = deduplicate_by_key(
        facts.dropna(subset="id"), [*_GROUP_KEYS, "is_order", "id"]
    )
    totals = unique_facts.groupBy(*_GROUP_KEYS).agg(
        count_if("is_order").alias("orders"), *units_and_revenue()
    )
    return UpsertJob(totals, folder, _GROUP_KEYS)


def build_corrections_job(
    corrections: DataFrame, folder: str, sales: DataFrame
) -> UpsertJob:
    """Build a job that upserts each item's latest correction into an enriched table, regardless of arrival order.

    The table is initialized from the static `sales`. The state store holds the latest correction for each corrected
    item, so the cost of a trigger depends on its input size rather than the table size.
    """
    initial = enrich_and_deduplicate(sales).withColumn(
        "last_update_id", lit(None).cast("bigint")
    )
    latest_corrections = latest_per_key(
        filter_and_enrich(corrections), KEY, ["changed_at", "update_id"]
    )
    changes = latest_corrections.select(
        *ENRICHED_COLUMNS, col("update_id").alias("last_update_id")
    )
    return UpsertJob(changes, folder, KEY, initial=initial, layout=Bucketed())
