"""Traffic and latency reports over raw log lines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, dense_rank, desc, when, window

from tallyworks.operators.profiling import approximate_quantiles
from tallyworks.plans.weblogs.requests import (
    REQUEST_FIELDS,
    parse_distinct_lines,
    parse_lines,
)
from tallyworks.streaming.dedupe import deduplicate_by_key
from tallyworks.streaming.jobs import UpsertJob

LATENCY_QUANTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}

_ENDPOINT_KEYS = ["method", "path"]
_ENDPOINT_STATUS_KEYS = [*_ENDPOINT_KEYS, "status"]
_HOST_MINUTE_KEYS = ["host", "window_start"]


def aggregate_latency(lines: DataFrame) -> DataFrame:
    """Compute the line count and the mean, maximum and exact p95 duration per method, path and status.

    Non-request lines are counted in one row whose other columns are null. The percentile is computed from a
    histogram with at most one row per 0.1 ms of duration in each group, regardless of request volume.
    """
    duration = col("duration_seconds")
    count = col("count")
    histogram = parse_distinct_lines(lines).groupBy(*REQUEST_FIELDS).count()
    group_window = Window.partitionBy(*_ENDPOINT_STATUS_KEYS)
    reaches_p95 = 100 * F.sum(count).over(group_window.orderBy(duration)) >= 95 * F.sum(
        count
    ).over(group_window)
    grouped = histogram.withColumn("reaches_p95", reaches_p95).groupBy(
        *_ENDPOINT_STATUS_KEYS
    )
    return grouped.agg(
        F.sum(count).alias("line_count"),
        (F.sum(duration * count) / F.sum(count)).alias("avg_seconds"),
        F.max(duration).alias("max_seconds"),
        F.min(when(col("reaches_p95"), duration)).alias("p95_seconds"),
    )


def get_slowest_requests(lines: DataFrame, n: int = 5) -> DataFrame:
    """Return the `n` slowest requests per method and path, with their host and timestamp.

    Duplicate lines share a dense rank, so each task can apply the rank limit before the single shuffle, and only
    the remaining rows need deduplication.
    """
    rank_window = Window.partitionBy(*_ENDPOINT_KEYS).orderBy(
        desc("duration_seconds"), "line_id"
    )
    requests = (
        parse_lines(lines)
        .filter("is_request")
        .withColumn("sort_position", dense_rank().over(rank_window))
    )
    ranked = requests.select(
        *_ENDPOINT_KEYS,
        "sort_position",
        "line_id",
        "host",
        "logged_at",
        "duration_seconds",
        "status",
    )
    return ranked.filter(col("sort_position") <= n).distinct()


def estimate_percentiles(
    lines: DataFrame, quantiles: Mapping[str, float] = LATENCY_QUANTILES
) -> DataFrame:
    """Estimate latency quantiles per method and path, with a relative rank error of at most 0.05%."""
    requests = parse_distinct_lines(lines).filter("is_request")
    estimates = approximate_quantiles(
        requests, ["duration_seconds"], _ENDPOINT_KEYS, quantiles, accuracy=2000
    )
    return estimates.drop("column_name").withColumnRenamed("row_count", "requests")


def health_job(lines: DataFrame, folder: str) -> UpsertJob:
    """Build a job that deduplicates a log stream and upserts traffic, server errors and latency per host and minute."""
    minute = window("logged_at", "1 minute").start.alias("window_start")
    parsed_lines = parse_lines(lines).select(
        "line_id", "host", minute, "duration_seconds", "status"
    )
    by_host_minute = deduplicate_by_key(parsed_lines, ["line_id"]).groupBy(
        *_HOST_MINUTE_KEYS
    )
    health_metrics = by_host_minute.agg(
        F.count("status").alias("requests"),
        count_if(col("status").between(500, 599)).alias("server_errors"),
        count_if(col("status").isNull()).alias("other_lines"),
        avg("duration_seconds").alias("avg_seconds"),
        F.max("duration_seconds").alias("max_seconds"),
    )
    return UpsertJob(health_metrics, folder, _HOST_MINUTE_KEYS)
