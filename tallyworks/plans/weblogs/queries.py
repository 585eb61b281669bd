"""Run the web log jobs on a directory of input tables. All output is written to scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.weblogs import latency
from tallyworks.plans.weblogs.requests import publish_requests
from tallyworks.sources.outputs import publish_table
from tallyworks.sources.scratch import scratch_path
from tallyworks.sources.tables import load_table
from tallyworks.streaming.replay import run_over_table


def log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all log lines, with parsed request fields for those that are requests."""
    return publish_requests(
        _load_log_lines(spark, data_dir), scratch_path(spark, "requests")
    ).lines()


def log_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish counts and latencies per method, path and status, and return the written table."""
    return publish_table(
        latency.aggregate_latency(_load_log_lines(spark, data_dir)),
        scratch_path(spark, "request-rollup"),
    )


def slowest_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five slowest requests per method and path."""
    return latency.get_slowest_requests(_load_log_lines(spark, data_dir))


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail latency per method and path."""
    return latency.estimate_percentiles(_load_log_lines(spark, data_dir))


def health_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic, server errors and latency per host and minute from a stream of log lines."""
    return run_over_table(spark, data_dir, "request_log_lines", latency.health_job)


def _load_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "request_log_lines")
