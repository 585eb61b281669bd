"""Tests for request log parsing and latency metrics. All log lines are synthetic."""

import pytest

from tallyworks.plans.weblogs import expected_sql, latency, queries
from tallyworks.plans.weblogs.requests import publish_requests, read_log_files
from tests.support import (
    assert_quantiles_within_rank_error,
    assert_same_rows,
    at,
    collect_rows,
    run_sql,
    table,
    write_files,
)


def request(seconds: float, path: str = "/") -> str:
    return f"Request: GET {path} | Duration: {seconds:.4f}s | Status: 200"


@pytest.mark.parametrize(("requests", "p95"), [(1, 1.0), (20, 19.0), (21, 20.0)])
def test_aggregates_text_logs_with_exact_percentile(spark, tmp_path, requests, p95):
    lines = [request(seconds) for seconds in range(1, requests + 1)]
    log_dir = write_files(
        tmp_path, {"a.log": "\n".join(lines), "host/b.log": "starting\n\nstarting\n"}
    )
    expected = [
        ("GET", "/", 200, requests, (requests + 1) / 2, float(requests), p95),
        (*[None] * 3, 3, *[None] * 3),
    ]
    assert_same_rows(
        latency.aggregate_latency(read_log_files(spark, log_dir)), expected
    )


def test_publish_writes_typed_requests_and_raw_unmatched_lines(spark, tmp_path):
    path = "/a | Duration: 9.0000s | Status: 500"
    lines = [(1, "a", at(), request(0.5, path))] * 2 + [
        (2, "b", at(), request(0.5) + "\r"),
        (3, "b", at(), None),
    ]
    published = publish_requests(
        table(spark, "request_log_lines", lines), str(tmp_path)
    )
    assert collect_rows(published.requests()) == [(1, "a", at(), "GET", path, 0.5, 200)]
    assert_same_rows(published.unmatched(), lines[2:])


def test_approx_percentiles_are_observed_durations_within_rank_error(spark, filled_dir):
    durations_sql = f"SELECT method, path, list(duration_seconds) FROM ({expected_sql.PARSED_LINES}) WHERE is_request"
    groups = {
        row[:2]: row[2]
        for row in collect_rows(run_sql(f"{durations_sql} GROUP BY ALL", filled_dir))
    }
    rows = collect_rows(queries.latency_percentiles_approx(spark, filled_dir))
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(values)) for key, values in groups.items()
    )
    for method, path, _, *estimates in rows:
        assert_quantiles_within_rank_error(
            estimates, [0.5, 0.95, 0.99], groups[method, path], 0.002
        )


def test_approx_percentiles_stay_accurate_for_hot_key_across_partitions(spark):
    lines_df = spark.range(0, 60_000, numPartitions=40).selectExpr(
        "format_string('Request: GET / | Duration: %.4fs | Status: 200', (id * 7919 % 60000) / 10000D) AS line"
    )
    ((*_, p50, p95, p99),) = collect_rows(latency.estimate_percentiles(lines_df))
    assert_quantiles_within_rank_error(
        [p50, p95, p99], [0.5, 0.95, 0.99], [i / 10_000 for i in range(60_000)], 0.002
    )
