"""Run the tick jobs on a directory of input tables. All output is written to scratch space."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.ticks import streams, windows
from tallyworks.sources.scratch import scratch_path
from tallyworks.sources.tables import load_table, stream_table
from tallyworks.streaming.replay import (
    StreamReplay,
    assign_batches_by_time,
    replay_table,
    run_over_table,
)


def window_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the counts per 10-second window and value from the stored ticks in one batch."""
    return windows.window_counts(_load_ticks(spark, data_dir))


def window_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ticks per 10-second window and value, stopping and restarting the stream partway through."""
    with _replay_in_arrival_order(spark, data_dir) as replay:
        job = streams.build_counts_job(
            replay.stream, scratch_path(spark, "tick-counts")
        )
        replay.deliver_next()
        job.drain()
        replay.feed(job)
    return windows.sort_by_window(job.read())


def moving_sum_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum tick values over 30-second windows that slide every 10 seconds."""
    return run_over_table(spark, data_dir, "rate_ticks", streams.moving_sum_job)


def on_time_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return window counts for the distinct ticks that arrived at most a minute after their event time."""
    with _replay_in_arrival_order(spark, data_dir) as replay:
        counts = streams.OnTimeCounts(
            replay.stream, scratch_path(spark, "on-time-counts")
        )
        replay.feed(counts.closed, counts.late)
    return counts.read()


def late_rows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the side output of ticks that arrived over a minute late, restarting the stream partway through."""
    with _replay_in_arrival_order(spark, data_dir) as replay:
        job = streams.OnTimeCounts(
            replay.stream, scratch_path(spark, "on-time-counts")
        ).late
        replay.deliver_next()
        job.drain()
        replay.feed(job)
    return job.read()


def live_counts_stream(
    spark: SparkSession, data_dir: str, live_triggers: int = 2
) -> DataFrame:
    """Compute window counts for the stored ticks, then process live ticks for `live_triggers` more triggers."""
    ticks = stream_table(spark, data_dir, "rate_ticks").unionByName(
        streams.read_live_ticks(spark)
    )
    job = streams.build_counts_job(ticks, scratch_path(spark, "live-counts"))
    job.run_triggers(1 + live_triggers, trigger_interval="1 second")
    return windows.sort_by_window(job.read())


def _load_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "rate_ticks")


def _replay_in_arrival_order(
    spark: SparkSession, data_dir: str
) -> AbstractContextManager[StreamReplay]:
    ticks = _load_ticks(spark, data_dir)
    return replay_table(ticks, assign_batches_by_time(ticks, "received_at"))
