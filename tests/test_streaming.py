"""Tests for streaming jobs across stops, restarts and replayed micro-batches."""

import datetime as dt
import itertools
import os
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, explode, floor, lit, pmod, rand, sequence

from tallyworks.plans.policies import compliance
from tallyworks.plans.policies.expected_sql import CURRENT_VERDICTS
from tallyworks.plans.retail import streams as retail
from tallyworks.plans.retail.expected_sql import (
    CATEGORY_REVENUE_OF_DISTINCT_ITEMS,
    ITEMS_WITH_NEWEST_CORRECTION,
)
from tallyworks.plans.ticks import queries as tick_queries
from tallyworks.plans.ticks import streams as ticks
from tallyworks.plans.ticks.expected_sql import (
    MOVING_SUMS,
    ON_TIME_COUNTS,
    WINDOW_COUNTS,
)
from tallyworks.plans.ticks.windows import moving_sums
from tallyworks.plans.weblogs.expected_sql import HOST_HEALTH
from tallyworks.plans.weblogs.latency import health_job
from tallyworks.plans.wine import model as wine
from tallyworks.plans.wine.lab_files import parse_lab_lines
from tallyworks.sources.tables import SCHEMAS, literal_table, load_table
from tallyworks.sources.versioned import VersionedTable
from tallyworks.streaming.dedupe import deduplicate_locally
from tallyworks.streaming.jobs import STATE_SETTINGS, AppendJob
from tallyworks.streaming.replay import replay_table, run_over_table
from tests.odd_tables import SALES_HEADER
from tests.support import (
    NAN,
    assert_matches_sql,
    assert_same_rows,
    at,
    collect_rows,
    run_sql,
    table,
    write_files,
    write_parquet,
)

# Job name -> (source table, job factory taking (stream, job_dir, load), SQL for the expected final result).
UPSERT_JOBS = {
    "revenue": (
        "retail_items",
        lambda stream, job_dir, load: retail.revenue_job(stream, job_dir),
        CATEGORY_REVENUE_OF_DISTINCT_ITEMS,
    ),
    "corrections": (
        "retail_updates",
        lambda stream, job_dir, load: retail.build_corrections_job(
            stream, job_dir, load("retail_items")
        ),
        ITEMS_WITH_NEWEST_CORRECTION,
    ),
    "moving sums": (
        "rate_ticks",
        lambda stream, job_dir, load: ticks.moving_sum_job(stream, job_dir),
        MOVING_SUMS,
    ),
    "host health": (
        "request_log_lines",
        lambda stream, job_dir, load: health_job(stream, job_dir),
        HOST_HEALTH,
    ),
    "compliance": (
        "cluster_specs",
        lambda stream, job_dir, load: compliance.compliance_job(
            stream, job_dir, load("policy_rules")
        ),
        CURRENT_VERDICTS,
    ),
}


class TickStreamSource:
    """File stream source that accepts ticks as (value, event time, arrival time), with times in seconds."""

    def __init__(self, spark, input_dir: Path):
        input_dir.mkdir()
        self.stream = spark.readStream.schema(SCHEMAS["rate_ticks"]).parquet(
            str(input_dir)
        )
        self._files = (input_dir / f"{i}.parquet" for i in itertools.count())

    def deliver(self, *rows):
        tick_rows = [
            (value, at(seconds=event_sec), at(seconds=arrival_sec))
            for value, event_sec, arrival_sec in rows
        ]
        write_parquet(next(self._files), "rate_ticks", tick_rows)


@pytest.fixture
def inbox(spark, tmp_path):
    return TickStreamSource(spark, tmp_path / "inbox")


def make_window_counts(*rows):
    """Build 10-second window count rows from (window start in seconds, value, count) tuples."""
    return [
        (at(seconds=start), at(seconds=start + 10), value, count)
        for start, value, count in rows
    ]


@pytest.mark.parametrize("name", UPSERT_JOBS)
def test_crash_between_write_and_checkpoint_commit_creates_no_duplicates(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    def put_and_crash(*args, put=VersionedTable.put):
        put(*args)
        raise InterruptedError("the machine went down")

    def load(table_name):
        return load_table(spark, odd_dir, table_name)

    source, make_job, sql = UPSERT_JOBS[name]
    with replay_table(load(source), floor(rand(seed=0) * 3)) as replay:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="went down"
        ):
            patch.setattr(VersionedTable, "put", put_and_crash)
            replay.feed(make_job(replay.stream, str(tmp_path), load))
        resumed_job = make_job(replay.stream, str(tmp_path), load)
        replay.feed(resumed_job)
    assert_matches_sql(resumed_job.read(), sql, odd_dir)
    assert collect_rows(resumed_job.table.history().select("batch_no").dropna()) == [
        (0,),
        (1,),
        (2,),
    ]


@pytest.mark.parametrize("name", UPSERT_JOBS)
def test_state_persists_across_input_files(spark, odd_dir, tmp_path, name):
    source, make_job, sql = UPSERT_JOBS[name]
    load = partial(load_table, spark, odd_dir)
    load(source).repartition(5).write.parquet(str(tmp_path / f"{source}.parquet"))
    result_df = run_over_table(
        spark, str(tmp_path), source, partial(make_job, load=load)
    )
    assert_matches_sql(result_df, sql, odd_dir)


def test_scoring_resumes_without_losing_or_duplicating_rows(spark, odd_dir, tmp_path):
    model = wine.fit_quality_model(load_table(spark, odd_dir, "wine_samples"))
    lines_df = load_table(spark, odd_dir, "wine_csv_lines")
    with replay_table(lines_df, pmod("line_id", 3)) as replay:
        replay.deliver_next()
        first_job = wine.scoring_job(replay.stream, str(tmp_path), model)
        first_job.drain()
        assert (
            0
            < first_job.read().count()
            < wine.score(model, parse_lab_lines(lines_df)).count()
        )
        # Simulate a crash after the batch is written but before it is committed to the checkpoint.
        for name in ("0", ".0.crc"):
            Path(first_job.checkpoint_path, "commits", name).unlink(missing_ok=True)
        resumed_job = wine.scoring_job(replay.stream, str(tmp_path), model)
        replay.feed(resumed_job)
    assert_same_rows(resumed_job.read(), wine.score(model, parse_lab_lines(lines_df)))


def test_multi_file_table_is_streamed_in_place(spark, odd_dir, tmp_path):
    def make_job(stream, job_dir):
        jobs.append(
            AppendJob(
                stream.withColumn("file_name", col("_metadata.file_path")), job_dir
            )
        )
        return jobs[0]

    jobs = []
    ticks_df = load_table(spark, odd_dir, "rate_ticks")
    ticks_df.repartition(7).write.parquet(str(tmp_path / "rate_ticks.parquet"))
    # A file stream ignores files much older than the newest it has seen, but a backfill must not.
    for years, file in enumerate(tmp_path.glob("*/*.parquet")):
        os.utime(file, (0, 1e9 + years * 3.2e7))
    result_df = run_over_table(
        spark, str(tmp_path), "rate_ticks", make_job, deliveries=4
    )
    assert_same_rows(
        result_df.filter(col("file_name").contains(str(tmp_path))).drop("file_name"),
        ticks_df,
    )
    assert len(list(Path(jobs[0].checkpoint_path, "commits").glob("[0-9]"))) == 4


@pytest.mark.parametrize("output_mode", ["update", "complete"])
def test_window_counts_are_complete_after_every_trigger(tmp_path, inbox, output_mode):
    job = ticks.build_counts_job(
        inbox.stream, str(tmp_path / "job"), output_mode=output_mode
    )
    inbox.deliver((11, 9.999999, 10), (-13, 10, 10), (5, 7200, 7200))
    job.drain()
    assert_same_rows(
        job.read(), make_window_counts((0, 1, 1), (10, -3, 1), (7200, 5, 1))
    )
    inbox.deliver((11, 9.999999, 9000))
    job.drain()
    assert_same_rows(
        job.read(), make_window_counts((0, 1, 2), (10, -3, 1), (7200, 5, 1))
    )


def test_stop_is_idempotent_and_job_can_be_reset(spark, tmp_path, inbox):
    job = ticks.build_counts_job(inbox.stream, str(tmp_path / "job"))
    job.stop()
    inbox.deliver((1, 15, 15))
    with job.running("0 seconds") as query:
        query.processAllAvailable()
        with pytest.raises(RuntimeError, match="already running"):
            job.start()
    job.stop()
    assert not job.is_active
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)

    before_reset_df = job.read()
    job.start_afresh()
    wide_window_job = ticks.build_counts_job(
        inbox.stream, str(tmp_path / "job"), width="1 minute"
    )
    wide_window_job.drain()
    assert collect_rows(wide_window_job.read()) == [(at(), at(seconds=60), 1, 1)]
    assert collect_rows(before_reset_df) == make_window_counts((10, 1, 1))


def test_on_time_windows_are_emitted_once_and_evicted_from_state(
    spark, tmp_path, inbox
):
    def deliver_and_run(*rows):
        inbox.deliver(*rows)
        on_time = ticks.OnTimeCounts(inbox.stream, str(tmp_path / "job"))
        on_time.closed.drain()
        on_time.late.drain()
        return on_time

    future_tick = (4, 5000, 100)
    first_run = deliver_and_run(
        (1, 0, 1), (1, 0, 60), (2, 5, 66), (3, 100, 100), future_tick
    )
    assert_same_rows(first_run.closed.read(), make_window_counts((0, 1, 1)))
    assert_same_rows(
        first_run.open_windows(), make_window_counts((100, 3, 1), (5000, 4, 1))
    )

    tick_at_lateness_limit = (5, 40, 100)
    second_run = deliver_and_run(
        tick_at_lateness_limit,
        (3, 100, 160),
        (3, 101, 160),
        (1, 0, 170),
        (4, 5000, 400),
    )
    assert_same_rows(
        second_run.closed.read(), make_window_counts((0, 1, 1), (40, 5, 1), (100, 3, 2))
    )
    assert_same_rows(second_run.open_windows(), make_window_counts((5000, 4, 1)))
    assert_same_rows(second_run.late.read().select("tick_value"), [(1,), (2,)])
    state_df = (
        spark.read.format("statestore")
        .option("operatorId", 1)
        .load(second_run.closed.checkpoint_path)
    )
    assert state_df.count() == 1


def test_ticks_at_or_before_unix_epoch_are_counted(spark, tmp_path):
    timestamps = [
        dt.datetime(1970, 1, 1) + dt.timedelta(seconds=offset)
        for offset in (-500, -0.000001, 0, 500)
    ]
    write_parquet(
        tmp_path / "rate_ticks.parquet",
        "rate_ticks",
        [(7, ts, ts) for ts in timestamps],
    )
    assert_matches_sql(
        tick_queries.on_time_counts_stream(spark, str(tmp_path)),
        ON_TIME_COUNTS,
        str(tmp_path),
    )


def test_moving_sums_support_custom_window_and_slide_durations(spark):
    ticks_df = table(
        spark, "rate_ticks", [(17, at(seconds=0), at()), (-2, at(seconds=5), at())]
    )
    expected = [(-5, 1, 7), (0, 2, 5), (5, 1, -2)]
    assert_same_rows(
        moving_sums(ticks_df, "10 seconds", "5 seconds"),
        [
            (at(seconds=start), at(seconds=start + 10), *totals)
            for start, *totals in expected
        ],
    )


def test_live_ticks_are_counted_after_historical_ticks(spark, odd_dir):
    historical_counts = sorted(collect_rows(run_sql(WINDOW_COUNTS, odd_dir)))
    rows = collect_rows(tick_queries.live_counts_stream(spark, odd_dir))
    assert rows == sorted(rows)
    assert rows[: len(historical_counts)] == historical_counts
    live_values = sorted(
        value
        for _, _, value, count in rows[len(historical_counts) :]
        for _ in range(count)
    )
    assert len(live_values) >= ticks.TICKS_PER_SECOND
    assert live_values == sorted(i % 10 for i in range(len(live_values)))
    assert not spark.streams.active


def test_sales_files_are_appended_exactly_once_across_restarts(spark, tmp_path):
    def write_and_ingest(name, *lines):
        input_dir = write_files(
            tmp_path / "in", {name: "\n".join([SALES_HEADER, *lines])}
        )
        job = retail.build_ingest_job(spark, input_dir, str(tmp_path / "job"))
        job.drain()
        return job

    first_job = write_and_ingest(
        "ds=2025-03-01/a.csv",
        "1,1,Books,US,60,2,",
        "1,1,Books,US,60,2,",
        "," * 30_000,
        "1,2,Books,DE,60,2,",
    )
    # Simulate a crash after the batch is written but before it is committed to the checkpoint.
    for name in ("0", ".0.crc"):
        Path(first_job.checkpoint_path, "commits", name).unlink(missing_ok=True)
    resumed_job = write_and_ingest("ds=2025-03-02/a.csv", "1,3,Books,CA,70,1,")
    assert_same_rows(
        resumed_job.read().select("item_id", "revenue"),
        [(1, 120.0), (1, 120.0), (3, 70.0)],
    )


def test_deduplicate_locally_removes_duplicates_within_partition(spark):
    distinct_rows = [(1, NAN, "a"), (1, None, "a"), (1, 0.0, None), (1, 0.0, "")]
    df = literal_table(spark, distinct_rows, "a int, b double, c string").coalesce(1)
    duplicated_df = df.withColumn("copy", explode(sequence(lit(1), lit(500)))).drop(
        "copy"
    )
    assert_same_rows(deduplicate_locally(duplicated_df), distinct_rows)
