"""Streaming jobs that write windowed tick aggregates to tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, make_dt_interval

from tallyworks.functions.timestamps import to_instant, to_utc_time
from tallyworks.plans.ticks.windows import (
    MOVING_WIDTH,
    WINDOW_WIDTH,
    moving_sums,
    window_counts,
    with_window_bounds,
)
from tallyworks.streaming.dedupe import deduplicate_locally
from tallyworks.streaming.jobs import AppendJob, UpsertJob

TICKS_PER_SECOND = 5
GRACE_SECONDS = 60
_UNIX_EPOCH_ORDINAL = dt.date(1970, 1, 1).toordinal()


def read_live_ticks(
    spark: SparkSession, rows_per_second: int = TICKS_PER_SECOND
) -> DataFrame:
    """Read a tick stream from Spark's rate source, with `tick_value` counting up from 0."""
    rate_stream = spark.readStream.load(format="rate", rowsPerSecond=rows_per_second)
    event_time = to_utc_time(col("timestamp"))
    return rate_stream.select(
        col("value").alias("tick_value"),
        event_time.alias("ts"),
        event_time.alias("received_at"),
    )


def build_counts_job(
    ticks: DataFrame,
    folder: str,
    width: str = WINDOW_WIDTH,
    output_mode: str = "update",
) -> UpsertJob:
    """Build a job that maintains `window_counts` for all windows in a table.

    With no watermark, late ticks always count but state is unbounded. Use `OnTimeCounts` for long-running streams.
    """
    return UpsertJob(
        window_counts(ticks, width),
        folder,
        ["window_start", "value"],
        output_mode=output_mode,
    )


def moving_sum_job(
    ticks: DataFrame,
    folder: str,
    width: str = MOVING_WIDTH,
    advance: str = WINDOW_WIDTH,
) -> UpsertJob:
    """Build a job that maintains `moving_sums` for all windows in a table. Late ticks are never dropped."""
    return UpsertJob(moving_sums(ticks, width, advance), folder, ["window_start"])


class OnTimeCounts:
    """Window counts with bounded state. Ticks must be processed in arrival order.

    Rows that arrive more than `grace_seconds` after their event time go to the `late` job's table. The rest
    are deduplicated on (tick_value, ts) and counted. The `closed` job emits a window once it can no longer
    receive on-time ticks, and evicts it from state.
    """

    def __init__(
        self,
        ticks: DataFrame,
        folder: str,
        width: str = WINDOW_WIDTH,
        grace_seconds: int = GRACE_SECONDS,
    ):
        is_late = col("received_at") > col("ts") + make_dt_interval(
            secs=lit(grace_seconds)
        )
        # Spark's initial watermark is the Unix epoch, which would drop ticks at or before it. Shift timestamps
        # past the epoch inside the job, by a whole number of windows to preserve alignment.
        self._lead = expr(
            f"INTERVAL {width} * (INTERVAL {_UNIX_EPOCH_ORDINAL} DAYS DIV INTERVAL {width} + 1)"
        )

        def with_watermark(df: DataFrame, time_col: str) -> DataFrame:
            shifted = df.select(
                "tick_value", to_instant(col(time_col) + self._lead).alias("ts")
            )
            # Spark also drops a row that is exactly on the watermark, hence the extra second.
            return shifted.withWatermark("ts", f"{grace_seconds + 1} seconds")

        on_time = with_watermark(
            deduplicate_locally(ticks.filter(~is_late).select("tick_value", "ts")), "ts"
        )
        # A future-dated tick must not close earlier windows prematurely. Spark uses the minimum watermark
        # across inputs, so cap it with an arrival-time watermark on a branch whose rows are then discarded.
        arrival_watermark = with_watermark(ticks, "received_at").filter(
            col("ts").isNull()
        )
        counts = window_counts(on_time.union(arrival_watermark).dropDuplicates(), width)

        self.late = AppendJob(ticks.filter(is_late), f"{folder}/late")
        self.closed = AppendJob(self._with_true_bounds(counts), f"{folder}/closed")

    def open_windows(self) -> DataFrame:
        """Read the partial counts of open windows from the stopped job's state store."""
        state = self.closed.spark.read.format("statestore").load(
            self.closed.checkpoint_path
        )
        counts = state.select("key.*", "value.count").toDF("window", "value", "cnt")
        return self._with_true_bounds(with_window_bounds(counts))

    def read(self) -> DataFrame:
        """Return the counts for both closed and open windows."""
        return self.closed.read().unionByName(self.open_windows())

    def _with_true_bounds(self, counts: DataFrame) -> DataFrame:
        bound_cols = ("window_start", "window_end")
        return counts.withColumns(
            {name: to_utc_time(col(name)) - self._lead for name in bound_cols}
        )
