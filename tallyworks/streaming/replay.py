"""Replay a stored table to streaming jobs as batches of files, for example to run a backfill.

`run_over_table` streams a table in place without copying it. `StreamReplay` stages one copy of the table, for jobs
that need their input in a specific order or format.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, pmod, unix_micros, xxhash64

from tallyworks.functions.timestamps import to_instant
from tallyworks.sources.files import Location
from tallyworks.sources.lines import write_line_files
from tallyworks.sources.scratch import scratch_folder, scratch_path
from tallyworks.sources.tables import stream_table, table_path
from tallyworks.streaming.jobs import StreamJob

DEFAULT_NUM_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000
_BATCH_COLUMN = "delivery"


def run_over_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    job_factory: Callable[[DataFrame, str], StreamJob],
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream all files of an input table through the job built by `job_factory(stream, path)` and return its output.

    Files are split evenly across `deliveries` micro-batches, so a table with too few files produces fewer batches.
    """
    num_files = max(
        1, Location(spark, table_path(data_dir, table_name)).count("*.parquet")
    )
    files_per_batch = min(math.ceil(num_files / deliveries), MAX_FILES_PER_BATCH)
    stream_df = stream_table(
        spark, data_dir, table_name, maxFilesPerTrigger=files_per_batch
    )
    job = job_factory(stream_df, scratch_path(spark, f"{table_name}-stream"))
    job.drain()
    return job.read()


def assign_batches_by_time(
    rows: DataFrame, time_column: str, deliveries: int = DEFAULT_NUM_BATCHES
) -> Column:
    """Return a batch ID that splits the range of a `timestamp_ntz` column into equal intervals, oldest first."""
    micros = unix_micros(to_instant(col(time_column)))
    min_micros, max_micros = (
        value or 0 for value in rows.agg(F.min(micros), F.max(micros)).first()
    )
    return floor((micros - min_micros) / (max_micros - min_micros + 1) * deliveries)


class StreamReplay:
    """Holds staged batches until `feed` moves them into `inbox`, the streaming source directory."""

    def __init__(self, rows: DataFrame, base_dir: Location):
        self.inbox = base_dir / "inbox"
        self.waiting = base_dir / "waiting"
        self._rows = rows
        self.inbox.make_folder()

    @property
    def stream(self) -> DataFrame:
        """A streaming DataFrame over the Parquet files in `inbox`, with the source table's schema."""
        reader = self._rows.sparkSession.readStream.schema(self._rows.schema)
        return reader.option("recursiveFileLookup", "true").parquet(self.inbox.path)

    def deliver_next(self) -> bool:
        """Move the staged batch with the lowest ID into `inbox`. Return False if none remain."""
        ids = [int(name.partition("=")[2]) for name in self.waiting.names()]
        if ids:
            (self.waiting / f"{_BATCH_COLUMN}={min(ids)}").move_to(
                self.inbox / f"{_BATCH_COLUMN}-{min(ids)}"
            )
        return bool(ids)

    def feed(self, *jobs: StreamJob) -> None:
        """Resume the jobs from their checkpoints and process all staged batches in order, one at a time."""
        with ExitStack() as stack:
            queries = [
                stack.enter_context(job.running(trigger_interval="0 seconds"))
                for job in jobs
            ]
            while self.deliver_next():
                for query in queries:
                    query.processAllAvailable()


@contextmanager
def replay_table(rows: DataFrame, delivery: Column) -> Iterator[StreamReplay]:
    """Stage the rows in one parallel write, partitioned by the integer batch ID expression `delivery`.

    An empty table produces one empty batch, so the jobs still create their output.
    """
    with scratch_folder(rows.sparkSession, "replay") as temp_dir:
        replay = StreamReplay(rows, temp_dir)
        rows.withColumn(_BATCH_COLUMN, delivery).write.partitionBy(
            _BATCH_COLUMN
        ).parquet(replay.waiting.path)
        if not replay.waiting.names():
            rows.write.parquet((replay.waiting / f"{_BATCH_COLUMN}=0").path)
        yield replay


@contextmanager
def replay_files(
    lines: DataFrame, deliveries: int = DEFAULT_NUM_BATCHES
) -> Iterator[StreamReplay]:
    """Stage a DataFrame of lines as CRLF text files, assigning each whole file to a batch by hashing its name."""
    with scratch_folder(lines.sparkSession, "replay") as temp_dir:
        replay = StreamReplay(lines, temp_dir)
        write_line_files(
            lines,
            replay.waiting.path,
            **{_BATCH_COLUMN: pmod(xxhash64("file_name"), deliveries)},
        )
        if not replay.waiting.names():
            (replay.waiting / f"{_BATCH_COLUMN}=0" / "empty.txt").touch()
        yield replay
