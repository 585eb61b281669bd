"""Streaming jobs that manage their own checkpoint and output, so they can be stopped and resumed.

    <folder>/run-<n>/checkpoint   offsets and state
    <folder>/run-<n>/table        output table

A job resumes the latest run in its folder. Restarting from scratch creates a new run and keeps the previous ones.
"""

from __future__ import annotations

import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyworks.session import fallback_settings, is_single_machine
from tallyworks.sources.files import Location
from tallyworks.sources.layers import Bucketed
from tallyworks.sources.versioned import VersionedTable

DEFAULT_TRIGGER_INTERVAL = "10 seconds"
_POLL_SECONDS = 0.02

# Use RocksDB because state can outgrow the heap. With changelog checkpointing, each trigger uploads only its changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a local file system, Spark's default checkpoint file manager spawns several processes per file.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


class StreamJob(ABC):
    """Base class that manages the streaming query lifecycle. Subclasses define how output is written and read."""

    def __init__(self, rows: DataFrame, base_path: str):
        self.rows = rows
        self.spark = rows.sparkSession
        self._folder = Location(self.spark, base_path)
        run_ids = [
            int(name.removeprefix("run-"))
            for name in self._folder.names()
            if name.startswith("run-")
        ]
        self._run = max(run_ids, default=0)
        self._query: StreamingQuery | None = None

    @property
    def checkpoint_path(self) -> str:
        return (self._run_folder / "checkpoint").path

    @property
    def table_path(self) -> str:
        return (self._run_folder / "table").path

    @property
    def is_active(self) -> bool:
        return self._query is not None and self._query.isActive

    def start(self, trigger_interval: str = DEFAULT_TRIGGER_INTERVAL) -> StreamingQuery:
        """Run the query in the background until stopped, resuming from the checkpoint."""
        return self._launch(processingTime=trigger_interval)

    @contextmanager
    def running(
        self, trigger_interval: str = DEFAULT_TRIGGER_INTERVAL
    ) -> Iterator[StreamingQuery]:
        """Start the query on entering a `with` block and stop it on exit."""
        query = self.start(trigger_interval)
        try:
            yield query
        finally:
            self.stop()

    def drain(self) -> None:
        """Resume from the checkpoint, process all available data, then stop."""
        self._launch(availableNow=True).awaitTermination()

    def run_triggers(
        self, num_batches: int, trigger_interval: str = DEFAULT_TRIGGER_INTERVAL
    ) -> None:
        """Consume an unbounded source until `num_batches` non-empty micro-batches have completed, then stop."""
        batch_ids = set()
        with self.running(trigger_interval) as query:
            while len(batch_ids) < num_batches and not query.awaitTermination(
                _POLL_SECONDS
            ):
                batch_ids.update(
                    progress.batchId
                    for progress in query.recentProgress
                    if progress.numInputRows
                )

    def stop(self, grace_seconds: float = 60) -> None:
        """Stop after the current micro-batch. A batch that exceeds the grace period is retried on the next start."""
        if not self.is_active:
            return
        query = self._query
        deadline = time.monotonic() + grace_seconds
        last_batch_id = _get_last_batch_id(query)
        while (
            _is_busy(query)
            and _get_last_batch_id(query) == last_batch_id
            and time.monotonic() < deadline
        ):
            time.sleep(_POLL_SECONDS)
        query.stop()

    def start_afresh(self) -> None:
        """Stop the query and create a new run, so the next start ignores previous checkpoints and output."""
        self.stop()
        self._run += 1
        self._run_folder.make_folder()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output written so far as a static DataFrame."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Return a stream writer configured with the sink and output mode."""

    @property
    def _run_folder(self) -> Location:
        return self._folder / f"run-{self._run}"

    def _launch(self, **trigger_options) -> StreamingQuery:
        if self.is_active:
            raise RuntimeError("the job is already running")
        writer = (
            self._writer()
            .option("checkpointLocation", self.checkpoint_path)
            .trigger(**trigger_options)
        )
        with fallback_settings(self.spark, self._settings()):
            self._query = writer.start()
        return self._query

    def _settings(self) -> dict[str, str]:
        settings = dict(STATE_SETTINGS)
        if is_single_machine(self.spark):
            # Each shuffle partition has its own state store, so the default of 200 is excessive on one machine.
            settings["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
            if self._folder.qualified().startswith("file:"):
                settings |= _LOCAL_DISK_SETTINGS
        return settings


class AppendJob(StreamJob):
    """Appends each row to a Parquet table exactly once."""

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.rows.schema).parquet(self.table_path)

    def _writer(self) -> DataStreamWriter:
        return (
            self.rows.writeStream.outputMode("append")
            .format("parquet")
            .option("path", self.table_path)
        )


class UpsertJob(StreamJob):
    """Upserts a streaming aggregation into a versioned table on `key_columns`, writing one version per trigger.

    The table holds the full result after every trigger. In `update` mode a trigger writes only the updated keys
    without reading existing rows; in `complete` mode it overwrites the table. `finish` is a final transformation
    that requires a static DataFrame. A new run's table is seeded with `initial`, if given, and uses `layout`.
    """

    def __init__(
        self,
        rows: DataFrame,
        base_path: str,
        key_columns: Sequence[str],
        finish: Callable[[DataFrame], DataFrame] | None = None,
        initial: DataFrame | None = None,
        output_mode: str = "update",
        layout: Bucketed | None = None,
    ):
        super().__init__(rows, base_path)
        self._keys = key_columns
        self._finish = finish
        self._initial = initial
        self._output_mode = output_mode
        self._layout = layout

    @property
    def table(self) -> VersionedTable:
        return VersionedTable(
            self.spark, self.table_path, self._keys, layout=self._layout
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _writer(self) -> DataStreamWriter:
        table = self.table
        if self._initial is not None and not table.versions():
            table.overwrite(self._initial)
        return self.rows.writeStream.outputMode(self._output_mode).foreachBatch(
            partial(self._write_batch, table)
        )

    def _write_batch(
        self, table: VersionedTable, batch_df: DataFrame, batch_id: int
    ) -> None:
        if table.last_batch_no() == batch_id:
            # This batch was written but not committed to the checkpoint. Rerun it only to rebuild its state.
            batch_df.write.format("noop").mode("append").save()
            return
        output_df = self._finish(batch_df) if self._finish else batch_df
        if self._output_mode == "complete" or not table.versions():
            table.overwrite(output_df, batch_id)
        else:
            table.put(output_df, batch_id)


def _is_busy(query: StreamingQuery) -> bool:
    status = query.status
    return query.isActive and status["isTriggerActive"] and status["isDataAvailable"]


def _get_last_batch_id(query: StreamingQuery) -> int | None:
    progress = query.lastProgress
    return None if progress is None else progress.batchId
