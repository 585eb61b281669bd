"""Deduplication of redelivered records in a stream."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_by_key(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by key, however late duplicates arrive. Keeps one state entry per key indefinitely."""
    return deduplicate_locally(stream_df).dropDuplicates(list(keys))


def deduplicate_locally(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle. Nested columns are not supported.

    Streaming `dropDuplicates` has no map-side deduplication, so it shuffles every copy of a row to the same task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)
