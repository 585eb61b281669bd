"""Apply NumPy code to a text column in size-bounded chunks, without splitting individual texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.operators.placement import with_column_evaluated_once
from tallyworks.sources.files import unique_name

CHUNK_BYTES = 1024 * 1024


def encode_utf8(text_col: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(text_col).cast("binary"), lit(b""))


def add_text_columns(
    docs: DataFrame,
    text_col: str,
    schema: str,
    chunk_fn: Callable[[list[bytes]], Sequence],
) -> DataFrame:
    """Add the columns in `schema`, replacing any existing columns with the same names.

    `chunk_fn` takes a chunk of UTF-8 texts and returns one array per output column. Each task gets its own copy
    of it. Only the text column leaves the JVM, and there is no shuffle. Working memory per task is a small multiple
    of CHUNK_BYTES or of the task's longest text.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))

    @arrow_udf(output_schema)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_chunks(batch):
                columns = [
                    pa.array(values, field.type)
                    for values, field in zip(chunk_fn(texts), fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    temp_col = unique_name("found")
    new_cols = {name: col(temp_col)[name] for name in output_schema.names}
    return (
        with_column_evaluated_once(
            docs, temp_col, process_batches(encode_utf8(text_col))
        )
        .withColumns(new_cols)
        .drop(temp_col)
    )


def iter_chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield consecutive chunks of texts. A chunk exceeds CHUNK_BYTES by at most the size of its last text."""
    chunk_ids = (
        lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // CHUNK_BYTES
    )
    _, starts, sizes = np.unique(chunk_ids, return_index=True, return_counts=True)
    for start, size in zip(starts, sizes, strict=True):
        yield to_list(texts.slice(start, size))


def iter_chunks_by_label(batch: pa.RecordBatch) -> Iterator[tuple[object, list[bytes]]]:
    """Group a batch of (label, text) rows by label and yield (label, chunk) pairs."""
    labels, texts = batch.columns
    for label in labels.unique():
        for chunk in iter_chunks(texts.filter(pc.equal(labels, label))):
            yield label.as_py(), chunk


def to_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list, several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each position, given the segment offsets."""
    return np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))


def build_struct_lists(
    bounds: np.ndarray, **fields: Sequence | np.ndarray
) -> pa.ListArray:
    """Build one list of structs per segment from the segment offsets and one flat array per field."""
    structs = pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), structs)
