"""Read and write token ids as ORC files sorted by document id.

Each row holds one document's token ids. ORC run-length encodes the integers in stripes, which tasks read
independently. Every stripe has a row index with min/max statistics and a Bloom filter on the document ids of each
row group, so a selective read skips irrelevant files, stripes and row groups.

A token store has two directories: `tokens`, and `parts`, which holds the starting token offset of each partition.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, col

from tallyworks.llm.batches import lengths_to_offsets, iter_chunks, encode_utf8
from tallyworks.llm.token_ids import Vocabulary
from tallyworks.sources.tables import literal_table

_TOKENS_SCHEMA = (
    "doc_id bigint, part int, offset bigint, n_tokens bigint, ids array<int>"
)
_PARTS_SCHEMA = "part int, part_start bigint"


@dataclass(frozen=True)
class OrcLayout:
    """ORC settings that control the granularity of input splits and data skipping."""

    stripe_bytes: int = 16 * 1024 * 1024
    rows_per_index_entry: int = 1000
    bloom_false_positives: float = 0.01

    def options(self) -> dict[str, object]:
        """Return the ORC writer options. Format 0.12 enables version 2 of integer run-length encoding (RLEv2)."""
        return {
            "compression": "zstd",
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.rows_per_index_entry,
            "orc.create.index": "true",
            "orc.row.index.stride": self.rows_per_index_entry,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    layout: OrcLayout = OrcLayout(),
    key: str = "doc_id",
    text: str = "text",
) -> None:
    """Tokenize each text in full, append the end id, and write a token store to a new path in ascending key order.

    A null or empty text produces only the end id. Null keys sort first, ties are broken by text, and duplicate
    rows are preserved. Empty input produces an empty store. Other columns are ignored.
    `parts` is written last, so a partially written store cannot be read.
    """
    spark = docs.sparkSession
    # Sort before tokenizing: texts are smaller than their token ids, and range partitioning samples its input.
    texts = docs.select(col(key).cast("bigint"), encode_utf8(text)).toDF(
        "doc_id", "text"
    )
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    encode = partial(_encode_part, vocabulary.encoder(spark), vocabulary.end_id)
    sorted_texts.mapInArrow(encode, _TOKENS_SCHEMA).write.options(
        **layout.options()
    ).orc(f"{path}/tokens")

    # Collects only one row per shuffle partition, regardless of corpus size.
    sizes = sorted(
        spark.read.schema(_TOKENS_SCHEMA)
        .orc(f"{path}/tokens")
        .groupBy("part")
        .sum("n_tokens")
        .collect()
    )
    start_offsets = lengths_to_offsets([size for _, size in sizes])[:-1].tolist()
    parts = literal_table(
        spark,
        zip([part for part, _ in sizes], start_offsets, strict=True),
        _PARTS_SCHEMA,
    )
    parts.coalesce(1).write.orc(f"{path}/parts")


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read `doc_id`, `start`, `n_tokens` and `ids` from a token store, optionally filtered to `doc_ids`.

    `start` is the document's global token offset. The read needs no shuffle, and any filter on
    `doc_id` is pushed down to the indexes and Bloom filters.
    """
    tokens = spark.read.schema(_TOKENS_SCHEMA).orc(f"{path}/tokens")
    if doc_ids is not None:
        tokens = tokens.filter(col("doc_id").isin(list(doc_ids)))
    parts = broadcast(spark.read.schema(_PARTS_SCHEMA).orc(f"{path}/parts"))
    start = (col("part_start") + col("offset")).alias("start")
    return tokens.join(parts, "part", "left").select("doc_id", start, "n_tokens", "ids")


def ids_crc32(ids: str) -> Column:
    """Compute the CRC-32 of an array of token ids encoded as little-endian unsigned 32-bit integers."""

    @arrow_udf("bigint")
    def checksums(id_lists: pa.Array) -> pa.Array:
        values = id_lists.values.to_numpy().astype("<i4", copy=False)
        return pa.array(
            [zlib.crc32(values[a:b]) for a, b in pairwise(id_lists.offsets.to_numpy())],
            pa.int64(),
        )

    return checksums(ids)


def _encode_part(
    encode: Callable[[list[bytes]], pa.ListArray],
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenize one sorted partition, tracking each row's token offset within it."""
    partition_id = pa.scalar(TaskContext.get().partitionId(), pa.int32())
    tokens_written = 0
    for batch in batches:
        doc_ids = batch["doc_id"]
        for texts in iter_chunks(batch["text"]):
            encoded = encode(texts)
            lengths = encoded.value_lengths().to_numpy().astype(np.int64) + 1
            offsets = lengths_to_offsets(lengths)
            terminated_ids = np.insert(
                encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], end_id
            )
            columns = {
                "doc_id": doc_ids[: len(texts)],
                "part": pa.repeat(partition_id, len(texts)),
                "offset": tokens_written + offsets[:-1],
                "n_tokens": lengths,
                "ids": pa.ListArray.from_arrays(
                    pa.array(offsets, pa.int32()), terminated_ids
                ),
            }
            yield pa.record_batch(columns)
            doc_ids = doc_ids[len(texts) :]
            tokens_written = tokens_written + offsets[-1]
