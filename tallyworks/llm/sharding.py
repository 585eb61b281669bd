"""Size-balanced sharding using longest-processing-time (LPT) scheduling.

Groups of rows that must be co-located are sorted by descending size, and each is assigned to the least-loaded shard.
Groups of equal size are interchangeable, so the heap-based scheduler only needs the number of groups of each size.
Spark sorts and ranks the groups, then joins them with the scheduler's rank-to-shard assignments.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    desc,
    explode,
    greatest,
    length,
    lit,
    sequence,
    struct,
    xxhash64,
)

from tallyworks.llm.batches import encode_utf8
from tallyworks.operators.joins import salted_join
from tallyworks.operators.ranking import add_row_numbers
from tallyworks.sources.scratch import materialize

ROW_OVERHEAD_BYTES = 16
_MAX_RANKS_PER_ROW = 65_536
_ROWS_PER_BATCH = 10_000


def assign_shards(
    df: DataFrame, shards: int, group_col: str, size_col: str, order_col: str
) -> DataFrame:
    """Add a zero-based `shard` id and `slot`, a consecutive zero-based row number within each shard.

    Rows with the same `group_col` value get consecutive slots in one shard, ordered by `order_col`. Nulls form their
    own group. The largest shard is at most 4/3 of the optimum. Groups are identified by a 64-bit hash, and a
    collision only co-locates two groups. Size ties are broken by that hash, and load ties by the lower shard id.

    A null or negative size counts as 0. Duplicate rows each get a slot, and empty input gives empty output.
    Existing `shard` and `slot` columns are overwritten. All other columns are preserved and go through the shuffle,
    so pass narrow rows where possible.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    row_size = greatest(col(size_col).cast("bigint"), lit(0))
    keyed_df = materialize(
        df.select(struct("*"), xxhash64(group_col), row_size).toDF(
            "row", "group", "size"
        )
    )
    group_sizes = keyed_df.groupBy("group").agg(F.sum("size").alias("size"))
    ranked_groups = add_row_numbers(group_sizes, [desc("size"), col("group")], "turn")
    assignments = ranked_groups.join(
        _assign_ranks_to_shards(ranked_groups, shards), "turn"
    ).select("group", "shard")

    sort_keys = [col("shard"), col("group"), col("row")[order_col]]
    numbered_df = add_row_numbers(
        salted_join(keyed_df.drop("size"), assignments, ["group"], "inner"),
        sort_keys,
        "position",
    )
    shard_offsets = numbered_df.groupBy("shard").agg(F.min("position").alias("first"))
    slot = col("position") - col("first")
    row = col("row").withField("shard", col("shard")).withField("slot", slot)
    return (
        numbered_df.join(broadcast(shard_offsets), "shard")
        .select(row.alias("row"))
        .select("row.*")
    )


def shard_documents(
    docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Build a shard plan that co-locates identical texts, returning the key, `size`, `text_crc32`, `shard` and `slot`.

    A row's size is its text's UTF-8 byte length plus ROW_OVERHEAD_BYTES. Null text is treated as empty. Texts are
    read once and never shuffled, and other columns are ignored. See `assign_shards` for ties and duplicates.
    """
    text_bytes = encode_utf8(text)
    metadata_df = docs.select(
        key,
        (length(text_bytes).cast("bigint") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        xxhash64(text_bytes).alias("text_hash"),
    )
    return assign_shards(metadata_df, shards, "text_hash", "size", key).drop(
        "text_hash"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new path as Parquet, partitioned by shard.

    Files and rows are in slot order. The sort uses range partitioning, which splits a very large shard across tasks.
    """
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def allocate_groups(
    size_counts: Iterable[tuple[int, int]], shards: int
) -> Iterator[tuple[int, int]]:
    """Yield (shard, number of groups) allocations for (size, count) pairs sorted by descending size.

    All shards within one group's size of the minimum load receive a group before any receives a second, so full
    rounds are allocated in bulk until their loads reach that of the next shard in the heap.
    """
    heap = [(0, shard) for shard in range(shards)]
    for size, count in size_counts:
        while count:
            least_loaded = [heapq.heappop(heap)]
            while (
                heap
                and len(least_loaded) < count
                and heap[0][0] < least_loaded[0][0] + size
            ):
                least_loaded.append(heapq.heappop(heap))
            groups_per_shard = count // len(least_loaded)
            if heap and size:
                groups_per_shard = min(
                    groups_per_shard,
                    max(1, -((least_loaded[-1][0] - heap[0][0]) // size)),
                )
            for load, shard in least_loaded:
                heapq.heappush(heap, (load + groups_per_shard * size, shard))
                yield shard, groups_per_shard
            count -= groups_per_shard * len(least_loaded)


def _assign_ranks_to_shards(ranked_groups: DataFrame, shards: int) -> DataFrame:
    """Map each one-based group rank (the `turn` column) to a shard.

    A single task streams the distinct sizes through the scheduler. For a total size of B there are at most
    sqrt(2 * B) distinct sizes, and the task keeps only the heap in memory.
    """
    size_counts = (
        ranked_groups.groupBy("size")
        .count()
        .repartition(1)
        .sortWithinPartitions(desc("size"))
    )
    rank_ranges = size_counts.mapInArrow(
        partial(_allocate_batches, shards), "first bigint, last bigint, shard bigint"
    )
    num_partitions = int(
        ranked_groups.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    rank = explode(sequence("first", "last")).alias("turn")
    return rank_ranges.repartition(num_partitions, "first").select(
        rank, col("shard").cast("int")
    )


def _allocate_batches(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    size_counts = (
        (row["size"], row["count"]) for batch in batches for row in batch.to_pylist()
    )
    rank_ranges = _iter_rank_ranges(allocate_groups(size_counts, shards))
    while rows := list(islice(rank_ranges, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows)


def _iter_rank_ranges(
    allocations: Iterator[tuple[int, int]],
) -> Iterator[dict[str, int]]:
    next_rank = 1
    for shard, count in allocations:
        end = next_rank + count
        for first in range(next_rank, end, _MAX_RANKS_PER_ROW):
            yield {
                "first": first,
                "last": min(first + _MAX_RANKS_PER_ROW, end) - 1,
                "shard": shard,
            }
        next_rank = end
