import heapq
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallyworks.llm.sharding import (
    assign_shards,
    allocate_groups,
    shard_documents,
    write_shards,
)
from tallyworks.sources.tables import literal_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose


def reference_shard_counts(sizes: list[int], num_shards: int) -> Counter:
    """Count groups per (shard, size) using longest-processing-time-first (LPT) scheduling."""
    heap = [(0, shard) for shard in range(num_shards)]
    counts = Counter()
    for size in sorted(sizes, reverse=True):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        counts[shard, size] += 1
    return counts


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.dictionaries(
        st.integers(0, 12) | st.integers(0, 500), st.integers(1, 60), max_size=8
    ),
    st.integers(1, 7),
)
def test_bulk_allocation_matches_lpt_schedule(counts, shards):
    sizes = sorted(Counter(counts).elements(), reverse=True)
    assignments = [
        shard
        for shard, count in allocate_groups(
            sorted(counts.items(), reverse=True), shards
        )
        for _ in range(count)
    ]
    assert Counter(zip(assignments, sizes, strict=True)) == reference_shard_counts(
        sizes, shards
    )


def test_allocates_a_trillion_equal_size_groups_in_few_steps():
    assert len(list(allocate_groups([(10**9, 1), (7, 10**12)], 40))) < 200


def test_sharding_follows_lpt_schedule_and_colocates_duplicate_texts(spark):
    texts = [*EDGE_CASE_TEXTS, *(prose(n % 50) for n in range(120)), *["hot"] * 70]
    ids = [None, 1, 1, *range(3, len(texts))]
    docs = documents(spark, texts, ids).withColumns(
        {name: lit("mine") for name in ("size", "shard", "text_hash")}
    )
    rows = shard_documents(docs, 5).collect()

    contents = [(text or "").encode() for text in texts]
    expected = [
        (doc_id, len(content) + 16, zlib.crc32(content))
        for doc_id, content in zip(ids, contents, strict=True)
    ]
    assert Counter(row[:3] for row in rows) == Counter(expected)
    group_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        group_sizes[row.shard, row.text_crc32] += row["size"]
        slots_by_shard[row.shard].append(row.slot)
    assert len(group_sizes) == len(set(contents))
    assert Counter(
        (shard, size) for (shard, _), size in group_sizes.items()
    ) == reference_shard_counts(list(group_sizes.values()), 5)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert Counter(shard_documents(docs.repartition(3), 5).collect()) == Counter(rows)


def test_shards_are_written_in_slot_order_with_all_columns(spark, tmp_path):
    rows = [
        (n, [None, "a", "b", "c"][n % 4], [None, -5, 3][n % 3], "mine")
        for n in range(24)
    ]
    df = literal_table(
        spark, rows + rows[:2], "n int, group string, size int, _slice string"
    )
    write_shards(assign_shards(df, 2, "group", "size", "n"), str(tmp_path / "shards"))
    shard_tables = [
        pq.read_table(tmp_path / "shards" / f"shard={shard}") for shard in range(2)
    ]
    assert all(
        shard["slot"].to_pylist() == list(range(len(shard))) for shard in shard_tables
    )
    assert not set(shard_tables[0]["group"].to_pylist()) & set(
        shard_tables[1]["group"].to_pylist()
    )
    assert [
        value for shard in shard_tables for value in shard["_slice"].to_pylist()
    ] == ["mine"] * 26


def test_empty_input_returns_no_rows_and_zero_shards_raises(spark):
    assert shard_documents(documents(spark, []), 3).collect() == []
    with pytest.raises(ValueError):
        shard_documents(documents(spark, ["a"]), 0)
