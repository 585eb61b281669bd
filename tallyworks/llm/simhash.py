"""Near-duplicate detection using SimHash with pivot-based pruning.

Fingerprints are deduplicated first. Each task then computes the Hamming distances from its fingerprints to a set of
reference fingerprints, the pivots. By the triangle inequality, a pair can be pruned without a direct comparison if
its distances to any pivot differ by more than the threshold. Remaining pairs are verified by exact Hamming distance.

To bucket fingerprints for comparison, the 64 bits are split into blocks. Two fingerprints within distance d differ
in at most d blocks, so they share at least one bucket and no matching pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from tallyworks.llm.batches import add_text_columns, lengths_to_offsets
from tallyworks.llm.components import connected_components, merge_roots
from tallyworks.operators.joins import lookup_join, salted_join
from tallyworks.operators.ranking import top_n_rows
from tallyworks.sources.scratch import materialize

BITS = 64
HASH_SEED = 42
# Rows of a Hadamard matrix. Any two differ in half their bits, so their distances are uncorrelated.
PIVOTS = np.array(
    [
        sum((row & bit).bit_count() % 2 << bit for bit in range(BITS))
        for row in range(1, BITS, 2)
    ],
    "u8",
)

_TARGET_BUCKET_ROWS = 256
_PAIRS_PER_BATCH = 250_000
_SHINGLES_PER_BATCH = 65_535


@dataclass(frozen=True)
class SimHashConfig:
    """Configuration for SimHash near-duplicate detection.

    `shingle_words` is the shingle size in words, and `max_distance` is the maximum Hamming distance for a match.
    A bucket with more than `slice_rows` fingerprints is split into slices of about that size, and each pair of
    slices is compared separately. Slicing affects only performance, never the result.
    """

    shingle_words: int = 4
    max_distance: int = 4
    slice_rows: int = 2048


def with_fingerprints(
    docs: DataFrame, shingle_words: int = 4, text: str = "text"
) -> DataFrame:
    """Add a bigint SimHash `fingerprint`, with each bit set if it is set in over half of the shingles' XXH64 hashes.

    The full text is used. ASCII letters are lowercased, words are split on ASCII whitespace, and repeated shingles
    count each time. A text shorter than `shingle_words` words forms a single shingle. A text that is null or has no
    words gets fingerprint 0.
    """
    return add_text_columns(
        docs, text, "fingerprint bigint", partial(_compute_fingerprints, shingle_words)
    )


def near_duplicate_groups(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's key, `fingerprint` and `component_id`, the minimum key in its connected component.

    Null and empty texts are matched like any others. Duplicate rows are kept, and sharing a key does not connect
    rows. Null keys are ignored when taking the minimum, so `component_id` is null only if all keys in the group are
    null. Empty input gives empty output, and other columns are ignored.
    """
    return _build_duplicate_groups(docs, config, key, text).select(
        col("key").alias(key), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate each of the `near_duplicate_groups` to one row with the minimum key, preserving all columns.

    Ties on the key are broken by the smallest text. Texts are shuffled only if there are too many dropped keys to
    broadcast.
    """
    groups = _build_duplicate_groups(docs, config, key, text).withColumn(
        "leads", col("key").eqNullSafe(col("component_id"))
    )
    key_stats = groups.groupBy("key").agg(
        count("*").alias("rows"), bool_or("leads").alias("leads")
    )
    excluded_keys = materialize(key_stats.filter("rows > 1 OR NOT leads"))
    keyed_df = docs.select(col(key).alias("key"), struct("*").alias("row"))
    deduplicated_df = lookup_join(
        keyed_df, excluded_keys.select("key"), ["key"], "left_anti"
    ).select("row")

    ambiguous_keys = excluded_keys.filter("leads").select("key")
    if not ambiguous_keys.isEmpty():
        # These keys are not unique, so recompute fingerprints to join each row back to its group.
        ambiguous_df = lookup_join(
            keyed_df, ambiguous_keys, ["key"], "left_semi"
        ).withColumn("text", col("row")[text])
        representatives = materialize(
            groups.filter("leads").select("key", "fingerprint", "root").distinct()
        )
        fingerprinted_df = with_fingerprints(ambiguous_df, config.shingle_words)
        candidates_df = lookup_join(
            fingerprinted_df, representatives, ["key", "fingerprint"], "inner"
        )
        canonical_df = top_n_rows(
            candidates_df, [col("text"), to_json("row")], 1, within=["root"]
        )
        deduplicated_df = deduplicated_df.union(canonical_df.select("row"))
    return deduplicated_df.select("row.*")


def link_similar_fingerprints(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return `fingerprint` edges that form the same connected components as all pairs within the maximum distance.

    Each task emits a spanning forest of its matches, so the output scales with the number of fingerprints rather
    than the number of pairs.
    """
    distinct_df = materialize(fingerprints.select("fingerprint").distinct())
    masks = bucket_masks(distinct_df.count(), config.max_distance)
    masked_df = distinct_df.select(
        "fingerprint", explode(lit(masks).cast("array<bigint>")).alias("mask")
    )
    bucket = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
    bucketed_df = masked_df.select("fingerprint", bucket.alias("bucket"))

    slice_counts = bucketed_df.groupBy("bucket").agg(
        ceil(count("*") / config.slice_rows).alias("slices")
    )
    sliced_df = lookup_join(
        bucketed_df, materialize(slice_counts.filter("slices > 1")), ["bucket"]
    ).fillna({"slices": 1})
    slice_id = pmod(xxhash64("fingerprint"), "slices")
    other_slice_id = col("other")
    replicated_df = sliced_df.withColumn(
        "other", explode(sequence(lit(0), col("slices") - 1))
    )
    cell_id = xxhash64(
        "bucket", least(slice_id, other_slice_id), greatest(slice_id, other_slice_id)
    )
    cells_df = replicated_df.select(cell_id.alias("cell"), "fingerprint")
    find_edges = partial(_link_cells, config.max_distance)
    return (
        cells_df.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(find_edges, "left bigint, right bigint")
    )


def bucket_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within `max_distance` are equal under at least one.

    Larger inputs use more and wider masks to keep the typical bucket small.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"the distance must be from 0 to {BITS - 1}")
    num_blocks = max_distance + 1
    while num_blocks < BITS and num_fingerprints > _TARGET_BUCKET_ROWS * 2 ** (
        BITS * (num_blocks - max_distance) / num_blocks
    ):
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, BITS, num_blocks))
        for block in range(num_blocks)
    ]
    return (
        np.array(
            [
                sum(subset)
                for subset in combinations(block_masks, num_blocks - max_distance)
            ],
            "u8",
        )
        .view("i8")
        .tolist()
    )


def iter_candidate_pairs(
    cell_ids: np.ndarray, fingerprints: np.ndarray, limit: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs that share a cell and whose distances to every pivot differ by at most `limit`.

    Rows are sorted by distance to the first pivot, so the pairs that it prunes are never generated.
    """
    distance_table = np.bitwise_count(PIVOTS[:, None] ^ fingerprints).view(np.int8)
    sort_keys = (
        np.unique(cell_ids, return_inverse=True)[1] * 4 * BITS + distance_table[0]
    )
    order = np.argsort(sort_keys)
    sort_keys = sort_keys[order]
    distance_table = distance_table.take(order, axis=1)
    row_indices = np.arange(len(order))
    pair_counts = (
        np.searchsorted(sort_keys, sort_keys + limit, "right") - row_indices - 1
    )
    for batch in np.split(
        row_indices,
        np.flatnonzero(np.diff(np.cumsum(pair_counts) // _PAIRS_PER_BATCH)) + 1,
    ):
        left = np.repeat(batch, pair_counts[batch])
        right = (
            left
            + 1
            + np.arange(len(left))
            - np.repeat(lengths_to_offsets(pair_counts[batch])[:-1], pair_counts[batch])
        )
        for distances in distance_table[1:]:
            candidate_indices = np.flatnonzero(
                np.abs(distances.take(left) - distances.take(right)) <= limit
            )
            left = left.take(candidate_indices)
            right = right.take(candidate_indices)
        yield order[left], order[right]


def _build_duplicate_groups(
    docs: DataFrame, config: SimHashConfig, key: str, text: str
) -> DataFrame:
    """Return each row's `key`, `fingerprint`, `root` (the minimum fingerprint in its group) and `component_id`."""
    texts = docs.select(col(key).alias("key"), col(text).alias("text"))
    fingerprints = materialize(
        with_fingerprints(texts, config.shingle_words).drop("text")
    )
    roots = connected_components(link_similar_fingerprints(fingerprints, config)).toDF(
        "fingerprint", "root"
    )
    joined_df = salted_join(fingerprints, roots, ["fingerprint"]).withColumn(
        "root", coalesce("root", "fingerprint")
    )
    members = materialize(joined_df)
    return salted_join(
        members,
        members.groupBy("root").agg(F.min("key").alias("component_id")),
        ["root"],
    )


def _compute_fingerprints(shingle_words: int, texts: list[bytes]) -> tuple[np.ndarray]:
    bit_matrix = np.zeros((len(texts), BITS), bool)
    for fingerprint_bits, text in zip(bit_matrix, texts, strict=True):
        words = text.lower().split()
        shingles = zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_words, len(words)))
            ),
            strict=False,
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
            "<u8",
        )
        bit_counts = np.zeros(BITS, np.int64)
        for offset in range(0, len(hashes), _SHINGLES_PER_BATCH):
            bits = np.unpackbits(
                hashes[offset : offset + _SHINGLES_PER_BATCH].view(np.uint8),
                bitorder="little",
            )
            bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
        fingerprint_bits[:] = 2 * bit_counts > len(hashes)
    return (np.packbits(bit_matrix, bitorder="little").view("<i8"),)


def _link_cells(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for cell_ids, signed_fingerprints in _rebatch_by_cell(batches):
        fingerprints = signed_fingerprints.view(np.uint64)
        nodes, node_ids = np.unique(signed_fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        for left, right in iter_candidate_pairs(cell_ids, fingerprints, limit):
            is_match = (
                np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= limit
            )
            roots = merge_roots(
                roots, node_ids[left[is_match]], node_ids[right[is_match]]
            )
        non_root_ids = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            {"left": nodes[non_root_ids], "right": nodes[roots[non_root_ids]]}
        )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch (cell, fingerprint) rows, already sorted by cell, so that no cell is split across batches."""
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        complete_cells, pending = np.hsplit(
            rows, [np.searchsorted(rows[0], rows[0, -1])]
        )
        yield complete_cells
    yield pending
