"""Detect and remove benchmark contamination in training text.

Normalised benchmark items are indexed in a generalised suffix automaton. Each task streams its documents' words
through the automaton and tracks the longest match at every word. A match is a hit once it reaches the length
threshold, or covers enough of a shorter item. Normalisation lower-cases A to Z and splits on non-alphanumeric
ASCII characters.

Tasks build one automaton per size-bounded benchmark partition and store its arrays in shared scratch space.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    greatest,
    lit,
    octet_length,
    pmod,
    sha2,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyworks.llm.batches import (
    add_text_columns,
    lengths_to_offsets,
    to_list,
    encode_utf8,
)
from tallyworks.llm.spans import covered_length, replace_spans
from tallyworks.llm.suffix_automaton import SuffixAutomaton
from tallyworks.llm.words import PackedTexts, WordSpans
from tallyworks.operators.joins import lookup_join
from tallyworks.sources.files import Location, unique_name
from tallyworks.sources.scratch import materialize, scratch_path

# Replaces a removed passage. The ellipsis is tokenized as a word, so the surrounding text cannot form a new match.
REDACTION_MARKER = "[…]"

_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_UNKNOWN_WORD = -1
_MATCHES_SCHEMA = (
    "n_words bigint, longest_match int, items array<string>, "
    "passages array<struct<start: int, end: int, start_word: int, end_word: int>>"
)
_INDEX_SCHEMA = pa.schema(
    {
        "part": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "words": pa.list_(pa.binary()),
        "shortest": pa.int32(),
        "arrays": pa.map_(pa.string(), pa.binary()),
    }
)
# Number of hash buckets used to compute the benchmark's cumulative size, so no single task processes all items.
_SIZE_BUCKETS = 256


@dataclass(frozen=True)
class ContaminationLimits:
    """Match thresholds and the benchmark size limit per automaton.

    A match is a hit for an item if it reaches `match_words` words, or `item_coverage` of that item's words. A
    benchmark larger than `automaton_bytes` is matched in multiple passes over the documents, with the same result.
    """

    match_words: int = 10
    item_coverage: float = 1.0
    automaton_bytes: int = 4 * 1024 * 1024

    def words_for(self, item_word_count: int) -> int:
        """Return the minimum match length, in words, for an item of the given length."""
        return max(
            1, min(self.match_words, math.ceil(self.item_coverage * item_word_count))
        )


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    limits: ContaminationLimits = ContaminationLimits(),
    text_col: str = "text",
) -> DataFrame:
    """Add columns describing each document's overlap with the benchmark, a table of `item_id` and `text`.

    - `n_words` and `n_hit`: the total word count and the number of words covered by a hit
    - `longest_match`: the length in words of the longest match that produces a hit, or 0 if there is none
    - `items`: the distinct ids of the matched items, as sorted strings
    - `passages`: the matched spans as (start, end, start_word, end_word), in zero-based code point and word offsets

    Null and empty texts have no words in either input, and an empty benchmark matches nothing. Items that share
    an id are reported as one item, and an item with a null id produces hits but is not listed. Rows are evaluated
    independently, so duplicates are preserved and empty input gives empty output. Existing columns are preserved
    unless their names collide with the new ones.
    """
    digest_col = unique_name("digest")
    previous_hit_dfs = []
    digest_exprs = {digest_col: sha2(encode_utf8(text_col), 256)}
    index_dirs = _store_indexes(benchmark_df, limits)
    for index_dir in index_dirs[:-1]:
        scanned_df = add_text_columns(
            docs_df,
            text_col,
            _MATCHES_SCHEMA,
            _LazyScanner(_make_index_loader(index_dir)),
        )
        hits_df = scanned_df.where("longest_match > 0").withColumns(digest_exprs)
        previous_hit_dfs.append(
            materialize(
                hits_df.select(
                    digest_col, "longest_match", "items", "passages"
                ).distinct()
            )
        )
    load_last_index = (
        _make_index_loader(index_dirs[-1])
        if index_dirs
        else partial(_build_index, 0, [], [], limits)
    )
    scanned_df = add_text_columns(
        docs_df, text_col, _MATCHES_SCHEMA, _LazyScanner(load_last_index)
    )
    if previous_hit_dfs:
        scanned_df = _merge_previous_hits(
            scanned_df.withColumns(digest_exprs),
            reduce(DataFrame.union, previous_hit_dfs),
            digest_col,
        )
    n_hit = covered_length(col("passages.start_word"), col("passages.end_word"))
    return scanned_df.withColumns(
        {"n_hit": n_hit, "items": sort_array(array_distinct(array_compact("items")))}
    )


def remove_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    limits: ContaminationLimits = ContaminationLimits(),
    max_hit_ratio: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Replace passages detected by `find_contamination` with `REDACTION_MARKER` and drop heavily contaminated rows.

    A row is dropped if hits cover more than `max_hit_ratio` of its words. Rows without hits, including null and
    empty texts, are unchanged. All other columns are preserved regardless of their names.
    """
    packed_df = docs_df.select(struct("*").alias("row"), col(text_col).alias("text"))
    filtered_df = find_contamination(packed_df, benchmark_df, limits).where(
        col("n_hit") <= max_hit_ratio * col("n_words")
    )
    redacted_text = replace_spans(
        col("text"), col("passages"), lambda _passage: lit(REDACTION_MARKER)
    )
    return filtered_df.select(
        col("row").withField(text_col, redacted_text).alias("row")
    ).select("row.*")


def _partition_benchmark(benchmark_df: DataFrame, max_bytes: int) -> DataFrame:
    """Assign each item a partition number in `part`. A partition exceeds `max_bytes` by at most one item."""
    item_size = (
        octet_length("text").cast("bigint")
        + coalesce(octet_length("item_id"), lit(0))
        + 1
    )
    bucket = pmod(xxhash64("item_id", "text"), lit(_SIZE_BUCKETS)).cast("int")
    items_df = benchmark_df.select(
        col("item_id").cast("string"), encode_utf8("text").alias("text")
    )
    items_df = items_df.withColumns({"size": item_size, "bucket": bucket})
    bucket_sizes = dict(items_df.groupBy("bucket").sum("size").collect())
    bucket_offsets = lit(
        lengths_to_offsets(
            [bucket_sizes.get(bucket_id, 0) for bucket_id in range(_SIZE_BUCKETS)]
        )
    )
    cumulative_window = (
        Window.partitionBy("bucket")
        .orderBy("item_id", "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    item_offset = (
        bucket_offsets[col("bucket")]
        + F.sum("size").over(cumulative_window)
        - col("size")
    )
    return items_df.select(
        floor(item_offset / max(max_bytes, 1)).alias("part"), "item_id", "text"
    )


def _store_indexes(
    benchmark_df: DataFrame, limits: ContaminationLimits
) -> list[Location]:
    """Build and write each partition's index in a task. Return the index directories (none for an empty benchmark)."""

    def build_partition_index(items: pa.Table) -> pa.Table:
        return _build_index(
            items["part"][0].as_py(),
            items["item_id"].to_pylist(),
            to_list(items["text"]),
            limits,
        )

    output_dir = Location(
        benchmark_df.sparkSession, scratch_path(benchmark_df.sparkSession, "automata")
    )
    partitioned_df = _partition_benchmark(benchmark_df, limits.automaton_bytes)
    # Partitions are small but expensive to index, so set an explicit count to stop Spark coalescing them by size.
    num_tasks = benchmark_df.sparkSession.sparkContext.defaultParallelism
    indexes_df = (
        partitioned_df.repartition(num_tasks, "part")
        .groupBy("part")
        .applyInArrow(build_partition_index, from_arrow_schema(_INDEX_SCHEMA))
    )
    indexes_df.write.partitionBy("part").parquet(output_dir.path)
    return [output_dir / name for name in output_dir.names()]


def _build_index(
    part: int,
    item_ids: list[str | None],
    texts: list[bytes],
    limits: ContaminationLimits,
) -> pa.Table:
    """Build a single-row index with the vocabulary, automaton and metadata needed to scan for these items."""
    _, words = _normalise_and_tokenize(texts)
    sequences = [
        codes.tolist() for codes in np.split(words.codes, words.bounds[1:])[:-1]
    ]
    min_match_lengths = [limits.words_for(len(sequence)) for sequence in sequences]
    index = {
        "part": part,
        "item_ids": item_ids,
        "words": words.distinct,
        "shortest": min(
            (limits.words_for(len(sequence)) for sequence in sequences if sequence),
            default=1,
        ),
        "arrays": SuffixAutomaton(sequences, min_match_lengths).to_arrays(),
    }
    return pa.Table.from_pylist([index], _INDEX_SCHEMA)


def _make_index_loader(part: Location) -> Callable[[], pa.Table]:
    """Return a task-side index loader. Mounted paths are read directly; others are read by Spark and broadcast."""
    scheme, _, path = part.qualified().partition(":")
    if scheme == "file":
        return partial(pq.read_table, path, partitioning=None, use_threads=False)
    broadcast_index = part.spark.sparkContext.broadcast(
        part.spark.read.parquet(part.path).toArrow()
    )
    return lambda: broadcast_index.value


def _merge_previous_hits(
    scanned_df: DataFrame, hits_df: DataFrame, digest_col: str
) -> DataFrame:
    """Merge in hits from previous passes, joining on the text digest. `hits_df` has at most one row per text and pass."""
    previous_col = unique_name("earlier")
    array_cols = ("items", "passages")
    array_aggs = [flatten(collect_list(column)).alias(column) for column in array_cols]
    aggregated_df = hits_df.groupBy(digest_col).agg(
        struct(F.max("longest_match").alias("longest"), *array_aggs).alias(previous_col)
    )
    merge_exprs = {
        column: concat(column, coalesce(col(previous_col)[column], array()))
        for column in array_cols
    }
    merge_exprs["longest_match"] = greatest(
        "longest_match", col(previous_col)["longest"]
    )
    return (
        lookup_join(scanned_df, aggregated_df, [digest_col])
        .withColumns(merge_exprs)
        .drop(previous_col, digest_col)
    )


@dataclass
class _Hits:
    """Accumulated hits for one text. `ranges` holds non-overlapping word ranges."""

    longest: int = 0
    items: set[int] = field(default_factory=set)
    ranges: list[tuple[int, int]] = field(default_factory=list)

    def add(
        self, start: int, end: int, match_length: int, item_indices: list[int]
    ) -> None:
        while self.ranges and self.ranges[-1][1] > start:
            start = min(start, self.ranges.pop()[0])
        self.ranges.append((start, end))
        self.items.update(item_indices)
        self.longest = max(self.longest, match_length)


class _LazyScanner:
    """A scanner that loads its index on first use, inside the task."""

    def __init__(self, load: Callable[[], pa.Table]):
        self._load = load
        self._scanner: _Scanner | None = None

    def __call__(self, batch: list[bytes]) -> tuple:
        if self._scanner is None:
            self._scanner = _Scanner(self._load())
        return self._scanner(batch)


class _Scanner:
    """Scans batches of texts with the suffix automaton of one benchmark partition."""

    def __init__(self, index: pa.Table):
        self.item_ids = to_list(index["item_ids"][0].values)
        self.vocabulary = {
            word: word_id
            for word_id, word in enumerate(to_list(index["words"][0].values))
        }
        self.shortest = index["shortest"][0].as_py()
        self.automaton = SuffixAutomaton.from_arrays(dict(index["arrays"][0].as_py()))

    def __call__(self, batch: list[bytes]) -> tuple:
        texts, words = _normalise_and_tokenize(batch)
        word_ids = np.array(
            [self.vocabulary.get(word, _UNKNOWN_WORD) for word in words.distinct], int
        )[words.codes]
        hits = [_Hits() for _ in batch]
        for text_idx, run_start, run_end in self._runs(word_ids, words.bounds):
            offset = run_start - int(words.bounds[text_idx])
            for end, match_length, state in self.automaton.matches(
                word_ids[run_start:run_end].tolist()
            ):
                width, item_indices = self.automaton.windows(state, match_length)
                if width:
                    hits[text_idx].add(
                        offset + end - width, offset + end, match_length, item_indices
                    )
        return (
            np.diff(words.bounds),
            [text_hits.longest for text_hits in hits],
            [
                [self.item_ids[item_idx] for item_idx in sorted(text_hits.items)]
                for text_hits in hits
            ],
            [
                (
                    _ranges_to_passages(texts, words, text_idx, text_hits.ranges)
                    if text_hits.ranges
                    else []
                )
                for text_idx, text_hits in enumerate(hits)
            ],
        )

    def _runs(
        self, word_ids: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return (text index, start word, exclusive end word) for each candidate run to scan.

        An out-of-vocabulary word resets the automaton to its root, so a hit can only occur in a run of
        in-vocabulary words at least as long as the lowest match threshold.
        """
        unknown_positions = np.flatnonzero(word_ids == _UNKNOWN_WORD)
        starts = np.sort(np.append(unknown_positions + 1, bounds[:-1]))
        ends = np.sort(np.append(unknown_positions, bounds[1:]))
        meets_min_length = ends - starts >= self.shortest
        starts = starts[meets_min_length]
        ends = ends[meets_min_length]
        return zip(
            (np.searchsorted(bounds, starts, "right") - 1).tolist(),
            starts.tolist(),
            ends.tolist(),
            strict=True,
        )


def _normalise_and_tokenize(batch: list[bytes]) -> tuple[PackedTexts, WordSpans]:
    texts = PackedTexts.of_bytes([text.lower() for text in batch])
    return texts, WordSpans(texts, _IS_WORD_BYTE.take(texts.units))


def _ranges_to_passages(
    texts: PackedTexts,
    words: WordSpans,
    text_idx: int,
    word_ranges: list[tuple[int, int]],
) -> list[tuple[int, ...]]:
    """Convert one text's word ranges to (start, end, start_word, end_word), with `start` and `end` in code points."""
    byte_offset = texts.bounds[text_idx]
    word_offset = words.bounds[text_idx]
    is_lead_byte = texts.units[byte_offset : texts.bounds[text_idx + 1]] & 0xC0 != 0x80
    byte_ranges = [
        (words.starts[word_offset + start], words.ends[word_offset + end - 1])
        for start, end in word_ranges
    ]
    char_ranges = np.searchsorted(
        np.flatnonzero(is_lead_byte) + byte_offset, byte_ranges
    ).tolist()
    return [
        (*char_range, *word_range)
        for char_range, word_range in zip(char_ranges, word_ranges, strict=True)
    ]
