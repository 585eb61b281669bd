"""Language identification with bit-sliced Bloom filters.

Each language has a Bloom filter of its character n-grams, and all filters hash to the same slots. They are stored
slot by slot with one bit per language, so ANDing an n-gram's slots tests membership in all languages at once. A
text is assigned the language with the most hits, after correcting for expected false positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    desc,
    explode,
    expr,
    shiftright,
)

from tallyworks.llm.batches import (
    add_text_columns,
    iter_chunks_by_label,
    offsets_to_segment_ids,
    encode_utf8,
)
from tallyworks.llm.words import MARK, UPPER, PackedTexts, decode_utf8
from tallyworks.sources.scratch import cached
from tallyworks.sources.tables import literal_table

UNDETERMINED = "und"
ORDERS = (2, 4)
MAX_LANGUAGES = 512
_BLOCK = 256 * 1024

# Odd multipliers: one for the 32-bit rolling n-gram hash, and one per Bloom filter probe.
_ROLLING_HASH_MULTIPLIER = 0x2C1B3C6D
_PROBE_MULTIPLIERS = (0x61C88647, 0x7FEB352D, 0x297A2D39)
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True)
class LanguageFilters:
    """Per-language Bloom filters, largest training set first. Language i is bit i % 8 of `planes[i // 8, slot]`."""

    languages: tuple[str, ...]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    def shares(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's n-gram count and its hit rate per language, corrected for false positives."""
        hits = np.zeros((len(texts), len(self.planes), 8))
        totals = np.zeros(len(texts))
        shift = 33 - self.planes.shape[1].bit_length()
        for text_ids, hashes in _iter_ngram_hashes(texts):
            slots = [
                ((hashes * np.uint32(multiplier)) >> shift).astype(np.intp)
                for multiplier in _PROBE_MULTIPLIERS
            ]
            totals += np.diff(
                np.searchsorted(
                    text_ids, np.arange(len(texts) + 1, dtype=text_ids.dtype)
                )
            )
            for plane_idx, plane in enumerate(self.planes):
                masks = reduce(np.bitwise_and, map(plane.take, slots))
                mask_counts = np.bincount(
                    text_ids * 256 + masks, minlength=256 * len(texts)
                ).reshape(-1, 256)
                hits[:, plane_idx] += mask_counts @ _BITS_OF_BYTE
        hit_rates = (
            hits.reshape(len(texts), -1)[:, : len(self.languages)]
            / np.maximum(totals, 1)[:, None]
        )
        fp_rates = self.false_positive_rates
        return totals, np.clip(
            (hit_rates - fp_rates) / np.maximum(1 - fp_rates, np.finfo(float).eps), 0, 1
        )


def fit_language_filters(
    docs: DataFrame,
    text_col: str = "text",
    language_col: str = "lang",
    min_share: float = 1e-5,
    min_ratio: float = 0.2,
    slot_bits: int = 20,
) -> LanguageFilters:
    """Build per-language Bloom filters from the n-gram counts of labelled rows.

    An n-gram is added to a language's filter if its relative frequency is at least `min_share`, and at least
    `min_ratio` times its relative frequency in every other language. The first threshold bounds the filter's load.
    The second excludes quotations and boilerplate in other languages. Only the filters, 2 ** `slot_bits` bits per
    language, are collected to the driver.

    Rows with a null language or no letters contribute no n-grams, and duplicate rows are counted each time.
    Raises ValueError if there are more than MAX_LANGUAGES languages.
    """
    labelled_df = docs.filter(col(language_col).isNotNull()).select(
        col(language_col).cast("string"), encode_utf8(text_col)
    )
    partial_counts_df = labelled_df.toDF("lang", "text").mapInArrow(
        _count_ngrams, "lang string, gram bigint, n bigint"
    )
    with cached(
        partial_counts_df.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    ) as counts_df:
        totals_df = counts_df.groupBy("lang").agg(F.sum("n").alias("total"))
        totals = totals_df.orderBy(desc("total"), "lang").take(MAX_LANGUAGES + 1)
        if len(totals) > MAX_LANGUAGES:
            raise ValueError(
                f"{language_col} holds more than {MAX_LANGUAGES} languages"
            )
        indexed_totals = [(*row, lang_idx) for lang_idx, row in enumerate(totals)]
        languages_df = literal_table(
            docs.sparkSession, indexed_totals, "lang string, total bigint, number int"
        )
        shares_df = counts_df.join(broadcast(languages_df), "lang").withColumn(
            "share", col("n") / col("total")
        )
        max_share = F.max("share").over(Window.partitionBy("gram"))
        frequent_df = shares_df.filter(col("share") >= min_share).withColumn(
            "highest", max_share
        )
        selected_df = frequent_df.filter(col("share") >= min_ratio * col("highest"))
        return _build_filters(tuple(row.lang for row in totals), selected_df, slot_bits)


def identify_languages(
    docs: DataFrame, filters: LanguageFilters, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred` and `score`, the fraction of the full text's n-grams found in the predicted language.

    Texts that are null, empty or have no letters get `und` with score 0, as do all texts if `filters` has no
    languages. Ties go to the language with the most training text. Rows are processed independently, so duplicates
    are preserved and empty input gives empty output. Existing columns are preserved unless they share a name with
    an output column.
    """
    return add_text_columns(
        docs,
        text_col,
        "lang_pred string, score double",
        partial(_predict_languages, filters),
    )


def _predict_languages(
    filters: LanguageFilters, texts: list[bytes]
) -> tuple[list[str], np.ndarray]:
    if not filters.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    totals, scores = filters.shares(texts)
    predictions = zip(scores.argmax(axis=1), totals, strict=True)
    return [
        filters.languages[lang_idx] if total else UNDETERMINED
        for lang_idx, total in predictions
    ], scores.max(axis=1)


def _iter_ngram_hashes(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text indices, n-gram hashes) for each block and n-gram order."""
    code_points, text_ids = _normalise_texts(texts)
    for start, order in product(range(0, len(code_points), _BLOCK), ORDERS):
        end = max(start, min(start + _BLOCK, len(code_points) - order + 1))
        hashes = code_points[start:end]
        for offset in range(1, order):
            hashes = (
                hashes * np.uint32(_ROLLING_HASH_MULTIPLIER)
                + code_points[start + offset : end + offset]
            )
        within_text = (
            text_ids[start:end] == text_ids[start + order - 1 : end + order - 1]
        )
        valid_hashes = hashes[within_text]
        yield text_ids[start:end][within_text], valid_hashes ^ (valid_hashes >> 15)


def _normalise_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase texts and delimit words with single spaces. Return the code points and the text index of each."""
    characters = PackedTexts.of_code_points(
        [f" {text.lower()}" for text in decode_utf8(texts)]
    )
    char_classes = characters.kinds()
    text_starts = characters.bounds[:-1]
    has_letter = np.minimum.reduceat(char_classes, text_starts) <= UPPER
    in_word = (char_classes <= MARK) & np.repeat(has_letter, np.diff(characters.bounds))
    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[text_starts] = True
    return (
        np.where(in_word, characters.units, ord(" "))[keep_mask],
        offsets_to_segment_ids(characters.bounds)[keep_mask],
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language, texts in iter_chunks_by_label(batch):
            ngrams, counts = np.unique(
                np.concatenate([hashes for _, hashes in _iter_ngram_hashes(texts)]),
                return_counts=True,
            )
            languages = pa.repeat(language, len(ngrams))
            yield pa.record_batch(
                {"lang": languages, "gram": ngrams.astype(np.int64), "n": counts}
            )


def _build_filters(
    languages: tuple[str, ...], ngrams_df: DataFrame, slot_bits: int
) -> LanguageFilters:
    """OR each language's n-gram slots into 64-bit words in Spark, then transpose them to the bit-sliced layout."""
    probes = [
        shiftright(col("gram") * multiplier % 2**32, 32 - slot_bits)
        for multiplier in _PROBE_MULTIPLIERS
    ]
    slots_df = ngrams_df.select("number", explode(array(*probes)).alias("slot"))
    bitmask = bit_or(expr("shiftleft(1L, int(slot % 64))"))
    bitmask_table = (
        slots_df.groupBy("number", shiftright("slot", 6)).agg(bitmask).toArrow()
    )
    lang_indices, word_indices, masks = (
        column.to_numpy() for column in bitmask_table.columns
    )
    bitsets = np.zeros((len(languages), 2**slot_bits // 64), "<u8")
    bitsets[lang_indices, word_indices] = masks.view(np.uint64)

    planes = np.zeros((-(-len(languages) // 8), 2**slot_bits), np.uint8)
    for lang_idx, bitset in enumerate(bitsets):
        planes[lang_idx // 8] |= (
            np.unpackbits(bitset.view(np.uint8), bitorder="little") << lang_idx % 8
        )
    fill_ratios = np.bitwise_count(bitsets).sum(axis=1) / 2**slot_bits
    return LanguageFilters(languages, planes, fill_ratios ** len(_PROBE_MULTIPLIERS))
