"""Represent a batch of texts as flat character and word arrays, so each distinct word is processed only once."""

from __future__ import annotations

import unicodedata
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from tallyworks.llm.batches import lengths_to_offsets, to_list

# Character classes. LOWER through DIGIT are word characters; caseless letters are classified as LOWER.
CHAR_CLASSES = LOWER, UPPER, MARK, DIGIT, SPACE, STOP, PAUSE, SYMBOL = range(8)
_SENTENCE_ENDS = ".!?…。！？।؟"
_PROSE_PUNCTUATION = ",;:'\"()-–—‘’“”„«»¿¡、，"

CACHE_BYTES = 96 * 1024 * 1024


@dataclass(frozen=True)
class PackedTexts:
    """Newline-terminated texts concatenated into one array of code units. Text i starts at `units[bounds[i]]`."""

    units: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_bytes(cls, texts: list[bytes]) -> PackedTexts:
        units = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        return cls(units, lengths_to_offsets([len(text) + 1 for text in texts]))

    @classmethod
    def of_code_points(cls, texts: list[str]) -> PackedTexts:
        units = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<u4")
        return cls(units, lengths_to_offsets([len(text) + 1 for text in texts]))

    def with_separator(self, separator: int, positions: np.ndarray) -> PackedTexts:
        """Return a copy with `separator` inserted before each position. `positions` must be sorted ascending."""
        return PackedTexts(
            np.insert(self.units, positions, separator),
            self.bounds + np.searchsorted(positions, self.bounds),
        )

    def kinds(self) -> np.ndarray:
        """Return the character class of each code point."""
        code_points = np.union1d(np.arange(128), self.units[self.units >= 128])
        lookup_table = np.zeros(code_points[-1] + 1, np.uint8)
        lookup_table[code_points] = [
            _classify_character(chr(code)) for code in code_points.tolist()
        ]
        return lookup_table.take(self.units)


class WordSpans:
    """Maximal runs of code units where `word_mask` is true. Spans never cross a text boundary.

    Word i spans `starts[i]` to `ends[i]`, and its bytes are dictionary-encoded as `distinct[codes[i]]`.
    Text t contains the words from `bounds[t]` to `bounds[t + 1]`.
    """

    def __init__(self, texts: PackedTexts, word_mask: np.ndarray):
        padded_mask = np.concatenate(([False], word_mask))
        padded_mask[texts.bounds] = False
        boundaries = np.flatnonzero(padded_mask[1:] != padded_mask[:-1])
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, texts.bounds)

        offsets = np.append(boundaries, len(texts.units)) * texts.units.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(texts.units)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries), buffers
        )
        encoded = words_and_separators.take(
            np.arange(0, len(boundaries), 2)
        ).dictionary_encode()
        self.codes = encoded.indices.to_numpy()
        self.distinct: list[bytes] = to_list(encoded.dictionary)

    def token_ids(self, packed_ids: pa.BinaryArray) -> pa.ListArray:
        """Return the token IDs of each text, given the IDs of each distinct word as packed int32 bytes."""
        offsets, ids = unpack_ints(packed_ids.take(self.codes))
        return pa.ListArray.from_arrays(offsets[self.bounds], ids)


class WordCache:
    """Per-worker cache of `compute` results, keyed by word and stored in flat arrays totaling `max_bytes`.

    The arrays are held in an initially empty broadcast variable. Spark retains each Python worker's copy across
    the tasks of a stage and then releases it. A new worker starts with an empty cache.
    """

    def __init__(
        self,
        spark: SparkSession,
        compute: Callable[[list[bytes]], list[bytes]],
        max_bytes: int = CACHE_BYTES,
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._per_worker = spark.sparkContext.broadcast([])

    def look_up(self, words: list[bytes]) -> pa.BinaryArray:
        """Return each word's result, computing cache misses in one batch. Words must be distinct and non-empty."""
        if not self._per_worker.value:
            self._per_worker.value.append(_CacheEntries(self._max_bytes))
        (entries,) = self._per_worker.value
        slots = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % len(
            entries.slots
        )
        cached = entries.as_array()
        key_indices = entries.slots[slots]
        miss_indices = np.flatnonzero(
            pc.not_equal(cached.take(key_indices), pa.array(words, pa.binary()))
        )
        uncached_words = [words[index] for index in miss_indices.tolist()]
        computed = self._compute(uncached_words) if uncached_words else []

        result_indices = np.arange(len(words))
        result_indices[miss_indices] = len(words) + np.arange(len(uncached_words))
        results = pa.concat_arrays(
            [cached.take(key_indices + 1), pa.array(computed, pa.binary())]
        ).take(result_indices)
        entries.add(slots[miss_indices], uncached_words, computed)
        return results


class _CacheEntries:
    """Hash table of interleaved words and results, after an empty sentinel pair. Collisions overwrite the slot."""

    def __init__(self, max_bytes: int):
        # Half the memory budget is for data, and the other half for six int32 index values per pair.
        capacity = 1 + max_bytes // 48
        self.slots = np.zeros(3 * capacity, np.int32)
        self._offsets = np.zeros(2 * capacity + 1, np.int32)
        self._slot_of_pair = np.zeros(capacity, np.int32)
        self._data = np.zeros(max_bytes // 2, np.uint8)
        self._count = 2

    def as_array(self) -> pa.BinaryArray:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), self._count, buffers)

    def add(self, slots: np.ndarray, words: list[bytes], results: list[bytes]) -> None:
        """Insert the pairs. If they do not fit, evict the newest quarter instead, as frequent words appear early."""
        items = list(chain.from_iterable(zip(words, results, strict=True)))
        start, end = self._count, self._count + len(items)
        offsets = self._offsets[start] + lengths_to_offsets(list(map(len, items)))
        if end < len(self._offsets) and offsets[-1] <= len(self._data):
            self._data[offsets[0] : offsets[-1]] = np.frombuffer(
                b"".join(items), np.uint8
            )
            self._offsets[start : end + 1], self.slots[slots], self._count = (
                offsets,
                np.arange(start, end, 2),
                end,
            )
            self._slot_of_pair[start // 2 : end // 2] = slots
        else:
            self._count -= 2 * (start // 8)
            self.slots[:] = 0
            self.slots[self._slot_of_pair[: self._count // 2]] = np.arange(
                0, self._count, 2
            )


def unpack_ints(packed: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the item offsets and flattened int32 values of a binary array. The array must not be sliced."""
    _, offsets_buffer, data_buffer = packed.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(packed) + 1) // 4
    return offsets, np.frombuffer(data_buffer, np.int32, offsets[-1])


def decode_utf8(texts: list[bytes]) -> list[str]:
    """Decode UTF-8 texts, replacing invalid bytes with U+FFFD."""
    return [text.decode(errors="replace") for text in texts]


def _classify_character(character: str) -> int:
    if character.isalpha():
        return UPPER if character.isupper() else LOWER
    if character.isdigit():
        return DIGIT
    if character.isspace():
        return SPACE
    if character in _SENTENCE_ENDS:
        return STOP
    if character in _PROSE_PUNCTUATION:
        return PAUSE
    return MARK if unicodedata.category(character).startswith("M") else SYMBOL
