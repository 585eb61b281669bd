"""SentencePiece encoding and decoding of a text column.

Each task normalises its texts, pre-tokenizes them into words with space markers, and segments only the distinct
words that are not yet cached, using the shared-prefix search in `viterbi`. The sentencepiece package is used only
for normalisation.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col

from tallyworks.llm.batches import add_text_columns
from tallyworks.llm.piece_model import SPACE_MARK, SentencePieceModel
from tallyworks.llm.viterbi import Segmenter
from tallyworks.llm.words import PackedTexts, WordCache, WordSpans, decode_utf8

_MARK = SPACE_MARK.encode()
# Delimiter between pre-tokenized words. This byte never occurs in valid UTF-8.
_SPLIT_MARKER = b"\xff"


def encode_pieces(
    docs: DataFrame,
    model: SentencePieceModel,
    text_col: str = "text",
    verify: bool = False,
) -> DataFrame:
    """Add `ids` and `n_tokens` for each full text, matching SentencePiece output without BOS and EOS ids.

    With `verify`, the ids are decoded in the same pass, and `round_trip` indicates whether the result equals the
    input. It is false if the model's normaliser changes the text, or if the text contains the space marker ▁.

    A null or empty text has no ids. Ties between unigram segmentations go to the longer last piece. Rows are
    processed independently, so duplicates are preserved and empty input gives empty output. Existing columns are
    preserved unless they share a name with an output column.
    """
    schema = "ids array<int>, n_tokens int" + ", round_trip boolean" * verify
    return add_text_columns(
        docs, text_col, schema, _Encoder(docs.sparkSession, model, verify)
    )


def decode_pieces(
    df: DataFrame, model: SentencePieceModel, ids_col: str = "ids", name: str = "text"
) -> DataFrame:
    """Decode each array of token ids into the column `name`, replacing that column if it exists.

    A null or empty array decodes to an empty string. Control ids are skipped, a null or unknown id decodes to
    ` ⁇ `, and byte pieces that are not valid UTF-8 decode to U+FFFD.
    """

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _Decoder(model)
        for id_lists in batches:
            yield pa.array(decode_utf8(decoder(id_lists)), pa.string())

    return df.withColumn(
        name, decode_batches(coalesce(col(ids_col).cast("array<int>"), F.array()))
    )


class _Encoder:
    def __init__(self, spark: SparkSession, model: SentencePieceModel, verify: bool):
        self._normalizer = sentencepiece.SentencePieceProcessor(
            model_proto=model.definition
        )
        self._cache = WordCache(
            spark, partial(_encode_words, model, Segmenter(model.scores, model.is_bpe))
        )
        self._is_seam = _build_split_table(model).ravel()
        self._decoder = _Decoder(model) if verify else None

    def __call__(self, texts: list[bytes]) -> list:
        normalised = (
            self._normalizer.normalize(text).encode() for text in decode_utf8(texts)
        )
        delimited = PackedTexts.of_bytes(
            [
                text.replace(_MARK, _SPLIT_MARKER + _MARK).replace(
                    _MARK + _SPLIT_MARKER, _MARK
                )
                for text in normalised
            ]
        )
        is_split_point = self._is_seam.take(
            delimited.units[:-1].astype(np.uint16) << 8 | delimited.units[1:]
        )
        delimited = delimited.with_separator(
            ord(_SPLIT_MARKER), np.flatnonzero(is_split_point) + 1
        )
        words = WordSpans(delimited, delimited.units != ord(_SPLIT_MARKER))
        ids = words.token_ids(self._cache.look_up(words.distinct))
        columns = [ids, ids.value_lengths()]
        if self._decoder:
            columns.append(
                [
                    decoded == text
                    for decoded, text in zip(self._decoder(ids), texts, strict=True)
                ]
            )
        return columns


class _Decoder:
    def __init__(self, model: SentencePieceModel):
        self._surfaces = pa.array(model.surfaces, pa.large_binary())
        self._unknown_id = model.unknown_id
        self._added = b" " if model.adds_space else b""

    def __call__(self, id_lists: pa.ListArray) -> list[bytes]:
        ids = id_lists.values.fill_null(self._unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        return [
            self._text(ids[start:end])
            for start, end in pairwise(id_lists.offsets.to_numpy())
        ]

    def _text(self, ids: np.ndarray) -> bytes:
        pieces = self._surfaces.take(ids)
        return (
            pieces.buffers()[2][: pieces.total_values_length]
            .to_pybytes()
            .removeprefix(self._added)
        )


def _build_split_table(model: SentencePieceModel) -> np.ndarray:
    """Build a lookup table of safe split points: pairs of ASCII bytes that are not adjacent in any piece.

    Splitting there, such as before a comma or at a line break, preserves the token ids and leaves far fewer
    distinct words. Without byte fallback, a run of unknown characters maps to one id and must not be split.
    """
    is_known = np.array(
        [bool(model.byte_ids) or chr(byte) in model.ids for byte in range(128)]
    )
    can_split = np.zeros((256, 256), bool)
    can_split[:128, :128] = is_known[:, None] | is_known
    piece_bytes = np.frombuffer(
        _SPLIT_MARKER.join(piece.encode() for piece in model.ids), np.uint8
    )
    can_split[piece_bytes[:-1], piece_bytes[1:]] = False
    return can_split


def _encode_words(
    model: SentencePieceModel, segmenter: Segmenter, words: list[bytes]
) -> list[bytes]:
    decoded_words = decode_utf8(words)
    packed_ids = {
        word: _pieces_to_ids(model, pieces).tobytes()
        for word, pieces in segmenter.split(decoded_words)
    }
    return [packed_ids[word] for word in decoded_words]


def _pieces_to_ids(model: SentencePieceModel, pieces: list[str]) -> array:
    """Map pieces to ids. Out-of-vocabulary characters use byte fallback if available, else one unknown id per run."""
    ids = array("i")
    for piece in pieces:
        if piece in model.ids:
            ids.append(model.ids[piece])
        elif model.byte_ids:
            ids.extend(model.byte_ids[byte] for byte in piece.encode())
        elif not ids or ids[-1] != model.unknown_id:
            ids.append(model.unknown_id)
    return ids
