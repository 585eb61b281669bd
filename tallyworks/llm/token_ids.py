"""Encode chunks of text with the tokenizers library, caching the token ids of each distinct word."""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyworks.llm.batches import lengths_to_offsets
from tallyworks.llm.words import PackedTexts, WordCache, WordSpans, decode_utf8

# Byte classes. The tokenizer lowercases a _CAPITAL, and splits between a letter and a _MARK (punctuation).
_LETTER, _CAPITAL, _MARK, _SPACE, _OTHER = range(5)
_WORDS_PER_CALL = 256


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file for the tokenizers library, and the end-of-document token id.

    Set `splits_at_spaces` if the tokenizer drops whitespace and no token spans it. Each distinct word
    is then encoded once per worker, which gives the same ids several times faster.
    """

    path: str
    end_id: int
    splits_at_spaces: bool = False

    def encoder(self, spark: SparkSession) -> Callable[[list[bytes]], pa.ListArray]:
        """Return a function that encodes texts on executors, without special tokens, truncation or padding."""
        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer_bc = spark.sparkContext.broadcast(tokenizer)
        if self.splits_at_spaces:
            return partial(
                _encode_by_word,
                _classify_bytes(tokenizer),
                WordCache(spark, partial(_encode_words, tokenizer_bc)),
            )
        return partial(_encode_full_texts, tokenizer_bc)


def _encode_full_texts(tokenizer: Broadcast, texts: list[bytes]) -> pa.ListArray:
    ids = [
        tokenizer.value.encode(text, add_special_tokens=False).ids
        for text in decode_utf8(texts)
    ]
    return pa.array(ids, pa.list_(pa.int32()))


def _encode_by_word(
    roles: np.ndarray, cache: WordCache, chunk: list[bytes]
) -> pa.ListArray:
    texts = _pre_tokenize(PackedTexts.of_bytes(chunk), roles)
    words = WordSpans(texts, roles.take(texts.units) != _SPACE)
    return words.token_ids(cache.look_up(words.distinct))


def _classify_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Classify bytes by probing the tokenizer, skipping capitals and punctuation that could affect added tokens."""
    added_tokens = [
        token.content.lower() for token in tokenizer.get_added_tokens_decoder().values()
    ]

    def split_text(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    roles = np.full(256, _OTHER, np.uint8)
    (
        roles[list(string.whitespace.encode())],
        roles[list(string.ascii_letters.encode())],
    ) = (_SPACE, _LETTER)
    for letter in string.ascii_lowercase:
        if split_text(letter.upper()) == split_text(letter) and not any(
            token.startswith(letter) for token in added_tokens
        ):
            roles[ord(letter.upper())] = _CAPITAL
    for punct in string.punctuation:
        if split_text(f"a{punct}") == split_text(f"a {punct}") and not any(
            punct in token for token in added_tokens
        ):
            roles[ord(punct)] = _MARK
    return roles


def _pre_tokenize(texts: PackedTexts, roles: np.ndarray) -> PackedTexts:
    """Normalise `Word,` to `word ,` where the tokenizer would, so that variants are not encoded separately."""
    units = texts.units.copy()
    classes = roles.take(texts.units)
    initial_caps = 1 + np.flatnonzero(
        (classes[:-2] == _SPACE)
        & (classes[1:-1] == _CAPITAL)
        & (classes[2:] == _LETTER)
    )
    units[initial_caps] += ord("a") - ord("A")
    split_positions = 1 + np.flatnonzero(
        (classes[:-1] <= _CAPITAL) & (classes[1:] == _MARK)
    )
    return PackedTexts(units, texts.bounds).with_separator(ord(" "), split_positions)


def _encode_words(tokenizer: Broadcast, words: list[bytes]) -> list[bytes]:
    """Encode words in space-joined batches, assigning each token to a word by its end offset."""
    results = []
    for batch_start in range(0, len(words), _WORDS_PER_CALL):
        line = b" ".join(words[batch_start : batch_start + _WORDS_PER_CALL]).decode(
            errors="replace"
        )
        encoding = tokenizer.value.encode(line, add_special_tokens=False)
        packed = np.array(encoding.ids, np.int32).tobytes()
        word_starts = lengths_to_offsets([len(word) + 1 for word in line.split(" ")])
        byte_offsets = 4 * np.searchsorted(
            [end for _, end in encoding.offsets], word_starts
        )
        results += [packed[start:end] for start, end in pairwise(byte_offsets.tolist())]
    return results
