"""Find exact and fuzzy mentions of terms in text, with context flags indicating how each is used."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import SparkSession

from tallyworks.llm.lexicon import NO_TERM, Lexicon
from tallyworks.llm.words import (
    DIGIT,
    PackedTexts,
    WordCache,
    WordSpans,
    decode_utf8,
    unpack_ints,
)

WINDOW_WORDS = 4

# Bit flags describing the context of a mention.
CONTEXT_FLAGS = QUOTED, REPORTED, NEGATED, ADDRESSED = 1, 2, 4, 8
# English, German, French and Spanish cue words for reported speech, negation and direct address.
_CUES = {
    REPORTED: "called insult quote quoted said says slur term word wrote "
    "nannte sagte schrieb wort zitat citation dit écrit mot dijo escribió llamó palabra",
    NEGATED: "never nobody not kein keine nicht nie jamais pas nadie nunca",
    ADDRESSED: "you your yourself dein deine dich dir du toi ton tu vous eres tú usted",
}
_FLAG_BY_CUE = {word: flag for flag, words in _CUES.items() for word in words.split()}
_QUOTE_MARKS = np.array([ord(mark) for mark in "\"'`‘’“”„«»"], np.uint32)


@dataclass(frozen=True)
class Mentions:
    """The mentions in a chunk, in order. Those of text t span `bounds[t]` to `bounds[t + 1]`.

    `words` are lowercase, and `text_words` is the word count of the text containing each mention.
    """

    bounds: np.ndarray
    words: list[str]
    terms: np.ndarray
    edits: np.ndarray
    signs: np.ndarray
    text_words: np.ndarray


class MentionFinder:
    """Finds mentions of the given terms. Each distinct word is looked up in the lexicon once per worker."""

    def __init__(
        self,
        spark: SparkSession,
        terms: Sequence[str],
        forms: Mapping[str, int] | None = None,
    ):
        self._cache = WordCache(spark, partial(_match_words, Lexicon(terms, forms)))

    def __call__(self, chunk: list[bytes]) -> tuple[Mentions, np.ndarray, np.ndarray]:
        """Return the mentions and the start and end code point offsets of each within its text."""
        texts, in_word, words = split_words(decode_utf8(chunk))
        term_ids, edit_distances, cue_flags = (
            unpack_ints(self._cache.look_up(words.distinct))[1].reshape(-1, 3).T
        )
        hits = np.flatnonzero((term_ids != NO_TERM)[words.codes])
        codes = words.codes[hits]
        text_ids = np.searchsorted(words.bounds, hits, "right") - 1

        flags = QUOTED * _is_quoted(texts, in_word, words.starts[hits])
        for offset in range(-WINDOW_WORDS, WINDOW_WORDS + 1):
            cues = cue_flags[
                words.codes[
                    np.clip(
                        hits + offset,
                        words.bounds[text_ids],
                        words.bounds[text_ids + 1] - 1,
                    )
                ]
            ]
            flags |= cues if offset < 0 else cues & ~NEGATED
        mentions = Mentions(
            bounds=np.searchsorted(hits, words.bounds),
            words=decode_lowercase_words([words.distinct[code] for code in codes]),
            terms=term_ids[codes],
            edits=edit_distances[codes],
            signs=flags,
            text_words=np.diff(words.bounds)[text_ids],
        )
        return (
            mentions,
            words.starts[hits] - texts.bounds[text_ids],
            words.ends[hits] - texts.bounds[text_ids],
        )


def split_words(chunk: list[str]) -> tuple[PackedTexts, np.ndarray, WordSpans]:
    """Split texts into alphanumeric words. Return the packed texts, the word-character mask and the word spans."""
    texts = PackedTexts.of_code_points(chunk)
    in_word = texts.kinds() <= DIGIT
    return texts, in_word, WordSpans(texts, in_word)


def decode_lowercase_words(words: list[bytes]) -> list[str]:
    """Decode the UTF-32 words from `split_words` to lowercase strings."""
    return " ".encode("utf-32-le").join(words).decode("utf-32-le").lower().split()


def _match_words(lexicon: Lexicon, words: list[bytes]) -> list[bytes]:
    """Return each word's nearest term, edit distance and cue flag, packed as three int32 values."""
    decoded_words = decode_lowercase_words(words)
    columns = (
        *lexicon.nearest(decoded_words),
        [_FLAG_BY_CUE.get(word, 0) for word in decoded_words],
    )
    return np.column_stack(columns).astype(np.int32).view("V12").ravel().tolist()


def _is_quoted(
    texts: PackedTexts, in_word: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return whether each position is between a pair of quotation marks on its line, or on a line starting with >."""
    quote_positions = np.flatnonzero(np.isin(texts.units, _QUOTE_MARKS, kind="sort"))
    is_apostrophe = in_word[quote_positions - 1] & in_word[quote_positions + 1]
    quote_positions = quote_positions[~is_apostrophe]
    line_starts = np.append(0, np.flatnonzero(texts.units == ord("\n")) + 1)
    line_ids = np.searchsorted(line_starts, positions, "right") - 1
    start_idx, current_idx, end_idx = np.searchsorted(
        quote_positions, [line_starts[line_ids], positions, line_starts[line_ids + 1]]
    )
    return ((current_idx - start_idx) % 2 == 1) & (end_idx > current_idx) | (
        texts.units[line_starts[line_ids]] == ord(">")
    )
