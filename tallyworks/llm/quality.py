"""Document quality scoring with a line-level conditional random field (CRF).

Each line is represented by its own language-independent features and those of the previous and next lines. The
CRF predicts the probability that each line is good, and the document score is the mean of those probabilities,
weighted by line length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, sequence, size, transform, xxhash64

from tallyworks.llm.batches import (
    add_text_columns,
    build_struct_lists,
    offsets_to_segment_ids,
)
from tallyworks.llm.crf import ChainCrf, fit_crf
from tallyworks.llm.training import sample_labelled_documents
from tallyworks.llm.words import (
    DIGIT,
    CHAR_CLASSES,
    SPACE,
    STOP,
    UPPER,
    PackedTexts,
    WordSpans,
    decode_utf8,
)

MIN_SCORE = 0.7
SEGMENT_LINES = 16
SPLICE_EVERY = 10
# Prior log-odds that a line is good, set high enough that documents pass when there is no training data.
_PRIOR_GOOD_LOG_ODDS = 2.0
_NUM_LINE_FEATURES = len(CHAR_CLASSES) + 10
_LINES_PER_BATCH = 50_000
_SCORE_SCHEMA = "score double, lines array<struct<start: int, end: int, p_good: double, is_good: boolean>>"


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_documents: int = 5000,
    max_segments: int = 10_000,
    key: str = "doc_id",
    text: str = "text",
) -> ChainCrf:
    """Fit the CRF on a sample of at most `max_documents` documents whose `label` is 1 (good) or 0 (bad).

    Lines inherit their document's label. Documents are split into segments of SEGMENT_LINES lines, and the features
    of at most `max_segments` segments are collected to the driver. Each segment is a training sequence, and one in
    SPLICE_EVERY is concatenated with another random segment so that the CRF also sees transitions between good and
    bad lines. Duplicates count once, and null labels and blank texts are ignored. With no training data, the model
    passes every non-blank text.
    """
    sample = sample_labelled_documents(docs, labels, label, max_documents, key, text)
    features_df = add_text_columns(
        sample, "text", "shapes array<float>", _extract_flat_features
    ).filter(size("shapes") > 0)
    segment_size = SEGMENT_LINES * _NUM_LINE_FEATURES
    segment_starts = sequence(lit(1), size("shapes"), lit(segment_size))
    segment = explode(
        transform(segment_starts, lambda start: F.slice("shapes", start, segment_size))
    )
    segments_df = features_df.select("label", segment.alias("shapes")).distinct()
    train_table = (
        segments_df.orderBy(xxhash64("shapes", "label")).limit(max_segments).toArrow()
    )

    segments = train_table["shapes"].combine_chunks()
    segment_ids = offsets_to_segment_ids(
        segments.offsets.to_numpy() // _NUM_LINE_FEATURES
    )
    same_sequence = (segment_ids[1:] == segment_ids[:-1]) | (
        segment_ids[1:] % SPLICE_EVERY == 0
    )
    features = np.vstack(
        [
            *_add_neighbour_features(
                segments.flatten().to_numpy().reshape(-1, _NUM_LINE_FEATURES),
                same_sequence,
            )
        ],
        dtype=float,
    )
    return fit_crf(
        features,
        train_table["label"].to_numpy()[segment_ids].astype(float),
        same_sequence,
        _PRIOR_GOOD_LOG_ODDS,
    )


def score_quality(docs: DataFrame, model: ChainCrf, text: str = "text") -> DataFrame:
    """Add a quality `score` from 0 to 1 and `lines`, an array of (start, end, p_good, is_good) per non-blank line.

    Offsets are zero-based code point indices. A line is good if `p_good` is at least 0.5. A null, empty or blank
    text has no lines and scores 0. Rows are scored independently on their full text, so duplicates are kept and
    empty input gives empty output. Existing `score` and `lines` columns are overwritten, and all others preserved.
    """
    return add_text_columns(docs, text, _SCORE_SCHEMA, partial(_score_chunk, model))


class _Lines:
    """The non-blank lines in a chunk of texts.

    For each line, `text` holds the index of its text, `start` and `length` its span in that text, and `shapes` its
    feature vector.
    """

    def __init__(self, chunk: list[bytes]):
        texts = PackedTexts.of_code_points(decode_utf8(chunk))
        char_classes = texts.kinds()
        words = WordSpans(texts, char_classes != SPACE)
        ends = np.flatnonzero(texts.units == ord("\n"))
        word_offsets = np.append(0, np.searchsorted(words.starts, ends))
        has_words = np.diff(word_offsets) > 0
        starts = np.append(0, ends[:-1] + 1)[has_words]
        ends = ends[has_words]

        self.bounds = np.searchsorted(starts, texts.bounds)
        self.text = offsets_to_segment_ids(self.bounds)
        self.start = starts - texts.bounds[self.text]
        self.length = ends - starts
        non_blank_offsets = np.append(0, word_offsets[1:][has_words])
        self.shapes = np.empty((len(starts), _NUM_LINE_FEATURES), np.float32)
        for i, values in enumerate(
            _iter_line_features(
                texts, char_classes, words, non_blank_offsets, self.length
            )
        ):
            self.shapes[:, i] = values


def _iter_line_features(
    texts: PackedTexts,
    char_classes: np.ndarray,
    words: WordSpans,
    word_offsets: np.ndarray,
    lengths: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield one array per feature, with one value per line. `word_offsets` delimits the words of each line."""
    first_words = word_offsets[:-1]
    word_counts = np.diff(word_offsets)
    line_ids = offsets_to_segment_ids(word_offsets)
    char_offsets = np.append(words.starts[first_words], len(char_classes))

    def char_fraction(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), char_offsets)) / lengths

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, first_words, dtype=np.int64) / word_counts

    mean_word_length = mean_over_words(words.ends - words.starts)
    first_char_classes = char_classes[words.starts]
    line_word_keys = line_ids.astype(np.int64) * len(words.distinct) + words.codes
    yield from (
        char_fraction(char_classes == char_class)
        for char_class in CHAR_CLASSES
        if char_class != SPACE
    )
    yield 1 - mean_word_length * word_counts / lengths
    yield from map(np.log, (lengths, word_counts, mean_word_length))
    # Repetition features: consecutive repeated characters, consecutive repeated words, and duplicate words in a line.
    yield char_fraction(
        (texts.units[1:] == texts.units[:-1]) & (char_classes[1:] != SPACE)
    )
    yield mean_over_words(np.diff(line_word_keys, prepend=-1) == 0)
    yield mean_over_words(np.diff(np.sort(line_word_keys), prepend=-1) == 0)
    # Boundary features: the character class at the start of each word and at the start and end of the line.
    yield mean_over_words(first_char_classes == UPPER)
    yield mean_over_words(first_char_classes > DIGIT)
    yield first_char_classes[first_words] == UPPER
    yield char_classes[words.ends[word_offsets[1:] - 1] - 1] == STOP


def _add_neighbour_features(
    features: np.ndarray, same_sequence: np.ndarray
) -> Iterator[np.ndarray]:
    """Extend each line's features with those of the previous and next lines, plus sequence start and end flags.

    At a sequence boundary, a line is used as its own neighbour. Rows are wide, so they are yielded in batches.
    """
    has_prev = np.append(False, same_sequence)
    has_next = np.append(same_sequence, False)
    for idx in np.array_split(
        np.arange(len(features)), 1 + len(features) // _LINES_PER_BATCH
    ):
        prev_idx = idx - has_prev[idx]
        next_idx = idx + has_next[idx]
        yield np.column_stack(
            [
                features[idx],
                features[prev_idx],
                features[next_idx],
                prev_idx == idx,
                next_idx == idx,
            ]
        )


def _extract_flat_features(chunk: list[bytes]) -> tuple[pa.ListArray]:
    lines = _Lines(chunk)
    return (
        pa.ListArray.from_arrays(
            pa.array(lines.bounds * _NUM_LINE_FEATURES, pa.int32()),
            lines.shapes.ravel(),
        ),
    )


def _score_chunk(
    model: ChainCrf, chunk: list[bytes]
) -> tuple[np.ndarray, pa.ListArray]:
    lines = _Lines(chunk)
    same_sequence = lines.text[1:] == lines.text[:-1]
    log_odds = np.concatenate(
        [
            model.log_odds(batch)
            for batch in _add_neighbour_features(lines.shapes, same_sequence)
        ]
    )
    p_good = model.marginals(log_odds, same_sequence).ones
    weighted_sum, total_length = (
        np.bincount(lines.text, weights, len(chunk))
        for weights in (p_good * lines.length, lines.length)
    )
    ends = lines.start + lines.length
    predictions = build_struct_lists(
        lines.bounds, start=lines.start, end=ends, p_good=p_good, is_good=p_good >= 0.5
    )
    return np.minimum(weighted_sum / np.maximum(total_length, 1), 1), predictions
