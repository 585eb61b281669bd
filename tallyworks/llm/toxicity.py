"""Toxicity scoring with a learned lexicon, fuzzy matching and context features.

A mention makes its text toxic if three conditions hold: its term is offensive, the word is a true match for that
term, and the context indicates abuse rather than quotation. The mention's score is the product of the three
probabilities. A text is toxic if any of its mentions is (noisy-OR). All three factors are fitted jointly to
document labels, so a harmless word that merely co-occurs with offensive terms is explained away by them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    broadcast,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    length,
    lit,
    log,
    substring,
    when,
    xxhash64,
)

from tallyworks.llm.batches import (
    add_text_columns,
    iter_chunks_by_label,
    build_struct_lists,
    offsets_to_segment_ids,
    to_list,
)
from tallyworks.llm.lexicon import STEM_WILDCARD, MAX_TERM_LENGTH, find_stem_forms
from tallyworks.llm.mentions import (
    ADDRESSED,
    CONTEXT_FLAGS,
    MentionFinder,
    Mentions,
    decode_lowercase_words,
    split_words,
)
from tallyworks.llm.simhash import near_duplicate_groups
from tallyworks.llm.training import sample_labelled_documents, fit_map_weights, sigmoid
from tallyworks.llm.words import decode_utf8
from tallyworks.sources.scratch import cached, materialize

MIN_SCORE = 0.3
# Minimum log-likelihood ratio in favour of toxic documents for a word to become a candidate term. A stem
# sums the document counts of all its words, which can double-count documents, so its threshold is doubled.
MIN_EVIDENCE = 6.0
STEM_LENGTHS = range(4, 13)
_MIN_STEM_WORDS = 3
_MIN_ODDS_RATIO = 5

# Prior log-odds. The context flag weights follow the order of CONTEXT_FLAGS.
_FOUND_TERM, _GIVEN_TERM = -2.0, 2.0
_BASE_MENTION_LOG_ODDS = 3.0
_CONTEXT_FLAG_WEIGHTS = (-4.5, -2.5, -1.5, 2.0)
_BACKGROUND_LOG_ODDS = -4.0
_PRIOR_STD = 2.0

# A candidate term is retained if its fitted log-odds reach this threshold.
_MIN_TERM_LOG_ODDS = -1.7
# Up to about this many words, text length carries little signal about fuzzy matches.
_SHORT_TEXT_WORDS = 200
_DOCUMENTS_PER_TASK = 1000

_MENTIONS_SCHEMA = "mentions array<struct<word: string, term: int, edits: int, signs: int, text_words: int>>"
_SCORE_SCHEMA = "score double, mentions array<struct<start: int, end: int, term: string, edits: int, score: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and its fitted weights, all in log-odds.

    Per term, `offence` is the log-odds that it is offensive and `near_miss` that a fuzzy match is a misspelling of
    it. The latter is adjusted by `edited_stem` for stems matched only with edits, by `words` for fuzzy matches seen
    in training, and by `company` for the number of other matched words and the text length. `signs` holds the
    context flag weights, and `unexplained` is the log-odds that a text with no mentions is toxic. `forms` maps
    observed words to the index of a stem; they share its weights but keep their own edit distance limit.
    """

    terms: list[str]
    forms: dict[str, int]
    offence: np.ndarray
    near_miss: np.ndarray
    edited_stem: np.ndarray
    words: dict[str, float]
    company: np.ndarray
    signs: np.ndarray
    unexplained: float


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    known_terms: Sequence[str] = (),
    max_documents: int = 50_000,
    max_terms: int = 2000,
    max_mentions: int = 500_000,
    key: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Fit a model on a sample of at most `max_documents` documents whose `label` is 1 (toxic) or 0.

    Spark computes document frequencies by label to find candidate words and stems associated with toxic
    documents. All candidates are evaluated, in batches of at most `max_terms`. Uninformative ones are dropped, and
    the rest are fitted jointly with `known_terms`. Each fit collects at most `max_mentions` distinct mentions, and
    a batch that exceeds this is split in half. Exact and near duplicates with the same label count as one document
    containing the union of their words. Null labels are ignored. Unless both classes are present, the lexicon
    contains only `known_terms`.
    """
    known_priors = dict.fromkeys((term.lower() for term in known_terms), _GIVEN_TERM)
    deduplicated = sample_labelled_documents(
        docs, labels, label, max_documents, key, text
    ).distinct()
    # Spark does not coalesce the small shuffle partitions of a cached result.
    num_partitions = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        max_documents // _DOCUMENTS_PER_TASK,
    )
    with cached(
        deduplicated.withColumn("doc", xxhash64("text", "label")).coalesce(
            num_partitions
        )
    ) as texts:
        sample = _group_near_duplicates(texts)
        n_toxic, n_clean = _count_labels(sample)
        candidates = (
            _find_candidate_terms(sample, n_toxic / (n_toxic + n_clean))
            if n_toxic and n_clean
            else []
        )
        candidate_words = [
            term for term in candidates if not term.endswith(STEM_WILDCARD)
        ]

        def collect_inputs(
            terms: list[str],
        ) -> tuple[dict[str, float], dict[str, int], pa.Table]:
            priors = known_priors | {
                term: _FOUND_TERM for term in terms if term not in known_priors
            }
            forms = find_stem_forms(list(priors), candidate_words)
            return (
                priors,
                forms,
                _collect_mentions(sample, list(priors), forms, max_mentions),
            )

        def fit(
            priors: dict[str, float], forms: dict[str, int], mentions: pa.Table
        ) -> ToxicityModel:
            if len(mentions) < max_mentions:
                return _fit_weights(priors, forms, mentions, n_toxic, n_clean)
            covered_docs = sample.filter(col("doc") <= mentions["doc"][-1].as_py())
            return _fit_weights(priors, forms, mentions, *_count_labels(covered_docs))

        def select_terms(batch: list[str]) -> list[list[str]]:
            if len(batch) <= max(max_terms, 1):
                priors, forms, mentions = collect_inputs(batch)
                if (
                    len(mentions) < max_mentions
                    or len(batch) <= 1
                    or _top_terms_dominate(mentions, len(known_priors))
                ):
                    return [_get_confirmed_terms(fit(priors, forms, mentions))]
                del mentions
            return select_terms(batch[: len(batch) // 2]) + select_terms(
                batch[len(batch) // 2 :]
            )

        selected_terms, *other_batches = select_terms(candidates)
        if other_batches:
            # Refit jointly: a harmless word can be selected if the term it co-occurs with was in another batch.
            selected_terms = _get_confirmed_terms(
                fit(*collect_inputs(list(chain(selected_terms, *other_batches))))
            )
        return fit(*collect_inputs(selected_terms))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add `score`, from 0 to 1, and `mentions`: (start, end, term, edits, score) for every mention in the full text.

    Positions are zero-based code point offsets. A word repeated with the same context flags counts once, and a tie
    between two terms goes to the one with stronger evidence. A text without mentions, including a null or empty
    one, gets the model's base rate. Rows are scored independently, so duplicates are preserved and empty input
    produces empty output. Other columns are preserved unless their names collide with the new ones.
    """
    find = MentionFinder(docs.sparkSession, model.terms, model.forms)
    return add_text_columns(
        docs, text, _SCORE_SCHEMA, partial(_score_chunk, model, find)
    )


def _group_near_duplicates(texts: DataFrame) -> DataFrame:
    """Assign the same `doc` id to near duplicates that share a label, and add a `has_copies` flag."""
    groups = near_duplicate_groups(texts, key="doc").select("doc", "component_id")
    duplicate_group_ids = groups.filter("doc != component_id").select("component_id")
    members = materialize(
        groups.join(broadcast(duplicate_group_ids), "component_id", "left_semi")
    )
    has_duplicates = col("component_id").isNotNull()
    doc_id = when(has_duplicates, xxhash64("component_id", "label")).otherwise(
        col("doc")
    )
    joined = texts.join(broadcast(members), "doc", "left")
    return joined.select(
        "label", "text", doc_id.alias("doc"), has_duplicates.alias("has_copies")
    )


def _find_candidate_terms(sample: DataFrame, base_rate: float) -> list[str]:
    """Return the words and stems significantly associated with toxic documents, by descending log-likelihood ratio."""
    unique_docs = sample.filter("NOT has_copies").select("label", "text")
    duplicate_docs = add_text_columns(
        sample.filter("has_copies"), "text", "words array<string>", _list_words
    )
    group_words = duplicate_docs.select(
        "doc", col("label").cast("bigint"), explode("words").alias("word")
    ).distinct()
    counts = unique_docs.mapInArrow(
        _count_words, "word string, toxic bigint, clean bigint"
    )
    counts = counts.union(group_words.select("word", "label", 1 - col("label")))
    sums = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    word_counts = (
        counts.filter(length("word") <= MAX_TERM_LENGTH).groupBy("word").agg(*sums)
    )
    wildcard = lit(STEM_WILDCARD)
    stems = (
        when(length("word") >= n, concat(substring("word", 1, n), wildcard))
        for n in STEM_LENGTHS
    )
    candidates = word_counts.withColumn(
        "term", explode(array_compact(array("word", *stems)))
    )
    term_counts = candidates.groupBy("term").agg(*sums, count("*").alias("words"))
    doc_count = col("toxic") + col("clean")

    def compute_class_llr(observed: Column, rate: float) -> Column:
        return when(
            observed > 0, observed * log(observed / doc_count / rate)
        ).otherwise(0.0)

    llr = compute_class_llr(col("toxic"), base_rate) + compute_class_llr(
        col("clean"), 1 - base_rate
    )
    is_significant_stem = (col("words") >= _MIN_STEM_WORDS) & (llr >= 2 * MIN_EVIDENCE)
    is_significant = when(
        col("term").endswith(STEM_WILDCARD), is_significant_stem
    ).otherwise(llr >= MIN_EVIDENCE)
    meets_odds_ratio = col("toxic") * (
        1 - base_rate
    ) >= _MIN_ODDS_RATIO * base_rate * col("clean")
    ranked = term_counts.filter(meets_odds_ratio & is_significant).orderBy(
        llr.desc(), length("term").desc(), "term"
    )
    return to_list(ranked.select("term").toArrow()["term"])


def _find_word_occurrences(
    chunk: list[bytes],
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, and the text and word indices of each distinct (text, word) pair, sorted by text."""
    *_, words = split_words([text.lower() for text in decode_utf8(chunk)])
    pair_keys = np.sort(
        offsets_to_segment_ids(words.bounds).astype(np.int64) * len(words.distinct)
        + words.codes
    )
    text_idx, word_idx = np.divmod(
        pair_keys[np.diff(pair_keys, prepend=-1) > 0], len(words.distinct)
    )
    return (
        pa.array(decode_lowercase_words(words.distinct), pa.string()),
        text_idx,
        word_idx,
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for is_toxic, chunk in iter_chunks_by_label(batch):
            vocabulary, _, word_idx = _find_word_occurrences(chunk)
            counts = np.bincount(word_idx)
            yield pa.record_batch(
                {
                    "word": vocabulary,
                    "toxic": counts * is_toxic,
                    "clean": counts * (not is_toxic),
                }
            )


def _list_words(chunk: list[bytes]) -> tuple[pa.ListArray]:
    vocabulary, text_idx, word_idx = _find_word_occurrences(chunk)
    offsets = np.searchsorted(text_idx, np.arange(len(chunk) + 1))
    return (
        pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), vocabulary.take(word_idx)
        ),
    )


def _count_labels(sample: DataFrame) -> tuple[int, int]:
    return (
        sample.select("doc", "label")
        .distinct()
        .agg(count_if("label"), count_if(~col("label")))
        .first()
    )


def _get_confirmed_terms(model: ToxicityModel) -> list[str]:
    return list(compress(model.terms, model.offence >= _MIN_TERM_LOG_ODDS))


def _top_terms_dominate(mentions: pa.Table, n_terms: int) -> bool:
    """Check whether the first `n_terms` terms account for most mentions, so splitting the batch would barely help."""
    return 2 * np.count_nonzero(mentions["term"].to_numpy() < n_terms) > len(mentions)


def _collect_mentions(
    sample: DataFrame, terms: list[str], forms: dict[str, int], limit: int
) -> pa.Table:
    """Collect up to `limit` distinct mentions to the driver, ordered by the `doc` hash."""
    find = MentionFinder(sample.sparkSession, terms, forms)
    with_mentions = add_text_columns(
        sample, "text", _MENTIONS_SCHEMA, partial(_list_mentions, find)
    )
    mentions = with_mentions.select("doc", "label", inline(array_distinct("mentions")))
    grouped = mentions.groupBy("doc", "label", "word", "term", "edits", "signs")
    return (
        grouped.agg(F.max("text_words").alias("text_words"))
        .orderBy("doc", "word", "signs")
        .limit(limit)
        .toArrow()
    )


def _list_mentions(find: MentionFinder, chunk: list[bytes]) -> tuple[pa.ListArray]:
    mentions, _, _ = find(chunk)
    words = pa.array(mentions.words, pa.string())
    fields = {
        "term": mentions.terms,
        "edits": mentions.edits,
        "signs": mentions.signs,
        "text_words": mentions.text_words,
    }
    return (build_struct_lists(mentions.bounds, word=words, **fields),)


class _MentionFeatures:
    """Features of a batch of mentions, independent of the fitted weights."""

    def __init__(self, lexicon: list[str], mentions: Mentions):
        encoded = pa.array(mentions.words, pa.string()).dictionary_encode()
        self.words = to_list(encoded.dictionary)
        self.word_of = encoded.indices.to_numpy()
        is_stem = np.array([term.endswith(STEM_WILDCARD) for term in lexicon], bool)[
            mentions.terms
        ]
        self.terms = mentions.terms
        self.is_exact = (mentions.edits == 0) & ~is_stem
        self.is_edited_stem = is_stem & (mentions.edits > 0)
        self.signs = (mentions.signs[:, None] & np.array(CONTEXT_FLAGS) > 0).astype(
            float
        )

        # A fuzzy match is more likely genuine if it is long for its edit distance, has digits, or addresses someone.
        lengths = np.array([len(word) for word in self.words])[self.word_of]
        has_digits = np.array([any(map(str.isdigit, word)) for word in self.words])[
            self.word_of
        ]
        # A stem matches any suffix, so suffix length carries no signal.
        lengths = np.where(
            is_stem,
            np.array([len(term) - 1 for term in lexicon])[mentions.terms],
            lengths,
        )
        similarity = np.where(
            is_stem & ~self.is_edited_stem, 1.0, 0.4 * lengths - 3.5 * mentions.edits
        )
        self.likeness = (
            similarity + 3.0 * has_digits + 2.0 * (mentions.signs & ADDRESSED > 0)
        )

        text_idx = offsets_to_segment_ids(mentions.bounds)
        # Many harmless words fuzzily match a stem, so exclude those from other mentions' co-occurrence counts.
        unique_pairs = np.unique(
            np.array([text_idx, self.word_of])[:, ~self.is_edited_stem], axis=1
        )
        n_matched_words = (
            np.bincount(unique_pairs[0], minlength=len(mentions.bounds))[text_idx]
            + self.is_edited_stem
        )
        self.company = np.log(
            np.column_stack(
                [n_matched_words, 1 + mentions.text_words / _SHORT_TEXT_WORDS]
            )
        )

    def factors(
        self,
        offence: np.ndarray,
        fuzzy_match: np.ndarray,
        edited_stem: np.ndarray,
        word_weights: np.ndarray,
        cooccurrence: np.ndarray,
        context: np.ndarray,
    ) -> np.ndarray:
        """Return three rows of probabilities: the term is offensive, the match is genuine, and the usage is abusive."""
        term_logits = (
            fuzzy_match[self.terms] + edited_stem[self.terms] * self.is_edited_stem
        )
        fuzzy_logits = (
            self.likeness
            + term_logits
            + word_weights[self.word_of]
            + self.company @ cooccurrence
        )
        match_logits = np.where(self.is_exact, np.inf, fuzzy_logits)
        return sigmoid(
            np.array(
                [
                    offence[self.terms],
                    match_logits,
                    _BASE_MENTION_LOG_ODDS + self.signs @ context,
                ]
            )
        )


def _fit_weights(
    offence_priors: dict[str, float],
    forms: dict[str, int],
    mentions: pa.Table,
    n_toxic: int,
    n_clean: int,
) -> ToxicityModel:
    """Fit the weights by MAP estimation on a sample of `n_toxic` toxic and `n_clean` clean documents."""
    terms = list(offence_priors)
    offence = list(offence_priors.values())
    _, doc_starts, doc_idx = np.unique(
        mentions["doc"].to_numpy(), return_index=True, return_inverse=True
    )
    fields = (
        mentions[name].to_numpy() for name in ("term", "edits", "signs", "text_words")
    )
    features = _MentionFeatures(
        terms,
        Mentions(
            np.append(doc_starts, len(doc_idx)), to_list(mentions["word"]), *fields
        ),
    )
    # Represent documents without mentions as two extra rows, one per label, weighted by document count.
    labels = mentions["label"].to_numpy()[doc_starts]
    sample_weights = np.append(
        np.ones(len(labels)), [n_toxic - labels.sum(), n_clean - (~labels).sum()]
    )
    labels = np.append(labels, [True, False])
    term_zeros = np.zeros(len(terms))
    priors = [
        offence,
        term_zeros,
        term_zeros,
        np.zeros(len(features.words)),
        [0, 0],
        _CONTEXT_FLAG_WEIGHTS,
        [_BACKGROUND_LOG_ODDS],
    ]
    split_indices = np.cumsum([len(prior) for prior in priors])[:-1]

    def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        *weights, background = np.split(parameters, split_indices)
        factors = features.factors(*weights)
        probs = _joint_probabilities(factors)
        hazards = np.logaddexp(0, background) + np.bincount(
            doc_idx, -np.log1p(-probs), len(labels)
        )
        scores = np.maximum(-np.expm1(-hazards), np.finfo(float).eps)
        hazard_grad = sample_weights * (1 - labels / scores)
        offence_grad, match_grad, context_grad = (
            hazard_grad[doc_idx] * probs / (1 - probs) * (1 - factors)
        )
        gradient = [
            np.bincount(features.terms, offence_grad, len(terms)),
            np.bincount(features.terms, match_grad, len(terms)),
            np.bincount(
                features.terms, match_grad * features.is_edited_stem, len(terms)
            ),
            np.bincount(features.word_of, match_grad, len(features.words)),
            match_grad @ features.company,
            context_grad @ features.signs,
            hazard_grad.sum() * sigmoid(background),
        ]
        return sample_weights @ np.where(
            labels, -np.log(scores), hazards
        ), np.concatenate(gradient)

    fitted = fit_map_weights(loss, np.concatenate(priors), _PRIOR_STD)
    (
        offence,
        fuzzy_match,
        edited_stem,
        word_weights,
        cooccurrence,
        context,
        (background,),
    ) = np.split(fitted, split_indices)
    weight_by_word = dict(zip(features.words, word_weights.tolist(), strict=True))
    return ToxicityModel(
        terms,
        forms,
        offence,
        fuzzy_match,
        edited_stem,
        weight_by_word,
        cooccurrence,
        context,
        background,
    )


def _joint_probabilities(factors: np.ndarray) -> np.ndarray:
    return np.minimum(factors.prod(axis=0), 1 - 1e-12)


def _score_chunk(
    model: ToxicityModel, find: MentionFinder, chunk: list[bytes]
) -> tuple[np.ndarray, pa.ListArray]:
    mentions, starts, ends = find(chunk)
    features = _MentionFeatures(model.terms, mentions)
    text_idx = offsets_to_segment_ids(mentions.bounds)
    word_weights = np.array([model.words.get(word, 0.0) for word in features.words])
    weights = (
        model.offence,
        model.near_miss,
        model.edited_stem,
        word_weights,
        model.company,
        model.signs,
    )
    probs = _joint_probabilities(features.factors(*weights))
    _, unique_idx = np.unique(
        [text_idx, features.word_of, mentions.signs], axis=1, return_index=True
    )
    hazards = np.logaddexp(0, model.unexplained) + np.bincount(
        text_idx[unique_idx], -np.log1p(-probs[unique_idx]), len(chunk)
    )
    terms = pa.array([model.terms[term] for term in mentions.terms], pa.string())
    mention_lists = build_struct_lists(
        mentions.bounds,
        start=starts,
        end=ends,
        term=terms,
        edits=mentions.edits,
        score=probs,
    )
    return -np.expm1(-hazards), mention_lists
