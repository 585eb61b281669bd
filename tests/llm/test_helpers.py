import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tallyworks.llm import batches
from tallyworks.llm.spans import covered_length, replace_spans, running_sums
from tallyworks.llm.training import sample_labelled_documents, fit_map_weights
from tallyworks.llm.words import PackedTexts, WordCache, WordSpans
from tallyworks.sources.tables import literal_table
from tests.llm.corpus import create_corpus_table, documents


def test_chunking_preserves_text_boundaries_and_order():
    texts = [b"a" * (batches.CHUNK_BYTES // 2 + 1)] * 3 + [
        b"",
        b"b" * 3 * batches.CHUNK_BYTES,
        b"c",
    ]
    chunks = list(batches.iter_chunks(pa.array(texts)))
    assert [len(chunk) for chunk in chunks] == [2, 3, 1]
    assert sum(chunks, []) == texts


def test_word_spans_do_not_cross_text_boundaries():
    texts = PackedTexts.of_bytes([b"ab cd", b"", b"ab", b" "])
    words = WordSpans(texts, texts.units != ord(" "))
    assert [words.distinct[code] for code in words.codes] == [b"ab", b"cd", b"ab"]
    assert words.bounds.tolist() == [0, 2, 2, 3, 3]


@pytest.mark.parametrize(
    ("max_bytes", "most_computed"), [(64, 2000), (2000, 1800), (2**22, 220)]
)
def test_word_cache_returns_correct_results_at_any_size(
    spark, max_bytes, most_computed
):
    """Run 2000 lookups over 200 words. Slot collisions cause evictions even in a large cache."""

    def compute(words):
        cache_misses.extend(words)
        return [word * (int(word) % 4) for word in words]

    cache_misses = []
    rng = random.Random(0)
    cache = WordCache(spark, compute, max_bytes)
    for batch_size in [0, *[20] * 100]:
        words = [b"%d" % number for number in rng.sample(range(200), batch_size)]
        assert cache.look_up(words).to_pylist() == [
            word * (int(word) % 4) for word in words
        ]
    assert len(cache_misses) <= most_computed


def test_running_sums_accumulate_across_block_boundaries(spark):
    arrays = [[5], list(range(256)), list(range(257)), list(range(1000))]
    df = literal_table(spark, [(values,) for values in arrays], "v array<int>").select(
        running_sums(col("v"))
    )
    assert [row[0] for row in df.collect()] == [
        list(accumulate(values)) for values in arrays
    ]


def test_overlapping_spans_are_counted_and_replaced_once(spark):
    rng, cases = random.Random(0), []
    for length in (1, 30, 1024, 2048, 5000):
        text = "".join(rng.choices("aé😀\n\r", k=length))
        starts = [rng.randrange(length) for _ in range(length // 10 + 1)]
        cases.append(
            (
                text,
                [(start, min(length, start + rng.randint(1, 15))) for start in starts],
            )
        )
    df = literal_table(
        spark, cases, "text string, spans array<struct<start: int, end: int>>"
    )
    spans = col("spans")
    redacted_col = replace_spans(col("text"), spans, lambda _: lit(""))
    result = df.select(redacted_col, covered_length(spans.start, spans.end))
    for (text, text_spans), (redacted_text, num_covered) in zip(
        cases, result.collect(), strict=True
    ):
        covered_offsets = {
            offset for start, end in text_spans for offset in range(start, end)
        }
        assert redacted_text == "".join(
            char for offset, char in enumerate(text) if offset not in covered_offsets
        )
        assert num_covered == len(covered_offsets)


def test_optimiser_converges_to_ridge_solution():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(50, 4))
    y = rng.normal(size=50)
    weights = fit_map_weights(
        lambda w: (sum((x @ w - y) ** 2) / 2, x.T @ (x @ w - y)),
        np.ones(4),
        0.5,
        tolerance=1e-14,
    )
    assert np.allclose(
        weights, np.linalg.solve(x.T @ x + 4 * np.eye(4), x.T @ y + 4), atol=1e-5
    )


def test_labelled_sample_respects_limit_and_skips_invalid_labels(spark):
    docs = documents(spark, map(str, range(20)))
    annotations = [
        (0, None),
        (1, 7),
        (2, 0),
        (2, 1),
        (None, 1),
        (3, 1),
        *((n, n % 2) for n in range(3, 20)),
    ]
    labels = create_corpus_table(
        spark, "labels", [(*annotation, None) for annotation in annotations]
    )
    full_sample = {
        (int(row.text), row.label)
        for row in sample_labelled_documents(docs, labels, "quality", 100).collect()
    }
    assert full_sample == {(n, n % 2 == 1) for n in range(3, 20)}
    assert sample_labelled_documents(docs, labels, "quality", 5).count() == 5
