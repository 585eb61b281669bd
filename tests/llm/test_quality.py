from itertools import product

import numpy as np
import pytest

from tallyworks.llm.crf import ChainCrf
from tallyworks.llm.quality import MIN_SCORE, fit_quality_model, score_quality
from tests.llm.corpus import (
    assert_row_wise_operator,
    collect_column,
    create_corpus_table,
    documents,
    junk,
    prose,
)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        junk(n) if n % 4 == 0 else prose(n, lines=1 + n % 7) for n in range(200)
    ] + [None, ""]
    labels = create_corpus_table(
        spark, "labels", [(n, int(n % 4 != 0), None) for n in range(202)]
    )
    return fit_quality_model(documents(spark, texts), labels)


def test_forward_backward_matches_brute_force_enumeration():
    log_odds = np.array([0.3, -2.0, 1.1, 0.0, 4.0, -0.7])
    edge_mask = np.array([1, 1, 0, 1, 1])
    label_sequences = np.array(list(product([0, 1], repeat=6)))
    agreements = label_sequences[:, 1:] == label_sequences[:, :-1]
    weights = np.exp(label_sequences @ log_odds + 1.3 * (agreements @ edge_mask))
    marginals = ChainCrf(np.zeros(0), 0.0, 1.3).marginals(log_odds, edge_mask)
    assert np.allclose(marginals.ones, weights @ label_sequences / weights.sum())
    assert np.allclose(marginals.agreements, weights @ agreements / weights.sum())
    assert np.isclose(marginals.log_partition, np.log(weights.sum()))


def test_classifies_unseen_documents(spark, model):
    texts = [
        *(prose(n) for n in range(1000, 1030)),
        *(junk(n) for n in range(1000, 1030)),
    ]
    scores = collect_column(score_quality(documents(spark, texts), model), "score")
    assert [score >= MIN_SCORE for score in scores] == [True] * 30 + [False] * 30
    assert model.coupling > 0


def test_labels_each_line_and_weights_score_by_line_length(spark, model):
    text = f"{prose(2000, lines=5)} é😀\n\n  \n{junk(2001)}"
    (row,) = score_quality(documents(spark, [text]), model).collect()
    assert [text[line.start : line.end] for line in row.lines] == [
        line for line in text.split("\n") if line.strip()
    ]
    assert [line.is_good for line in row.lines[:3] + row.lines[-3:]] == [True] * 3 + [
        False
    ] * 3
    lengths = [line.end - line.start for line in row.lines]
    assert row.score == pytest.approx(
        np.average([line.p_good for line in row.lines], weights=lengths)
    )


def test_low_quality_lines_late_in_long_text_lower_score(spark, model):
    text = "\n".join([prose(7)] * 2000 + [junk(8)] * 2000)
    assert (
        0.05
        < collect_column(score_quality(documents(spark, [text]), model), "score")[0]
        < 0.5
    )


def test_null_and_blank_texts_score_zero(spark, model):
    assert (
        collect_column(
            score_quality(documents(spark, [None, "", " \n\t"]), model), "score"
        )
        == [0.0] * 3
    )


def test_untrained_model_accepts_all_texts(spark):
    docs = documents(spark, [prose(1), junk(1)])
    untrained_model = fit_quality_model(
        docs, create_corpus_table(spark, "labels", [(0, None, None)])
    )
    assert (
        min(collect_column(score_quality(docs, untrained_model), "score")) >= MIN_SCORE
    )


def test_handles_edge_case_rows(spark, model):
    assert_row_wise_operator(
        spark, lambda docs: score_quality(docs, model), ["score", "lines"]
    )


def test_text_spanning_multiple_blocks_is_scored_as_one_crf_chain(spark, model):
    scored_df = score_quality(documents(spark, ["The quiet river.\n" * 60_000]), model)
    row = scored_df.selectExpr(
        "size(lines)", "slice(lines.p_good, 100, 59800) AS p"
    ).first()
    assert row[0] == 60_000 and max(row.p) == pytest.approx(min(row.p), rel=1e-9)
