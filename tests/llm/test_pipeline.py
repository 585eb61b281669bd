import pytest
from pyspark.sql.functions import lit, raise_error

import corpus_pipeline
from tallyworks.llm.decontamination import REDACTION_MARKER
from tallyworks.llm.tables import DOCUMENT_COLUMNS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_corpus_table,
    documents,
    junk,
    prose,
)


def test_drops_or_redacts_bad_documents_and_keeps_clean_ones(spark, tmp_path):
    benchmark_text = prose(500, lines=1, words=30)
    long_text = prose(501, lines=150)
    clean = [*(prose(n, lines=1 + n % 6) for n in range(60)), long_text]
    # The email address is synthetic.
    redactions = {
        f"{prose(502, lines=8)}\n{benchmark_text}": f"{prose(502, lines=8)}\n{REDACTION_MARKER}.",
        f"{prose(503, lines=8)} Write to jo@example.org soon.": f"{prose(503, lines=8)} Write to [EMAIL] soon.",
    }
    dropped = [clean[5], f"{long_text} Again.", benchmark_text, None, ""]
    texts = [*clean, *redactions, *dropped, *map(junk, range(600, 630))]
    labels = [
        (n, int(n < len(clean)), None)
        for n in [*range(len(clean)), *range(len(texts) - 30, len(texts))]
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    create_corpus_table(spark, "labels", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    create_corpus_table(spark, "benchmark", [(1, benchmark_text)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    rows = corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(row.doc_id, row.text) for row in rows] == list(
        enumerate([*clean, *redactions.values()])
    )
    assert all(
        row.n_chars == len(row.text)
        and row.round_trip
        and row.n_tokens == len(row.ids) > 0
        for row in rows
    )


@pytest.mark.parametrize(
    ("stage", "blank_rows", "copies"),
    [
        (corpus_pipeline.keep_good_quality, 0, 3),
        (corpus_pipeline.keep_one_of_each_group, 1, 1),
        (corpus_pipeline.cut_benchmark_passages, 4, 3),
        (corpus_pipeline.mask_personal_data, 4, 3),
        (corpus_pipeline.encode_as_pieces, 4, 3),
    ],
)
def test_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, odd_corpus_dir, stage, blank_rows, copies
):
    docs = documents(
        spark,
        [*EDGE_CASE_TEXTS, *[prose(77)] * 3],
        [*range(len(EDGE_CASE_TEXTS)), 99, 99, None],
    )
    colliding_cols = [
        "score",
        "lines",
        "fingerprint",
        "key",
        "row",
        "n_hit",
        "pii",
        "ids",
        "text_before",
    ]
    result = stage(
        spark,
        docs.withColumns({name: lit("mine") for name in colliding_cols}),
        odd_corpus_dir,
    )
    texts = [row.text for row in result.collect()]
    assert result.dtypes[: len(DOCUMENT_COLUMNS)] == docs.dtypes
    assert result.columns == docs.columns or stage is corpus_pipeline.STAGES[-1][1]
    assert (
        sum(not (text or "").strip() for text in texts) == blank_rows
        and texts.count(prose(77)) == copies
    )


def test_empty_corpus_produces_empty_output(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).collect() == []


def test_resumes_after_last_completed_stage(
    spark, odd_corpus_dir, tmp_path, monkeypatch
):
    def spy_stage(_spark, docs, _data_dir):
        calls.append(docs)
        return docs.filter("doc_id < 3")

    calls = []
    failing_stage = (
        "second",
        lambda _spark, docs, _data_dir: docs.filter(
            raise_error("lost").cast("boolean")
        ),
    )
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", spy_stage), failing_stage]
    )
    with pytest.raises(Exception, match="lost"):
        corpus_pipeline.run(spark, odd_corpus_dir, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", spy_stage), ("second", corpus_pipeline.mask_personal_data)],
    )
    assert (
        corpus_pipeline.run(spark, odd_corpus_dir, str(tmp_path)).count() == 3
        and len(calls) == 1
    )
