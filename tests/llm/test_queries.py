"""Tests for the corpus queries on sample, edge-case and empty tables."""

import hashlib
import zlib
from itertools import accumulate

import pytest
from pyspark.sql.functions import avg, col, expr, lit, when

from tallyworks.llm import expected_sql, queries
from tallyworks.llm.piece_model import load_piece_model
from tallyworks.llm.tables import (
    PIECE_MODEL,
    WORD_TOKENIZER,
    load_corpus_table,
    resolve_tokenizer_path,
)
from tallyworks.plans.registry import get_public_functions
from tests.llm.corpus import collect_column, read_texts
from tests.llm.test_pieces import encode_with_sentencepiece
from tests.llm.test_pii import REFERENCE_RULES, plain_spans
from tests.llm.test_simhash import brute_force_components
from tests.llm.test_token_files import checksum, get_expected_token_ids
from tests.support import assert_matches_sql

CLASSIFIERS = [queries.language_id, queries.quality_scores, queries.toxicity_scores]


@pytest.fixture(params=["sample_dir", "odd_corpus_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.nearest_vectors, expected_sql.NEAREST_VECTORS, id="search"
        ),
        pytest.param(
            queries.benchmark_contamination,
            expected_sql.BENCHMARK_CONTAMINATION,
            id="contamination",
        ),
    ],
)
def test_query_matches_reference_sql(spark, folder, query, sql):
    assert_matches_sql(query(spark, folder), sql, folder)


@pytest.mark.parametrize(
    ("query", "table", "is_right", "least"),
    [
        (queries.language_id, "documents", "lang_pred = lang", 0.99),
        (queries.quality_scores, "labels", "predicted = quality", 0.97),
        (queries.toxicity_scores, "labels", "predicted = toxic", 0.95),
    ],
)
def test_held_out_accuracy(spark, sample_dir, query, table, is_right, least):
    eval_df = (
        query(spark, sample_dir)
        .filter("held_out")
        .join(load_corpus_table(spark, sample_dir, table), "doc_id")
    )
    assert eval_df.agg(avg(expr(is_right).cast("int"))).first()[0] >= least


@pytest.mark.parametrize("query", CLASSIFIERS)
def test_classifier_scores_every_row_without_label_leakage(
    spark, odd_corpus_dir, tmp_path, query
):
    held_out = [
        zlib.crc32(str(n).encode()) % 4 == 2
        for n in range(len(read_texts(odd_corpus_dir)))
    ]
    is_held_out = col("doc_id").isin([n for n, flag in enumerate(held_out) if flag])
    flipped_labels = {name: 1 - col(name) for name in ("quality", "toxic")}
    for name, overrides in {
        "documents": {"lang": lit("xx"), "source": lit("xx")},
        "labels": flipped_labels,
    }.items():
        exprs = {
            column: when(is_held_out, value).otherwise(col(column))
            for column, value in overrides.items()
        }
        load_corpus_table(spark, odd_corpus_dir, name).withColumns(exprs).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )

    result = query(spark, odd_corpus_dir)
    scores = collect_column(result, "score")
    assert collect_column(result, "held_out") == held_out and all(
        0 <= score <= 1 for score in scores
    )
    assert collect_column(query(spark, str(tmp_path)), "score") == pytest.approx(scores)


def test_shard_sizes_are_balanced(spark, sample_dir):
    shard_sizes = dict(
        queries.shard_plan(spark, sample_dir).groupBy("shard").sum("size").collect()
    )
    assert sorted(shard_sizes) == list(range(40))
    assert sorted(shard_sizes.values())[-2] - min(shard_sizes.values()) < 0.01 * min(
        shard_sizes.values()
    )


def test_simhash_groups_match_brute_force(spark, sample_dir):
    rows = queries.simhash_groups(spark, sample_dir).orderBy("doc_id").collect()
    fingerprints = [int(row.fingerprint, 16) for row in rows]
    assert [row.fingerprint for row in rows] == [
        f"{value:016x}" for value in fingerprints
    ]
    assert [row.component_id for row in rows] == brute_force_components(fingerprints)


def test_token_store_matches_tokenizer_output(spark, folder):
    ids = get_expected_token_ids(WORD_TOKENIZER, read_texts(folder))
    offsets = accumulate(map(len, ids), initial=0)
    expected = zip(
        range(len(ids)), offsets, map(len, ids), map(checksum, ids), strict=False
    )
    assert sorted(queries.token_store(spark, folder).collect()) == list(expected)


def test_piece_ids_match_sentencepiece(spark, sample_dir):
    expected = encode_with_sentencepiece(
        load_piece_model(resolve_tokenizer_path(PIECE_MODEL)), read_texts(sample_dir)
    )
    assert (
        collect_column(
            queries.sentence_pieces(spark, sample_dir).filter("round_trip"), "ids"
        )
        == expected
    )


def test_pii_counts_and_hashes_match_reference(spark, folder):
    rows = sorted(queries.personal_data(spark, folder).collect())
    for row, spans in zip(rows, map(plain_spans, read_texts(folder)), strict=True):
        serialized = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        assert list(row[1:5]) == [
            sum(span[2] == kind for span in spans) for kind in REFERENCE_RULES
        ]
        assert row.base_sha256 == hashlib.sha256(
            serialized.encode()
        ).hexdigest() and row.spans.startswith(serialized)


@pytest.mark.parametrize("query", get_public_functions(queries).values())
def test_empty_tables_return_no_rows(spark, empty_corpus_dir, query):
    assert query(spark, empty_corpus_dir).collect() == []
