"""Small synthetic test corpora and shared assertions for row-wise operators."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyworks.llm.tables import SCHEMAS
from tallyworks.sources.tables import literal_table

WORDS = (
    "the a of and in to with over under river valley market winter garden teacher letter window harbour bridge "
    "morning village station music carried opened walked found painted remembered followed quiet narrow early "
    "bright heavy distant slowly often never together because although before"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n\n",
    "x",
    "12345 !!!",
    "nul \0 inside",
    "İstanbul STRASSE ǅ ΟΔΟΣ",
    "é ́ 😀😀 漢字 かな end",
    "trailing line feed\n",
    "y" * 20_000,
    "very long text " * 20_000,
]


def prose(seed: int, lines: int = 4, words: int = 14) -> str:
    """Generate synthetic text with one random sentence per line."""
    rng = random.Random(seed)
    sentences = (
        " ".join(rng.choices(WORDS, k=rng.randint(words // 2, words)))
        for _ in range(lines)
    )
    return "\n".join(f"{sentence.capitalize()}." for sentence in sentences)


def junk(seed: int) -> str:
    """Generate low-quality text by corrupting prose with all caps, symbols or repeated words."""
    corrupt = [
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word}###",
        lambda word: " ".join([word] * 6),
    ][seed % 3]
    return "\n".join(
        " ".join(map(corrupt, line.split())) for line in prose(seed).split("\n")
    )


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame, with sequential IDs from 0 unless `ids` is given."""
    pairs = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    rows = [
        (doc_id, text, None, None, None if text is None else len(text))
        for doc_id, text in pairs
    ]
    return literal_table(spark, rows, SCHEMAS["documents"])


def create_corpus_table(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence]
) -> DataFrame:
    return literal_table(spark, rows, SCHEMAS[table_name])


def collect_column(df: DataFrame, column_name: str) -> list:
    """Collect a column's values, ordered by doc_id."""
    return (
        df.select("doc_id", col(column_name).alias("value"))
        .toArrow()
        .sort_by("doc_id")["value"]
        .to_pylist()
    )


def read_texts(data_dir: str) -> list[str]:
    """Read the document texts in a data directory, ordered by doc_id."""
    return (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def assert_row_wise_operator(
    spark: SparkSession,
    operator: Callable[[DataFrame], DataFrame],
    output_cols: Sequence[str],
) -> None:
    """Assert that edge-case, duplicate and null-key rows are kept, output columns overwritten, and empty input handled."""
    texts = [*EDGE_CASE_TEXTS, prose(1), prose(1), prose(1)]
    docs = documents(spark, texts, [*range(len(EDGE_CASE_TEXTS)), 99, 99, None])
    passthrough_cols = [
        name
        for name in ("row", "key", "found", "value", "col", "label", "_1")
        if name not in output_cols
    ]
    result = operator(
        docs.withColumns(
            {name: lit("mine") for name in [*output_cols, *passthrough_cols]}
        )
    ).toArrow()

    assert sorted(result.column_names) == sorted(
        {*docs.columns, *output_cols, *passthrough_cols}
    )
    assert sorted(result["text"].to_pylist(), key=repr) == sorted(texts, key=repr)
    assert all(set(result[name].to_pylist()) == {"mine"} for name in passthrough_cols)
    assert all(
        result[name].null_count == 0 and "mine" not in result[name].to_pylist()
        for name in output_cols
    )
    duplicates = [
        [row[name] for name in output_cols]
        for row in result.to_pylist()
        if row["text"] == prose(1)
    ]
    assert (
        _round_if_float(duplicates[0])
        == _round_if_float(duplicates[1])
        == _round_if_float(duplicates[2])
    )
    assert operator(documents(spark, [])).collect() == []


def _round_if_float(value):
    if isinstance(value, dict):
        return _round_if_float(list(value.values()))
    if isinstance(value, list):
        return [_round_if_float(item) for item in value]
    return round(value, 9) if isinstance(value, float) else value
