from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tallyworks.llm.tables import SCHEMAS
from tests.llm.corpus import EDGE_CASE_TEXTS, create_corpus_table, junk, prose
from tests.support import INF, NAN


@pytest.fixture(scope="session")
def odd_corpus_dir(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Small corpus tables with nulls in every column but the keys, copies, and empty and very long texts."""
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "",
        *(prose(seed % 20) for seed in range(30)),
        *map(junk, range(12)),
    ]
    vectors = [
        None,
        [0.5, None],
        [NAN, 1.0],
        [INF, 1.0],
        [0.0, -0.0],
        *([n % 5 / 4, -n / 30] for n in range(40)),
    ]
    tables = {
        "documents": [
            (n, text, [None, "en", "de"][n % 3], None, None)
            for n, text in enumerate(texts)
        ],
        "labels": [
            (n, None if n < 14 else int(n < 44), [None, 0, 0, 1][n % 4])
            for n in range(70)
        ],
        "benchmark": [
            (1, None),
            (2, ""),
            (10, prose(3)),
            (9, prose(3)),
            (4, "X"),
            (5, "LONG, text"),
        ],
        "embeddings": [
            (n, vector, None) for n, vector in enumerate(vectors + vectors[5:9])
        ],
    }
    return _write_tables(spark, tmp_path_factory.mktemp("odd-corpus"), tables)


@pytest.fixture(scope="session")
def empty_corpus_dir(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return _write_tables(
        spark, tmp_path_factory.mktemp("empty-corpus"), dict.fromkeys(SCHEMAS, [])
    )


def _write_tables(
    spark: SparkSession, output_dir: Path, tables: dict[str, list]
) -> str:
    for table_name, rows in tables.items():
        pq.write_table(
            create_corpus_table(spark, table_name, rows).toArrow(),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)
