import random
import re
import string
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.orc as orc
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit, spark_partition_id
from tokenizers import Tokenizer

from tallyworks.llm.tables import WORD_TOKENIZER, resolve_tokenizer_path
from tallyworks.llm.token_files import (
    OrcLayout,
    ids_crc32,
    read_token_files,
    write_token_files,
)
from tallyworks.llm.token_ids import Vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import get_query_plan, session_setting

NUM_STORED_DOCUMENTS = 12_000


def get_expected_token_ids(
    tokenizer_name: str, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def count_scanned_rows(df) -> int:
    """Return the number of rows output by the token file scan, before Spark's post-scan filter."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """Write a token store as a single ORC file with small stripes and even document IDs."""
    path = tmp_path_factory.mktemp("tokens") / "store"
    docs = documents(
        spark,
        map(prose, range(NUM_STORED_DOCUMENTS)),
        range(0, 2 * NUM_STORED_DOCUMENTS, 2),
    )
    vocabulary = Vocabulary(
        resolve_tokenizer_path(WORD_TOKENIZER), 2, splits_at_spaces=True
    )
    with session_setting(spark, "spark.sql.shuffle.partitions", "1"):
        write_token_files(
            docs, str(path), vocabulary, OrcLayout(stripe_bytes=64 * 1024)
        )
    return path


@pytest.mark.parametrize(
    ("name", "by_word"), [(WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_round_trip_in_document_order(spark, tmp_path, name, by_word):
    texts = [
        *EDGE_CASE_TEXTS,
        "it's a<|endoftext|>b ' s\x1cc\x85d",
        "a",
        "b",
        "b",
        *map(prose, range(40)),
    ]
    doc_ids = [None, *range(-5, len(EDGE_CASE_TEXTS) - 5), 50, 50, 50, *range(100, 140)]
    docs = documents(spark, texts[::-1], doc_ids[::-1]).withColumns(
        {"ids": lit("mine"), "part": lit("mine")}
    )
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        write_token_files(
            docs, str(tmp_path), Vocabulary(resolve_tokenizer_path(name), 2, by_word)
        )

    ids = get_expected_token_ids(name, texts)
    offsets = accumulate(map(len, ids), initial=0)
    actual = (
        read_token_files(spark, str(tmp_path))
        .withColumn("crc", ids_crc32("ids"))
        .orderBy("start")
        .collect()
    )
    assert actual == list(
        zip(doc_ids, offsets, map(len, ids), ids, map(checksum, ids), strict=False)
    )
    files = sorted((tmp_path / "tokens").glob("*.orc"))
    assert (
        len(files) > 1
        and [
            doc_id
            for file in files
            for doc_id in orc.read_table(file)["doc_id"].to_pylist()
        ]
        == doc_ids
    )


def test_per_word_encoding_matches_tokenizer_on_fuzzed_text(spark):
    edge_cases = [
        "<|endoftext|>",
        "<|Endoftext|>",
        "'s",
        "'LL",
        " Ab",
        " J",
        *"\u030c\u0338\u0301İΣß\xa0\x1c漢😀",
    ]
    fragments = [*string.printable, *edge_cases * 3, *" aes" * 8]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(5000)]
    encode = Vocabulary(
        resolve_tokenizer_path(WORD_TOKENIZER), 2, splits_at_spaces=True
    ).encoder(spark)
    actual = encode([text.encode() for text in texts]).to_pylist()
    assert [[*ids, 2] for ids in actual] == get_expected_token_ids(
        WORD_TOKENIZER, texts
    )


def test_stripes_have_run_length_encoding_row_indexes_and_bloom_filters(spark, store):
    (file,) = (store / "tokens").glob("*.orc")
    orc_file = spark._jvm.org.apache.orc.OrcFile
    options = orc_file.readerOptions(spark._jsc.hadoopConfiguration())
    reader = orc_file.createReader(
        spark._jvm.org.apache.hadoop.fs.Path(str(file)), options
    )
    footer = " ".join(
        reader.rows().readStripeFooter(reader.getStripes()[0]).toString().split()
    )
    assert len(reader.getStripes()) > 2 and reader.getRowIndexStride() == 1000
    assert re.findall(r"BLOOM_FILTER_UTF8 column: (\d+)", footer) == ["1"]
    assert "ROW_INDEX column: 1" in footer and footer.count("DIRECT_V2") == 6


def test_stripes_of_one_file_are_read_by_multiple_tasks(spark, store):
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "100k"):
        counts = (
            read_token_files(spark, str(store))
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert (
        len(counts) > 2 and sum(row["count"] for row in counts) == NUM_STORED_DOCUMENTS
    )


def test_lookup_scans_one_row_group_and_none_for_missing_id(spark, store):
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        hit_df, miss_df = (
            read_token_files(spark, str(store), [doc_id]) for doc_id in (9000, 9001)
        )
        assert [
            row.ids for row in hit_df.select("ids").collect()
        ] == get_expected_token_ids(WORD_TOKENIZER, [prose(4500)])
        assert (
            0 < count_scanned_rows(hit_df) <= 1000 and count_scanned_rows(miss_df) == 0
        )
        assert "hashpartitioning" not in get_query_plan(hit_df)


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    vocabulary = Vocabulary(resolve_tokenizer_path(WORD_TOKENIZER), 2)
    write_token_files(documents(spark, []), str(tmp_path), vocabulary)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException):
        write_token_files(documents(spark, ["a"]), str(tmp_path), vocabulary)
