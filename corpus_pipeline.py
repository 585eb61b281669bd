"""Convert raw documents to training tokens: filter, deduplicate, decontaminate, mask PII and tokenize.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the last
return the `documents` schema; extra columns are dropped to avoid name collisions. Every stage accepts an empty
DataFrame.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, when, xxhash64

from tallyworks.llm.decontamination import remove_contamination
from tallyworks.llm.piece_model import load_piece_model
from tallyworks.llm.pieces import encode_pieces
from tallyworks.llm.pii import mask_pii
from tallyworks.llm.quality import MIN_SCORE, fit_quality_model, score_quality
from tallyworks.llm.simhash import SimHashConfig, drop_near_duplicates
from tallyworks.llm.tables import (
    DOCUMENT_COLUMNS,
    PIECE_MODEL,
    load_corpus_table,
    resolve_tokenizer_path,
)
from tallyworks.llm.training import is_held_out
from tallyworks.operators.placement import ensure_parallelism
from tallyworks.session import build_session
from tallyworks.sources.files import Location, unique_name
from tallyworks.sources.scratch import scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier, including those with null or blank text.

    The classifier is trained on the `documents` and `labels` tables in `sf_dir`, excluding held-out labels.
    Duplicate rows are kept or dropped together, and nulls in other columns do not affect the result.
    """
    train_labels = load_corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
    model = fit_quality_model(
        load_corpus_table(spark, sf_dir, "documents"), train_labels
    )
    scored_df = score_quality(
        ensure_parallelism(docs.select(*DOCUMENT_COLUMNS), "doc_id"), model
    )
    return scored_df.filter(col("score") >= MIN_SCORE).select(*DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    _spark: SparkSession, docs: DataFrame, _sf_dir: str
) -> DataFrame:
    """Deduplicate each SimHash cluster to one row with the lowest ID. Null and blank texts form one cluster."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), SimHashConfig(shingle_words=4, max_distance=4)
    )


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in the `benchmark` table, dropping documents where over half the words match.

    All other rows are unchanged, including duplicates and rows with null or empty text.
    """
    benchmark_df = load_corpus_table(spark, sf_dir, "benchmark")
    return _apply_text_transform(
        docs, lambda df: remove_contamination(df, benchmark_df)
    )


def mask_personal_data(
    _spark: SparkSession, docs: DataFrame, _sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]`. No rows are dropped, and rows without PII are unchanged."""
    return _apply_text_transform(docs, mask_pii)


def encode_as_pieces(_spark: SparkSession, docs: DataFrame, _sf_dir: str) -> DataFrame:
    """Tokenize with SentencePiece, adding `ids`, `n_tokens` and `round_trip`. Null or empty text has no IDs."""
    model = load_piece_model(resolve_tokenizer_path(PIECE_MODEL))
    return encode_pieces(docs.select(*DOCUMENT_COLUMNS), model, verify=True)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("pii", mask_personal_data),
    ("sentencepiece", encode_as_pieces),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, checkpointing each stage's output as Parquet.

    Outputs go to `work_dir`, which defaults to a new directory under `spark.checkpoint.dir`. A `<stage>.done` marker
    records each completed stage's output directory, so rerunning with the same `work_dir` skips completed stages.
    """
    work_location = Location(spark, work_dir or scratch_path(spark, "corpus"))
    docs = load_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        done_marker = work_location / f"{name}.done"
        if not done_marker.exists():
            attempt_dir = unique_name(name)
            stage(spark, docs, sf_dir).write.parquet((work_location / attempt_dir).path)
            done_marker.create_text(attempt_dir)
        docs = spark.read.parquet((work_location / done_marker.read_text()).path)
    return docs


def main() -> None:
    """Run the pipeline from the command line and print the output document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="the folder of the documents, labels and benchmark tables"
    )
    parser.add_argument(
        "work_dir", help="where the stages are stored; give it again to resume"
    )
    args = parser.parse_args()
    encoded_df = run(build_session("corpus-pipeline"), args.data_dir, args.work_dir)
    encoded_df.agg(
        count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


def _apply_text_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform to `text` and recompute `n_chars` for the rows whose text changed."""
    transformed_df = transform(
        docs.select(*DOCUMENT_COLUMNS, xxhash64("text").alias("text_before"))
    )
    n_chars = when(xxhash64("text") == col("text_before"), col("n_chars")).otherwise(
        length("text")
    )
    return transformed_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


if __name__ == "__main__":
    main()
