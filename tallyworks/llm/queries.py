"""Queries that run each corpus operator with production parameters on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tallyworks.llm import quality, toxicity
from tallyworks.llm.decontamination import find_contamination
from tallyworks.llm.language import fit_language_filters, identify_languages
from tallyworks.llm.piece_model import load_piece_model
from tallyworks.llm.pieces import encode_pieces
from tallyworks.llm.pii import find_pii
from tallyworks.llm.search import quantize, top_k
from tallyworks.llm.sharding import shard_documents
from tallyworks.llm.simhash import near_duplicate_groups
from tallyworks.llm.tables import (
    PIECE_MODEL,
    WORD_TOKENIZER,
    load_corpus_table,
    resolve_tokenizer_path,
)
from tallyworks.llm.token_files import ids_crc32, read_token_files, write_token_files
from tallyworks.llm.token_ids import Vocabulary
from tallyworks.llm.training import is_held_out
from tallyworks.operators.placement import ensure_parallelism
from tallyworks.sources.scratch import scratch_path

VECTOR_SCALE = 64
QUERY_EVERY = 20
NEIGHBOURS = 20
SHARDS = 40
END_OF_DOCUMENT = 2
COUNTED_PII = ("email", "ip", "card", "phone")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = _load_documents(spark, data_dir)
    predictions_df = identify_languages(
        docs, fit_language_filters(docs.filter(~is_held_out()))
    )
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by quantized inner product for each embedding whose id is divisible by 20."""
    embeddings = load_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize("embedding", VECTOR_SCALE).alias("vector")
    )
    return top_k(vectors.filter(col("vec_id") % QUERY_EVERY == 0), vectors, NEIGHBOURS)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark items, with a count and hash of the matched items."""
    contamination_df = find_contamination(
        _load_documents(spark, data_dir),
        load_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model fitted on the training labels."""
    docs = _load_documents(spark, data_dir)
    model = quality.fit_quality_model(docs, _load_training_labels(spark, data_dir))
    return _select_predictions(quality.score_quality(docs, model), quality.MIN_SCORE)


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards balanced by byte size, co-locating identical texts."""
    plan = shard_documents(load_corpus_table(spark, data_dir, "documents"), SHARDS)
    size_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return plan.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(_load_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to ORC files, then read them back and return a summary per document."""
    path = scratch_path(spark, "tokens")
    vocabulary = Vocabulary(
        resolve_tokenizer_path(WORD_TOKENIZER), END_OF_DOCUMENT, splits_at_spaces=True
    )
    write_token_files(load_corpus_table(spark, data_dir, "documents"), path, vocabulary)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32")
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they decode back to the original text."""
    model = load_piece_model(resolve_tokenizer_path(PIECE_MODEL))
    encoded_df = encode_pieces(_load_documents(spark, data_dir), model, verify=True)
    return encoded_df.select("doc_id", "ids", "n_tokens", "round_trip")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model fitted on the training labels."""
    docs = _load_documents(spark, data_dir)
    model = toxicity.fit_toxicity_model(docs, _load_training_labels(spark, data_dir))
    return _select_predictions(toxicity.score_toxicity(docs, model), toxicity.MIN_SCORE)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the emails, IP addresses, card numbers and phone numbers in each document, and list all PII spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_pii(load_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in COUNTED_PII
        ),
        sha2(serialize_spans(filter_by_kind(*COUNTED_PII)), 256).alias("base_sha256"),
        serialize_spans(col("pii")).alias("spans"),
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(load_corpus_table(spark, data_dir, "documents"), "doc_id")


def _load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def _select_predictions(scored_df: DataFrame, min_score: float) -> DataFrame:
    predicted = (col("score") >= min_score).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )
