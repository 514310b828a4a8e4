"""Named queries that each run an operator over a full table in a corpus directory.

Texts and token IDs are returned as digests so that runs are cheap to compare.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, lit, sha2, size

from spokeledger.functions.columns import alias_columns
from spokeledger.llm import bpe
from spokeledger.llm.expressions import in_fold, text_or_empty
from spokeledger.llm.jaccard import near_duplicate_classes
from spokeledger.llm.language_model import score_texts, train_language_model
from spokeledger.llm.main_text import extract_main_text
from spokeledger.llm.neighbours import build_index, search
from spokeledger.llm.packing import pack_documents, explode_pieces
from spokeledger.llm.quality import evaluate_quality
from spokeledger.llm.sharding import assign_shards
from spokeledger.llm.toxicity import TOXICITY_THRESHOLD, score_toxicity, train_toxicity
from spokeledger.llm.urls import apply_url_rules, build_rule_table
from spokeledger.storage.files import materialize

BYTE_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
NUM_SHARDS = 8
NUM_NEIGHBOURS = 20
QUERY_ID_STRIDE = 20

# (number of folds, index of the fold held out from training)
TOXICITY_HOLDOUT = (3, 1)
LANGUAGE_HOLDOUT = (7, 2)

# (verdict, host, path)
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path. The directory defaults to the ``TOKENIZER_DIR`` env variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def toxicity_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the toxicity training labels, excluding the holdout fold."""
    return read_table(spark, corpus_dir, "labels").filter(~in_fold(*TOXICITY_HOLDOUT))


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    documents = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    model = train_toxicity(documents, toxicity_labels(spark, corpus_dir))
    return score_toxicity(documents, model).select(
        "doc_id",
        in_fold(*TOXICITY_HOLDOUT).alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def duplicate_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's shingle count and near-duplicate class."""
    return near_duplicate_classes(read_table(spark, corpus_dir, "documents")).drop(
        "row_key"
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each page's main text and its character count."""
    texts = extract_main_text(read_table(spark, corpus_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the position and checksum of each document piece in the packed training sequences."""
    documents = read_table(spark, corpus_dir, "documents")
    sequences = pack_documents(
        documents, get_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return explode_pieces(sequences).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def token_digests(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    documents = read_table(spark, corpus_dir, "documents")
    return bpe.encode(
        documents, get_tokenizer_path(BYTE_TOKENIZER), decoded=True
    ).select(
        "doc_id",
        *alias_columns(
            n_tokens=size("token_ids").cast("long"),
            ids_sha256=sha2(
                array_join(col("token_ids").cast("array<string>"), ","), 256
            ),
            decoded_sha256=sha2("text", 256),
        ),
    )


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    documents, labels = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluate_quality(documents, labels).select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        array_join("broken_rules", ",").alias("broken"),
    )


def nearest_vectors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the nearest neighbours of embeddings whose ID is a multiple of ``QUERY_ID_STRIDE``."""
    embeddings = read_table(spark, corpus_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_ID_STRIDE == 0)
    return search(build_index(embeddings, NUM_NEIGHBOURS), queries)


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each page's matching URL rule and its allow or block verdict."""
    return apply_url_rules(
        read_table(spark, corpus_dir, "pages"), build_rule_table(spark, URL_RULES)
    )


def shard_slots(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balanced by row count and stratified by source."""
    text = text_or_empty("text").cast("binary")
    digests = read_table(spark, corpus_dir, "documents").select(
        "doc_id",
        "source",
        *alias_columns(size=length(text).cast("long") + 1, text_crc32=crc32(text)),
    )
    return assign_shards(
        materialize(digests), NUM_SHARDS, key=("doc_id", "text_crc32")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def language_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document with a language model trained without the holdout fold."""
    documents = read_table(spark, corpus_dir, "documents")
    is_held_out = in_fold(*LANGUAGE_HOLDOUT)
    model = train_language_model(documents.filter(~is_held_out))
    return score_texts(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
