"""Build training sequences from raw documents: quality and toxicity filters, deduplication, packing.

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
The three filter stages preserve all input columns, regardless of their names. Every stage accepts
empty input, which produces no sequences.
"""

from pyspark.sql import DataFrame, SparkSession

from spokeledger.llm.jaccard import drop_near_duplicates
from spokeledger.llm.packing import pack_documents
from spokeledger.llm.quality import filter_by_quality
from spokeledger.llm.queries import (
    END_OF_DOCUMENT,
    PACKING_TOKENIZER,
    read_table,
    get_tokenizer_path,
    toxicity_labels,
)
from spokeledger.llm.runtime import steps
from spokeledger.llm.toxicity import drop_toxic, train_toxicity
from spokeledger.storage.files import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Keep duplicates."""
    return filter_by_quality(docs, read_table(spark, sf_dir, "labels"))


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on ``docs`` and drop flagged rows. Keep null texts and duplicates."""
    return drop_toxic(docs, train_toxicity(docs, toxicity_labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row (lowest id) per near-duplicate cluster. Texts without words are always kept."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence with its ``doc_ids``. Null text yields only an end token."""
    sequences = pack_documents(
        docs, get_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    return sequences.withColumn("doc_ids", sequences["pieces.doc_id"])


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with steps(spark) as materialize_step:
        for _, stage in filter_stages:
            docs = materialize_step(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
