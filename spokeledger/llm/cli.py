"""One command per corpus operator. Each reads a Parquet table and writes a new one.

The filters write the rows that they keep with all their columns, so commands can be chained.
"""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from spokeledger.llm import (
    bpe,
    jaccard,
    language_model,
    main_text,
    neighbours,
    packing,
    quality,
    sharding,
    toxicity,
    urls,
)
from spokeledger.llm.parity_sketches import Similarity
from spokeledger.session import build_session
from spokeledger.storage.files import Location, temporary_steps


def judge_urls(pages: DataFrame, given: Namespace) -> None:
    """Allow or block the URL of each page."""
    rules = pages.sparkSession.read.parquet(given.rules)
    urls.apply_url_rules(pages, rules, given.default).write.parquet(given.output)


def extract_text(pages: DataFrame, given: Namespace) -> None:
    """Turn pages into documents of their main text."""
    texts = main_text.extract_main_text(pages)
    texts.withColumnRenamed("page_id", "doc_id").write.parquet(given.output)


def keep_quality(documents: DataFrame, given: Namespace) -> None:
    """Keep the documents that pass the quality rules."""
    labels = documents.sparkSession.read.parquet(given.labels)
    control = quality.RiskControl(given.false_rejection, stratum=given.stratum)
    quality.filter_by_quality(documents, labels, control).write.parquet(given.output)


def drop_toxic(documents: DataFrame, given: Namespace) -> None:
    """Learn from the labelled documents, and keep all that do not score as toxic."""
    model = toxicity.train_toxicity(
        documents, documents.sparkSession.read.parquet(given.labels)
    )
    toxicity.drop_toxic(documents, model, given.limit).write.parquet(given.output)


def drop_duplicates(documents: DataFrame, given: Namespace) -> None:
    """Keep one document of each class of near duplicates."""
    similarity = Similarity(given.words, given.percent)
    jaccard.drop_near_duplicates(documents, similarity).write.parquet(given.output)


def score(documents: DataFrame, given: Namespace) -> None:
    """Score each document under a language model of other documents."""
    model = language_model.train_language_model(
        documents.sparkSession.read.parquet(given.training)
    )
    language_model.score_texts(documents, model).write.parquet(given.output)


def search(embeddings: DataFrame, given: Namespace) -> None:
    """Find the nearest embeddings to each query."""
    queries = embeddings.sparkSession.read.parquet(given.queries)
    index = neighbours.build_index(embeddings, given.nearest)
    neighbours.search(index, queries).write.parquet(given.output)


def encode(documents: DataFrame, given: Namespace) -> None:
    """Turn each text into the ids of a byte-level tokenizer."""
    bpe.encode(documents, given.tokenizer).write.parquet(given.output)


def decode(encoded: DataFrame, given: Namespace) -> None:
    """Turn token ids back into texts."""
    bpe.decode(encoded, given.tokenizer).drop("token_ids").write.parquet(given.output)


def pack(documents: DataFrame, given: Namespace) -> None:
    """Tokenize the documents and pack them into training sequences."""
    rules = packing.PackingRules(given.capacity)
    packing.pack_documents(
        documents, given.tokenizer, given.end_id, rules
    ).write.parquet(given.output)


def shard(documents: DataFrame, given: Namespace) -> None:
    """Write one folder per shard, each with the corpus's mixture of sources."""
    sharding.write_shards(
        sharding.assign_shards(documents, given.shards, given.seed), given.output
    )


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands. Each stores the function that runs it as ``run``."""
    parser = argparse.ArgumentParser("spokeledger.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable[[DataFrame, Namespace], None], columns: str) -> Callable:
        name = run.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        subparser.add_argument("input", help=f"a table with {columns}")
        subparser.add_argument("output", help="a new folder")
        return subparser.add_argument

    def optional(default: object, meaning: str) -> dict:
        return {
            "type": type(default),
            "default": default,
            "help": f"{meaning} (%(default)s)",
        }

    texts = "doc_id and text"
    tokenizer = "the JSON file of a BPE tokenizer"

    add = command(judge_urls, "page_id and url")
    add("--rules", required=True, help="a table with verdict, host and path")
    add("--default", choices=urls.VERDICTS, **optional("allow", "where no rule fits"))

    command(extract_text, "page_id, url and html")

    add = command(keep_quality, "doc_id, text and the stratum")
    add("--labels", required=True, help="a table with doc_id and quality")
    add(
        "--stratum",
        **optional(quality.RiskControl.stratum, "the column to calibrate by"),
    )
    add(
        "--false-rejection",
        **optional(quality.RiskControl.false_rejection, "the allowed share"),
    )

    add = command(drop_toxic, texts)
    add("--labels", required=True, help="a table with doc_id and toxic")
    add(
        "--limit",
        **optional(toxicity.TOXICITY_THRESHOLD, "the score from which a document goes"),
    )

    add = command(drop_duplicates, texts)
    add("--words", **optional(Similarity.width, "per shingle"))
    add(
        "--percent",
        **optional(Similarity.percent, "the similarity from which documents link"),
    )

    command(score, texts)(
        "--training", required=True, help="a table of texts to learn from"
    )

    add = command(search, "vec_id and embedding")
    add("--queries", required=True, help="a table like the input")
    add("--nearest", **optional(20, "results per query"))

    command(encode, texts)("--tokenizer", required=True, help=tokenizer)
    command(decode, "doc_id and token_ids")(
        "--tokenizer", required=True, help=tokenizer
    )

    add = command(pack, texts)
    add("--tokenizer", required=True, help=tokenizer)
    add("--end-id", required=True, type=int, help="the token after each document")
    add("--capacity", **optional(packing.PackingRules.capacity, "tokens per sequence"))

    add = command(shard, "doc_id and source")
    add("--shards", required=True, type=int)
    add("--seed", **optional(0, "of the order within sources"))
    return parser


def main(words: Sequence[str] | None = None) -> None:
    """Run one command and remove its intermediate tables. An existing output is never touched."""
    given = build_parser().parse_args(words)
    spark = build_session()
    try:
        if Location(spark, given.output).exists():
            raise FileExistsError(f"{given.output} exists already")
        with temporary_steps(spark):
            given.run(spark.read.parquet(given.input), given)
    except (ValueError, FileNotFoundError, FileExistsError, AnalysisException) as fault:
        raise SystemExit(f"spokeledger.llm: {fault}") from fault
