"""Small test corpora and reference implementations for validating the operators."""

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Synthetic texts that deliberately exercise edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two  WORDS\n",
    "  It's \u00c9T\u00c9, e\u0301te\u0301 and \u0130stanbul\u00a0 or\u2003\u2003 not\x1c \x85  x",
    "a  <|endoftext|> b<|startoftext|>\n\n\n  c | | d|  |",
    "\u6f22\u5b57" * 400 + " \U0001f600\u200d\x00 1234567",
    "x" * 5_000,
    " " * 700 + "\n" * 700,
]

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "row",
    "key",
    "rank",
    "count",
    "words",
    "blocks",
    "level",
    "kept",
    "host",
    "path",
    "node",
    "shard",
    "slot",
    "bucket",
    "total",
    "row_key",
    "token_ids",
    "vector",
    "toxic",
    "a.b",
)

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def tokenize_words(text: str | None, lower: bool = True) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    return re.findall(
        r"[^\x20\x09-\x0d]+", (text or "").translate(_LOWER if lower else {})
    )


def generate_text(seed: int, num_words: int, vocabulary: int = 3_000) -> str:
    """Generate text from random synthetic words of two or three syllables."""
    syllables = [consonant + vowel for consonant in "bdfgkmnprv" for vowel in "aeiou"]
    word_ids = random.Random(seed).choices(range(50, 50 + vocabulary), k=num_words)
    return " ".join(
        "".join(
            syllables[word_id // 50**position % 50]
            for position in range(2 + (word_id >= 2_500))
        )
        for word_id in word_ids
    )


def table(
    spark: SparkSession, rows: Iterable[tuple], **columns: pa.DataType
) -> DataFrame:
    """Create a DataFrame from ``rows`` with at most three partitions."""
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(columns))
    ).coalesce(3)


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of English documents from ``(doc_id, text)`` pairs."""
    return table(spark, rows, doc_id=pa.int64(), text=pa.string()).withColumn(
        "lang", lit("en")
    )


def make_edge_case_rows(long_text_words: int = 60_000) -> list[tuple]:
    """Return the edge-case texts plus a long text, a duplicate row, a duplicate id and a null id."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(1, long_text_words)]))
    return [
        *rows,
        *[(90, "said twice")] * 2,
        (91, "this"),
        (91, "that"),
        (None, "no id"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))
