"""Column expressions shared by several operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    transform,
    translate,
)


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 bytes and converting nulls to empty strings."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit("")).alias(name)


def doc_id() -> Column:
    """Cast ``doc_id`` from any integer type to bigint."""
    return col("doc_id").cast("long").alias("doc_id")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a lambda."""
    return transform(array(value), body)[0]


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether ``doc_id``, as a string, hashes to ``fold`` by CRC-32. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
