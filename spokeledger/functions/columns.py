"""Helpers for column aliasing and null checks."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def alias_columns(**columns: Column | str) -> list[Column]:
    """Alias each column with its keyword, so that a select list reads ``name=expression``."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return reduce(operator.and_, (col(column).isNotNull() for column in columns))
