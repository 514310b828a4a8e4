"""Helpers for building small source folders and comparing results."""

import math
import os
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

from spokeledger.definitions import get_sql_definition
from spokeledger.period import to_epoch_seconds
from spokeledger.sources.schemas import SCHEMAS
from spokeledger.storage.files import Location

# Force the large-table code paths (sampling, salting and slicing) even for tiny test tables.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def sample_folder(name: str) -> str:
    """Return the path of a sample dataset under ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def day(text: str) -> date:
    """Parse an ISO date string."""
    return date.fromisoformat(text)


def epoch(text: str) -> int:
    """Convert an ISO timestamp string in UTC to epoch seconds."""
    return to_epoch_seconds(datetime.fromisoformat(text))


def _coerce_value(value: object, data_type: pa.DataType) -> object:
    if value is None:
        return None
    if pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if pa.types.is_timestamp(data_type) and isinstance(value, str):
        return datetime.fromisoformat(value)
    return (
        epoch(value)
        if pa.types.is_integer(data_type) and isinstance(value, str)
        else value
    )


def arrow_table(table_name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build a source table in Arrow, coercing ISO timestamps and decimals. Omitted columns are null."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    unknown_columns = {column for row in rows for column in row} - set(schema.names)
    assert not unknown_columns, f"{table_name} has no columns {unknown_columns}"
    columns = [
        [_coerce_value(row.get(field.name), field.type) for row in rows]
        for field in schema
    ]
    return pa.table(columns, schema=schema)


def make_rows(columns: str, *rows: Sequence) -> list[dict]:
    """Build row dicts from space-separated column names and sequences of values."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def rides(columns: str, *rows: Sequence) -> list[dict]:
    """Build rides with ``make_rows``, defaulting to sequential IDs from 1, paid status and vehicle 1."""
    defaults = {"ride_status": 1, "ride_amount": 1, "vehicle_id": 1}
    return [
        {"ride_id": n, **defaults, **row}
        for n, row in enumerate(make_rows(columns, *rows), 1)
    ]


def make_trades(columns: str, *rows: Sequence) -> list[dict]:
    """Build trades with ``make_rows``, defaulting to sequential IDs from 1, paid status and city 1."""
    defaults = {"status": 1, "city_id": 1}
    return [
        {"trade_id": n, **defaults, **row}
        for n, row in enumerate(make_rows(columns, *rows), 1)
    ]


def make_cities_and_vehicles(*city_ids: int) -> dict[str, list[dict]]:
    """Build ``cities`` and ``vehicles`` rows for the given IDs, assigning vehicle n to city n."""
    return {
        "cities": [{"city_id": n, "name": f"City {n}"} for n in city_ids],
        "vehicles": [{"vehicle_id": n, "city_id": n} for n in city_ids],
    }


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Sequence[Mapping]
) -> DataFrame:
    """Build a DataFrame from rows using the source table's schema."""
    return spark.createDataFrame(arrow_table(table_name, rows), SCHEMAS[table_name])


def read_parquet_bytes(folder: Path | str) -> dict[Path, bytes]:
    """Return the raw bytes of every Parquet file under a folder, keyed by path."""
    return {
        path: path.read_bytes()
        for path in Path(folder).rglob("*.parquet")
        if path.is_file()
    }


def add_file(
    folder: Path | str, table_name: str, rows: pa.Table | Sequence[Mapping]
) -> None:
    """Append a Parquet part file to a source table."""
    table_folder = Path(folder) / f"{table_name}.parquet"
    table_folder.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else arrow_table(table_name, rows)
    pq.write_table(
        table, table_folder / f"part-{len(os.listdir(table_folder)):03}.parquet"
    )


def write_tables(folder: Path | str, **rows: pa.Table | Sequence[Mapping]) -> str:
    """Write all source tables to a folder and return its path. Unspecified tables are empty."""
    for table_name in SCHEMAS:
        add_file(folder, table_name, rows.get(table_name, []))
    return str(folder)


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in a source folder."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(folder) / f"{table_name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table_name)
        return connection.sql(statement).to_arrow_table()


def _to_sorted_table(rows: DataFrame | pa.Table) -> pa.Table:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-7)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for column in actual.column_names:
        if actual[column].equals(expected[column]):
            continue
        pairs = zip(
            actual[column].to_pylist(), expected[column].to_pylist(), strict=True
        )
        for index, (actual_value, expected_value) in enumerate(pairs):
            assert _values_match(
                actual_value, expected_value
            ), f"{column} in {expected.slice(index, 1).to_pylist()}"


def assert_matches_sql_definition(
    actual: DataFrame, query_name: str, folder: str
) -> None:
    """Assert that the result matches the query's SQL definition run against a source folder."""
    assert_same_rows(actual, run_sql(get_sql_definition(query_name), folder))


def collect_as_dict(rows: DataFrame, key_columns: str, value_columns: str) -> dict:
    """Collect a small DataFrame into a dict. Multiple space-separated columns produce tuples."""

    def get_values(row: Mapping, columns: str) -> object:
        values = tuple(row[column] for column in columns.split())
        return values if len(values) > 1 else values[0]

    collected = rows.collect()
    result = {
        get_values(row, key_columns): get_values(row, value_columns)
        for row in collected
    }
    assert len(result) == len(collected), f"({key_columns}) is not a key"
    return result


def get_physical_plan(rows: DataFrame) -> str:
    """Return the formatted physical plan, including node details."""
    with redirect_stdout(StringIO()) as output:
        rows.explain("formatted")
    return output.getvalue()


def largest_task_share(rows: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition, as a measure of task skew."""
    partition_sizes = Counter(
        rows.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


class SimulatedCrash(Exception):
    """Raised to simulate a crash in tests."""


@contextmanager
def stopping_before_publishing(table: str = "") -> Iterator[None]:
    """Raise ``SimulatedCrash`` just before a table (any by default) publishes its written files."""
    original_publish = Location.publish_text

    def crash_or_publish(location: Location, text: str) -> None:
        if f"{table}/versions/" in location.path:
            raise SimulatedCrash
        original_publish(location, text)

    with patch.object(Location, "publish_text", crash_or_publish):
        yield


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
