"""Tests for versioned tables and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, raise_error, when

from spokeledger.storage.files import (
    Location,
    materialize,
    scratch_folder,
    get_shared_folder,
    temporary_steps,
)
from spokeledger.storage.versioned import VersionedTable
from tests.support import day, read_parquet_bytes, collect_as_dict

MONDAY = day("2024-01-01")
TUESDAY = day("2024-01-02")


@pytest.fixture
def rows(spark):
    return lambda amounts: spark.createDataFrame(
        list(amounts.items()), "day date, amount bigint"
    )


@pytest.fixture
def table(spark, tmp_path):
    """Return a factory that reopens the same table to simulate a later run."""
    return lambda: VersionedTable(spark, str(tmp_path / "a table"), split_by="day")


def read_amounts_by_day(table):
    return collect_as_dict(table.read(), "day", "amount")


def test_reading_table_without_committed_version_raises(table):
    with pytest.raises(FileNotFoundError):
        table().read()


def test_empty_table_preserves_columns(table, rows):
    table().overwrite(rows({}))
    assert (table().read().columns, read_amounts_by_day(table())) == (
        ["day", "amount"],
        {},
    )


def test_replace_preserves_files_of_other_partitions(table, rows):
    table().overwrite(rows({MONDAY: 1, TUESDAY: 2, None: 3}))
    monday_paths = table().folders({str(MONDAY)})
    table().replace(table().parts_of(rows({TUESDAY: 0, None: 0})), rows({None: 4}))
    assert read_amounts_by_day(table()) == {MONDAY: 1, None: 4}
    assert table().folders({str(MONDAY)}) == monday_paths


def test_replace_rejects_rows_outside_target_partitions(table, rows):
    table().overwrite(rows({MONDAY: 1}))
    with pytest.raises(ValueError, match=str(MONDAY)):
        table().replace({str(TUESDAY)}, rows({MONDAY: 5}))
    assert read_amounts_by_day(table()) == {MONDAY: 1}


def test_failed_write_leaves_table_unchanged(table, rows):
    table().overwrite(rows({MONDAY: 1}))
    failing_expr = when(col("amount") == 3, raise_error("stopped")).otherwise(
        col("amount")
    )
    with pytest.raises(SparkRuntimeException, match="stopped"):
        table().overwrite(
            rows({MONDAY: 2, TUESDAY: 3}).withColumn("amount", failing_expr)
        )
    assert read_amounts_by_day(table()) == {MONDAY: 1}


def test_second_concurrent_writer_fails(table, rows):
    first_writer, second_writer = table(), table()
    first_writer.overwrite(rows({MONDAY: 1}))
    with pytest.raises(FileExistsError):
        second_writer.overwrite(rows({MONDAY: 2}))
    assert read_amounts_by_day(table()) == {MONDAY: 1}


def test_superseded_paths_are_listed_but_not_deleted(table, rows):
    table().overwrite(rows({MONDAY: 1, TUESDAY: 2}))
    (replaced_path,) = table().folders({str(TUESDAY)})
    table().replace({str(TUESDAY)}, rows({TUESDAY: 5}))
    folder, manifest = table().superseded_paths()
    assert folder.endswith(replaced_path) and manifest.endswith("01.json")
    assert read_parquet_bytes(folder)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_folder_cleanup_preserves_other_checkpoints(spark):
    other_df = materialize(spark.range(3))
    with scratch_folder(spark) as scratch:
        materialize(spark.range(3), f"{scratch}/rows")
    assert not Path(scratch).exists()
    assert other_df.count() == 3


def test_temporary_steps_deletes_only_its_own_checkpoints_on_exit(spark):
    existing_df = materialize(spark.range(3))
    with temporary_steps(spark):
        file = materialize(spark.range(3)).inputFiles()[0]
        assert Location(spark, file).exists()
    assert not Location(spark, file).exists()
    assert existing_df.count() == materialize(spark.range(3)).count() == 3
