"""Tests that shards are balanced, gapless and stratified by source, regardless of input partitioning."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, floor, lit, log2, nullif, when

from spokeledger.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    largest_task_share,
    session_settings,
)

NUM_SHARDS = 8


@pytest.fixture
def corpus(spark):
    """Return a skewed corpus where half the rows share one source and some have a null source."""
    source = when(col("id") % 2 == 0, -1).otherwise(nullif(floor(log2("id")), lit(9)))
    return spark.range(10_003).select(col("id").alias("doc_id"), source.alias("source"))


def assert_balanced_and_gapless(rows):
    shard_sizes = Counter(row.shard for row in rows)
    assert {shard_sizes[shard] for shard in range(NUM_SHARDS)} <= {
        len(rows) // NUM_SHARDS + n for n in (0, 1)
    }
    expected_slots = [
        (shard, slot)
        for shard in range(NUM_SHARDS)
        for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


def test_shards_and_shard_prefixes_match_source_distribution(corpus):
    rows = assign_shards(corpus, NUM_SHARDS).collect()
    assert_balanced_and_gapless(rows)
    corpus_counts = Counter(row.source for row in rows)
    for shard in range(NUM_SHARDS):
        for prefix_length in (100, len(rows)):
            prefix_counts = Counter(
                row.source
                for row in rows
                if row.shard == shard and row.slot < prefix_length
            )
            for source, count in corpus_counts.items():
                assert (
                    abs(
                        prefix_counts[source]
                        - count * prefix_counts.total() / len(rows)
                    )
                    < 3
                )


def test_sharding_is_deterministic_per_seed_and_avoids_task_skew(spark, corpus):
    expected = assign_shards(corpus, NUM_SHARDS, seed=1).toArrow()
    with session_settings(
        spark, LARGE_DATA_SETTINGS | {"spark.sql.shuffle.partitions": "16"}
    ):
        rerun_df = assign_shards(corpus.repartition(5), NUM_SHARDS, seed=1)
        assert_same_rows(rerun_df, expected)
        assert largest_task_share(rerun_df) < 0.15
    assert assign_shards(corpus, NUM_SHARDS, seed=2).intersect(rerun_df).count() < 100


@pytest.mark.parametrize("count", [0, 3, 16])
def test_preserves_columns_for_small_and_edge_case_inputs(spark, count):
    input_df = with_conflicting_columns(
        make_documents(spark, make_edge_case_rows()[::-1][:count])
    )
    sharded_df = assign_shards(input_df, NUM_SHARDS, source="lang")
    assert_balanced_and_gapless(sharded_df.collect())
    before, after = (
        Counter(df.drop("shard", "slot").collect()) for df in (input_df, sharded_df)
    )
    assert before == after


def test_writes_shard_rows_in_slot_order(spark, corpus, tmp_path):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        write_shards(assign_shards(corpus, 2), str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) > 1 and slots == list(range(5_001))
