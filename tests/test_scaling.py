"""Scalability tests for skew handling, scan pruning and broadcast size limits."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from spokeledger.models import queries as models
from spokeledger.operators.copies import flag_possible_duplicates
from spokeledger.operators.joins import (
    join_dimension,
    with_group_sums,
    prune_by_key_blocks,
)
from spokeledger.operators.ordered import SkewAwareWindow, sum_aggregate
from spokeledger.operators.skew import find_hot_keys
from spokeledger.period import EXTRACT_TIME, Period
from spokeledger.plans import queries as plans
from spokeledger.plans.ledger import with_hot_keys
from spokeledger.plans.report import build_city_report
from spokeledger.plans.runs import build_daily_run
from spokeledger.sources.schemas import REPORT_SOURCES
from spokeledger.sources.tables import open_tables, read_tables
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    largest_task_share,
    get_physical_plan,
    session_settings,
)

# Without skew handling, the task that receives the hot key gets over a third of the rows.
MAX_TASK_SHARE = 0.15


@pytest.fixture
def as_on_a_cluster(spark):
    with session_settings(
        spark, LARGE_DATA_SETTINGS | {"spark.sql.shuffle.partitions": "24"}
    ):
        yield


def make_skewed_df(spark, hot_key):
    key = when(col("id") % 3 == 0, lit(hot_key)).otherwise(col("id") % 1000)
    return spark.range(0, 120_000, numPartitions=32).withColumn("key", key)


def with_preceding_sum(df):
    window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumn("before", F.sum("id").over(window))


def find_table_scans(table, df):
    nodes = get_physical_plan(df).split("\n\n")
    return [
        node for node in nodes if re.search(rf"Location: .*/{table}\.parquet", node)
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("hot_key", [7, None])
class TestSkewHandling:
    def test_detects_only_the_hot_key(self, spark, hot_key):
        hot_keys = find_hot_keys(make_skewed_df(spark, hot_key), "key")
        assert hot_keys == {hot_key: pytest.approx(1 / 3, rel=0.2)}

    def test_dimension_join_distributes_hot_key_across_tasks(self, spark, hot_key):
        fact_df = make_skewed_df(spark, hot_key)
        dimension_df = spark.range(900).selectExpr("id AS key", "-id AS value")
        joined_df = join_dimension(fact_df, dimension_df, "key")
        assert_same_rows(joined_df, fact_df.join(dimension_df, "key", "left"))
        assert largest_task_share(joined_df) < MAX_TASK_SHARE

    def test_running_sum_distributes_hot_key_across_tasks(self, spark, hot_key):
        fact_df = make_skewed_df(spark, hot_key)
        result_df = SkewAwareWindow.sampled(fact_df, "key", ["id"]).look_back(
            fact_df, before=sum_aggregate("id")
        )
        assert_same_rows(result_df, with_preceding_sum(fact_df))
        assert largest_task_share(result_df) < MAX_TASK_SHARE

    def test_group_sum_distributes_hot_key_across_tasks(self, spark, hot_key):
        result_df = with_group_sums(
            make_skewed_df(spark, hot_key), "key", "id", size=lit(1)
        )
        assert largest_task_share(result_df) < MAX_TASK_SHARE


def test_skew_aware_window_handles_large_shuffle_partition_count(spark):
    fact_df = make_skewed_df(spark, 7).coalesce(4)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "8000"}):
        result_df = SkewAwareWindow("key", ["id"], [7]).look_back(
            fact_df, before=sum_aggregate("id")
        )
        assert_same_rows(result_df, with_preceding_sum(fact_df))


@pytest.mark.parametrize(
    ("limit", "join"),
    [
        ("8000", "BroadcastHashJoin"),
        ("7999", "ShuffledHashJoin"),
        ("999", "SortMergeJoin"),
    ],
)
def test_dimension_join_strategy_depends_on_broadcast_threshold(spark, limit, join):
    dimension_df = spark.range(1000)  # Estimated size: 8000 bytes.
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert join in get_physical_plan(
            join_dimension(spark.range(5000), dimension_df, "id")
        )


def test_report_scans_trades_once_and_prunes_long_text_columns(spark, sample):
    report_df = plans.city_daily_report(spark, sample)
    assert (
        len(find_table_scans("trades", report_df))
        == len(find_table_scans("payment_details", report_df))
        == 1
    )
    assert not re.findall("remark|area_detail", get_physical_plan(report_df))


def test_section_scans_only_required_sources(spark, sample):
    assert not find_table_scans("rides", plans.report_gateways(spark, sample))


def test_non_cumulative_metrics_push_down_date_filter(spark, sample):
    (scan,) = find_table_scans("rides", plans.report_fleet(spark, sample))
    assert "GreaterThanOrEqual(start_time,1711843200)" in scan
    assert "Not(EqualTo(ride_status,5))" in scan


@pytest.fixture
def sampled_files(spark, monkeypatch):
    """Record the input file names of every DataFrame sampled during a test."""
    file_names, df_class = [], type(spark.range(0))
    original_sample = df_class.sample

    def sample_spy(df, *args):
        file_names.extend(path.rpartition("/")[2] for path in df.inputFiles())
        return original_sample(df, *args)

    monkeypatch.setattr(df_class, "sample", sample_spy)
    return file_names


@pytest.mark.usefixtures("as_on_a_cluster")
def test_report_samples_each_table_at_most_once(spark, sample, sampled_files):
    plans.city_daily_report(spark, sample)
    assert sorted(sampled_files) == ["payment_details.parquet", "rides.parquet"]


@pytest.mark.usefixtures("as_on_a_cluster")
class TestReportsWithSharedHotKeys:
    DAYS = Period.ending(EXTRACT_TIME.date(), 3)

    @staticmethod
    def report(tables):
        return build_city_report(build_daily_run(tables, EXTRACT_TIME))

    def test_samples_each_table_once_across_reports(self, spark, sample, sampled_files):
        tables = with_hot_keys(open_tables(spark, sample), self.DAYS)
        filtered_tables = tables.replacing(
            rides=tables["rides"].filter("recorded_at IS NOT NULL")
        )
        for report_tables in (filtered_tables, tables, tables):
            self.report(report_tables)
        assert sorted(sampled_files) == ["payment_details.parquet", "rides.parquet"]

    def test_salts_hot_vehicle_rider_and_ride_keys(self, spark, awkward):
        plan = get_physical_plan(
            self.report(with_hot_keys(open_tables(spark, awkward), self.DAYS))
        )
        salted_keys = re.findall(r"hashpartitioning\((\w+)#\d+L, _salt", plan)
        assert set(salted_keys) == {"vehicle_id", "rider_id", "ride_id"}

    def test_matches_standalone_report_with_duplicate_ids(self, spark, awkward):
        tables = open_tables(spark, awkward)
        duplicated = tables.replacing(
            **{name: tables[name].union(tables[name]) for name in REPORT_SOURCES}
        )
        assert_same_rows(
            self.report(with_hot_keys(duplicated, self.DAYS)), self.report(duplicated)
        )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_debt_model_finds_hot_rider_keys_without_sampling(spark, sample, sampled_files):
    models.debt_risk_model(spark, sample)
    assert not sampled_files


def test_key_block_pruning_pushes_down_separate_ranges_for_distant_ids(spark, sample):
    (rides_df,) = read_tables(spark, sample, "rides")
    keys_df = spark.range(5, 20_006, 20_000).toDF("ride_id")
    pruned_df = prune_by_key_blocks(rides_df, keys_df, "ride_id")
    (scan,) = find_table_scans("rides", pruned_df)
    assert "LessThanOrEqual(ride_id,5)" in scan
    assert pruned_df.count() <= 2


def test_duplicate_detection_shuffles_only_trade_ids(spark, sample):
    (trades_df,) = read_tables(spark, sample, "trades")
    flagged_df = flag_possible_duplicates(trades_df, "trade_id", trades_df)
    exchanges = [
        node
        for node in get_physical_plan(flagged_df).split("\n\n")
        if ") Exchange" in node
    ]
    assert exchanges
    assert not any("remark" in node for node in exchanges)
    duplicate_ids_df = trades_df.groupBy("trade_id").count().filter("count > 1")
    candidates_df = flagged_df.filter("may_repeat").drop("may_repeat")
    assert_same_rows(
        candidates_df, trades_df.join(duplicate_ids_df, "trade_id", "semi")
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_payment_details_are_shuffled_once(spark, sample):
    nodes = get_physical_plan(plans.debts_daily(spark, sample)).split("\n\n")
    assert (
        len([node for node in nodes if ") Exchange" in node and "debit_cash" in node])
        == 1
    )
    assert not any(re.search(r"hashpartitioning\(.*rider_id", node) for node in nodes)
