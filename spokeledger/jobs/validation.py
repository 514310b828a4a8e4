"""Validate source tables and quarantine rows that the report would silently drop or misattribute."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    when,
)

from spokeledger.functions.columns import alias_columns
from spokeledger.operators.copies import (
    collapse_duplicates,
    expand_duplicates,
    flag_possible_duplicates,
)
from spokeledger.operators.joins import join_dimension, union_by_name
from spokeledger.period import to_epoch_seconds
from spokeledger.plans.cities import get_city_ids
from spokeledger.session import run_concurrently
from spokeledger.sources.schemas import SCHEMAS
from spokeledger.sources.tables import Tables
from spokeledger.storage.files import materialize


class TableChecks(NamedTuple):
    """A table's rows enriched with lookup columns, and the failure condition for each check."""

    rows: DataFrame
    failures: dict[str, Column]


def _flag_known_keys(
    df: DataFrame, key: str, dimension_df: DataFrame, source_df: DataFrame
) -> DataFrame:
    """Add ``known_<key>``, which is null unless the key exists in the dimension table."""
    keys_df = dimension_df.select(key, lit(True).alias(f"known_{key}"))
    return join_dimension(df, keys_df, key, keys_like=source_df)


def _is_unknown_key(key: str) -> Column:
    return col(f"known_{key}").isNull()


def _build_ride_checks(tables: Tables, run_time: datetime) -> TableChecks:
    rides = tables["rides"]
    flagged_df = _flag_known_keys(rides, "vehicle_id", tables["vehicles"], rides)
    failures = {
        "ride_undated": col("start_time").isNull(),
        "ride_future": col("start_time") > to_epoch_seconds(run_time),
        "ride_no_status": col("ride_status").isNull(),
        "ride_negative": (least("ride_amount", "discount") < 0) | (col("duration") < 0),
        "ride_unknown_vehicle": _is_unknown_key("vehicle_id"),
        "ride_unknown_rider": _is_unknown_key("rider_id"),
    }
    return TableChecks(
        _flag_known_keys(flagged_df, "rider_id", tables["riders"], rides), failures
    )


def _build_trade_checks(tables: Tables) -> TableChecks:
    trades = tables["trades"]
    flagged_df = _flag_known_keys(
        trades, "city_id", get_city_ids(tables["cities"]), trades
    )
    candidates_df = flag_possible_duplicates(flagged_df, "trade_id", trades).filter(
        col("may_repeat") | col("trade_time").isNull() | _is_unknown_key("city_id")
    )
    failures = {
        "trade_undated": col("trade_time").isNull(),
        "trade_repeated": col("copy_number") > 1,
        "trade_unknown_city": _is_unknown_key("city_id"),
    }
    return TableChecks(expand_duplicates(collapse_duplicates(candidates_df)), failures)


def _build_city_checks(tables: Tables, table_name: str, check_name: str) -> TableChecks:
    flagged_df = _flag_known_keys(
        tables[table_name],
        "city_id",
        get_city_ids(tables["cities"]),
        tables[table_name],
    )
    return TableChecks(flagged_df, {check_name: _is_unknown_key("city_id")})


def _build_detail_checks(tables: Tables) -> TableChecks:
    rides = tables["rides"].select("ride_id", *alias_columns(ridden_by="rider_id"))
    rider_matches = coalesce(col("ridden_by") == col("rider_id"), lit(False))
    details_df = join_dimension(tables["payment_details"], rides, "ride_id")
    return TableChecks(details_df, {"detail_unmatched": ~rider_matches})


def _build_subscription_checks(tables: Tables) -> TableChecks:
    priced_df = join_dimension(
        tables["subscription_starts"], tables["subscription_plans"], "plan_id"
    )
    return TableChecks(priced_df, {"subscription_unpriced": col("price").isNull()})


def validate_sources(
    tables: Tables, quarantine_path: str, run_time: datetime
) -> DataFrame:
    """Run all checks and return ``checked_rows`` and ``failed_rows`` per ``check_name``.

    Invalid rows are written with their ``failed_checks`` to ``<quarantine_path>/<table>``, which
    must not already exist. The source tables are not modified.
    """
    checks_by_table = {
        "rides": _build_ride_checks(tables, run_time),
        "trades": _build_trade_checks(tables),
        "vehicles": _build_city_checks(tables, "vehicles", "vehicle_unknown_city"),
        "riders": _build_city_checks(tables, "riders", "rider_unknown_city"),
        "payment_details": _build_detail_checks(tables),
        "subscription_starts": _build_subscription_checks(tables),
    }

    def quarantine_invalid_rows(table_name: str) -> DataFrame:
        df, failures = checks_by_table[table_name]
        check_results = array(
            *[when(condition, check_name) for check_name, condition in failures.items()]
        )
        failed_checks = array_compact(check_results).alias("failed_checks")
        invalid_df = df.filter(greatest(lit(False), *failures.values()))
        quarantined_df = materialize(
            invalid_df.select(*SCHEMAS[table_name].names, failed_checks),
            f"{quarantine_path}/{table_name}",
        )
        row_count_df = tables[table_name].agg(*alias_columns(checked_rows=count("*")))
        return union_by_name(
            [
                row_count_df.withColumn("check_name", explode(lit(list(failures)))),
                quarantined_df.select(
                    *alias_columns(check_name=explode("failed_checks"), failure=lit(1))
                ),
            ]
        )

    results_df = union_by_name(
        run_concurrently(
            tables.spark, quarantine_invalid_rows, checks_by_table
        ).values()
    )
    counts = alias_columns(
        checked_rows=F.max("checked_rows"), failed_rows=count("failure")
    )
    return results_df.groupBy("check_name").agg(*counts)
