"""Tests for reading source tables and validating them against their declared schemas."""

import pyarrow as pa
import pytest
from spokeledger.sources.schemas import SCHEMAS, SchemaMismatch
from spokeledger.sources.tables import open_tables
from tests.support import arrow_table


def cast_column(table, column, data_type):
    index = table.schema.get_field_index(column)
    return table.set_column(index, column, table[column].cast(data_type))


def test_schema_validation_reports_all_mismatches(spark, source):
    folder = source(
        rides=arrow_table("rides", []).drop_columns("discount"),
        trades=cast_column(arrow_table("trades", []), "amount", pa.float64()),
    )
    with pytest.raises(SchemaMismatch) as exc_info:
        open_tables(spark, folder).verified()
    assert str(exc_info.value).split("; ") == [
        "rides.discount is missing",
        "trades.amount is double, not decimal(18,2)",
    ]


def test_read_widens_numeric_types_and_drops_extra_columns(spark, source):
    plans = arrow_table("subscription_plans", [{"plan_id": 3, "price": 1.5}])
    downcast_plans = cast_column(
        cast_column(plans, "plan_id", pa.int16()), "price", pa.decimal128(6, 2)
    )
    folder = source(
        subscription_plans=downcast_plans.add_column(0, "title", [["weekly"]])
    )
    result_df = open_tables(spark, folder).verified()["subscription_plans"]
    assert result_df.schema == SCHEMAS["subscription_plans"]
    assert result_df.collect() == [(3, 1.5)]
