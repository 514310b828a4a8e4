"""Declared schemas of the source tables, and schema validation for stored tables.

``bigint`` times are epoch seconds; ``timestamp_ntz`` times are in UTC.
"""

from collections.abc import Collection

from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID = _EPOCH = _SECONDS = LongType()
_CODE = IntegerType()
_AMOUNT = DecimalType(18, 2)
_TIME = TimestampNTZType()
_TEXT = StringType()
_DEGREES = DoubleType()

_WIDENING_INTEGERS = (ByteType(), ShortType(), IntegerType(), LongType())


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_RIDE = {
    "ride_id": _ID,
    "rider_id": _ID,
    "vehicle_id": _ID,
    "start_time": _EPOCH,
    "ride_amount": _AMOUNT,
    "discount": _AMOUNT,
    "duration": _SECONDS,
    "ride_status": _CODE,
}
_VEHICLE = {
    "vehicle_id": _ID,
    "city_id": _ID,
    "heart_time": _EPOCH,
    "gps_time": _EPOCH,
    "error_status": _CODE,
}

# Columns shared by a table and its change feed.
RIDE_COLUMNS = tuple(_RIDE)
VEHICLE_COLUMNS = tuple(_VEHICLE)

SCHEMAS = {
    "rides": _schema(**_RIDE, recorded_at=_TIME),
    "vehicles": _schema(**_VEHICLE),
    "riders": _schema(rider_id=_ID, city_id=_ID, register_date=_TIME),
    "trades": _schema(
        trade_id=_ID,
        rider_id=_ID,
        city_id=_ID,
        trade_time=_TIME,
        amount=_AMOUNT,
        account_pay_amount=_AMOUNT,
        trade_type=_CODE,
        status=_CODE,
        way=_CODE,
        remark=_TEXT,
    ),
    "payment_details": _schema(
        ride_id=_ID, rider_id=_ID, created=_TIME, debit_cash=_AMOUNT
    ),
    "subscription_starts": _schema(rider_id=_ID, plan_id=_ID, start_time=_TIME),
    "subscription_plans": _schema(plan_id=_ID, price=_AMOUNT),
    "cities": _schema(
        city_id=_ID,
        name=_TEXT,
        note=_TEXT,
        code=_TEXT,
        area_detail=_TEXT,
        area_lat=_DEGREES,
        area_lng=_DEGREES,
        currency=_TEXT,
        start_time=_TEXT,
        end_time=_TEXT,
        invite_code=_TEXT,
        extend_info=_TEXT,
        industry_id=_ID,
    ),
    "vehicle_heartbeats": _schema(beat_id=_ID, **_VEHICLE),
    "ride_changes": _schema(change_id=_ID, op=_TEXT, changed_at=_TIME, **_RIDE),
}

FEEDS = ("vehicle_heartbeats", "ride_changes")
REPORT_SOURCES = tuple(name for name in SCHEMAS if name not in FEEDS)

# Event tables grow daily, and their historical data rarely changes.
EVENT_TABLES = ("rides", "trades", "payment_details", "subscription_starts")

# Long free-text columns, not used by any metric.
FREE_TEXT_COLUMNS = ("remark", "note", "area_detail", "extend_info")

# Columns that the report itself does not need.
UNREPORTED_COLUMNS = {
    "rides": ("recorded_at",),
    "trades": ("trade_id", "rider_id", "remark"),
    "subscription_starts": ("rider_id",),
    "cities": tuple(
        name for name in SCHEMAS["cities"].names if name not in ("city_id", "name")
    ),
}

# The event time column of each table.
TIME_COLUMNS = {
    "rides": "start_time",
    "vehicles": "heart_time",
    "riders": "register_date",
    "trades": "trade_time",
    "payment_details": "created",
    "subscription_starts": "start_time",
}


def has_epochs(table: str) -> bool:
    """Return whether a table's event time column holds epoch seconds rather than timestamps."""
    return SCHEMAS[table][TIME_COLUMNS[table]].dataType == _EPOCH


class SchemaMismatch(ValueError):
    """Raised when a stored table lacks a declared column or has an incompatible column type."""


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    """Return whether ``actual`` is ``expected`` or a narrower numeric type of the same kind."""
    if actual in _WIDENING_INTEGERS and expected in _WIDENING_INTEGERS:
        return _WIDENING_INTEGERS.index(actual) <= _WIDENING_INTEGERS.index(expected)
    if isinstance(actual, DecimalType) and isinstance(expected, DecimalType):
        return actual.scale == expected.scale and actual.precision <= expected.precision
    return actual == expected


def find_schema_mismatches(
    table: str, schema: StructType, columns: Collection[str]
) -> list[str]:
    """List the mismatches between a stored and a declared schema, checking only ``columns``."""
    actual_types = {field.name.lower(): field.dataType for field in schema}
    mismatches = []
    for field in (SCHEMAS[table][column] for column in columns):
        if field.name not in actual_types:
            mismatches.append(f"{table}.{field.name} is missing")
        elif not _is_compatible_type(actual_types[field.name], field.dataType):
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            mismatches.append(f"{table}.{field.name} is {actual}, not {expected}")
    return mismatches
