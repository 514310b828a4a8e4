"""The report's city dimension: the source cities plus an Unknown city."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from spokeledger.functions.columns import alias_columns
from spokeledger.operators.latest import get_latest_per_key
from spokeledger.operators.spine import build_date_spine
from spokeledger.period import Period

UNKNOWN_CITY_ID = 0

# Default dimension row for facts that are not assigned to a city.
UNKNOWN_CITY = {
    "city_id": UNKNOWN_CITY_ID,
    "name": "Unknown",
    "note": "",
    "code": None,
    "area_detail": "",
    "area_lat": 0,
    "area_lng": 0,
    "currency": None,
    "start_time": "00:00",
    "end_time": "00:24",
    "invite_code": None,
    "extend_info": '{"max_speed_limit":0}',
    "industry_id": 1,
}


def _build_unknown_city_row(template_df: DataFrame) -> DataFrame:
    values = {
        name: lit(UNKNOWN_CITY[name]).cast(dtype) for name, dtype in template_df.dtypes
    }
    return template_df.sparkSession.range(1, numPartitions=1).select(
        *alias_columns(**values)
    )


def with_unknown_city(cities: DataFrame) -> DataFrame:
    """Append the Unknown city and deduplicate. Accepts any subset of the city columns."""
    return cities.unionByName(_build_unknown_city_row(cities)).distinct()


def get_city_ids(cities: DataFrame) -> DataFrame:
    """Return one row per reported ``city_id``."""
    known_cities = cities.select("city_id").filter(col("city_id") != UNKNOWN_CITY_ID)
    return known_cities.unionByName(_build_unknown_city_row(known_cities))


def get_city_labels(cities: DataFrame) -> DataFrame:
    """Return distinct ``(city_id, city_name)`` pairs. City 0 can repeat if it is in the source."""
    labels = with_unknown_city(cities.select("city_id", "name"))
    return labels.withColumnRenamed("name", "city_name")


def get_city_names(cities: DataFrame) -> DataFrame:
    """Return exactly one ``city_name`` per ``city_id``, preferring the source name for city 0."""
    known_cities = cities.select("city_id", "name")
    candidates = known_cities.withColumn("listed", lit(True)).unionByName(
        _build_unknown_city_row(known_cities).withColumn("listed", lit(False))
    )
    names = get_latest_per_key(candidates, ["city_id"], ["listed"])
    return names.select("city_id", *alias_columns(city_name="name"))


def build_city_date_spine(cities: DataFrame, period: Period) -> DataFrame:
    """Build a date spine with one row per ``day`` of the period and reported ``city_id``."""
    return build_date_spine(get_city_ids(cities), period)


def map_unmatched_to_unknown_city(rollup: DataFrame, cities: DataFrame) -> DataFrame:
    """Map rollup rows with a null or unmatched ``city_id`` to the Unknown city."""
    known_cities = cities.select(*alias_columns(listed_id="city_id"))
    return (
        rollup.join(known_cities, col("city_id") == col("listed_id"), "left")
        .withColumn("city_id", coalesce("listed_id", lit(UNKNOWN_CITY_ID)))
        .drop("listed_id")
    )
