"""Date spines that ensure days and entities with no activity still have rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import date_add, explode, lit, sequence

from spokeledger.functions.numbers import or_zero
from spokeledger.period import Period


def build_date_spine(entities: DataFrame, period: Period) -> DataFrame:
    """Explode each row of ``entities`` into one row per day of the period."""
    day_offsets = sequence(lit(0), lit((period.last - period.first).days))
    exploded_df = entities.withColumn("_offset", explode(day_offsets))
    day = date_add(lit(period.first), "_offset")
    return exploded_df.select(day.alias("day"), *entities.columns)


def fill_spine(spine: DataFrame, facts: DataFrame) -> DataFrame:
    """Left join the spine to facts (one row per key), zero-filling gaps; unmatched facts are dropped."""
    measures = [name for name in facts.columns if name not in spine.columns]
    joined_df = spine.join(facts, spine.columns, "left")
    return joined_df.withColumns({name: or_zero(name) for name in measures})
