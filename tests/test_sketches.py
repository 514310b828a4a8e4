"""Tests that compare sketch estimates with exact results over the same rows."""

from collections import Counter, defaultdict

import pytest

from spokeledger.analytics import queries
from spokeledger.definitions import build_standalone_sql
from tests.support import collect_as_dict, run_sql, write_tables


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    """Write one city's rides with rider and value cardinalities far above sketch capacity.

    Some riders are close to the heavy-hitter threshold.
    """
    rider_id_expr = """CASE WHEN id % 1000 < 333 THEN -1 WHEN id % 1000 < 343 THEN -2
                    WHEN id % 1000 < 347 THEN -3 ELSE id % 70001 END"""
    rides_df = spark.range(0, 200_000, numPartitions=8).selectExpr(
        "id AS ride_id",
        f"{rider_id_expr} AS rider_id",
        "1L AS vehicle_id",
        "id * 20 AS start_time",
        "CAST(pmod(hash(id), 100000) / 100 AS DECIMAL(18, 2)) AS ride_amount",
        "CAST(NULL AS DECIMAL(18, 2)) AS discount",
        "id * id % 86399 + 1 AS duration",
        "1 AS ride_status",
        "CAST(NULL AS TIMESTAMP_NTZ) AS recorded_at",
    )
    folder = write_tables(tmp_path_factory.mktemp("crowded"))
    rides_df.write.mode("append").parquet(f"{folder}/rides.parquet")
    return folder


@pytest.fixture(scope="module", params=["sample", "awkward", "crowded", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_reported_rides(folder, condition):
    statement = f"""
        SELECT CAST(date_trunc('month', day) AS DATE) AS month, city_id, rider_id,
               duration AS seconds, ride_amount AS amount
        FROM city_rides WHERE {condition}
    """
    return run_sql(build_standalone_sql(statement), folder).to_pylist()


def test_distinct_rider_estimates_are_within_five_percent(spark, folder):
    groups = defaultdict(list)
    for ride in query_reported_rides(
        folder, "rider_id IS NOT NULL AND day IS NOT NULL"
    ):
        month, city = ride["month"], ride["city_id"]
        for key in (
            ("month_city", month, city),
            ("month", month, None),
            ("total", None, None),
        ):
            groups[key].append(ride["rider_id"])

    estimates_df = queries.approx_active_riders(spark, folder)
    assert collect_as_dict(estimates_df, "level month city_id", "ride_rows riders") == {
        key: (len(riders), pytest.approx(len(set(riders)), rel=0.05, abs=3))
        for key, riders in groups.items()
    }


def test_quantiles_are_observed_values_within_half_percent_rank_error(spark, folder):
    groups = defaultdict(list)
    for ride in query_reported_rides(
        folder, "day IS NOT NULL AND amount IS NOT NULL AND seconds > 0"
    ):
        groups[ride["month"], ride["city_id"]].append(ride)

    estimates = queries.approx_ride_quantiles(spark, folder).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        group = groups[row.month, row.city_id]
        assert row.rides == len(group)
        for column in (
            "seconds_p50",
            "seconds_p90",
            "seconds_p99",
            "amount_p50",
            "amount_p90",
        ):
            measure, percentile = column.split("_p")
            lower_rank = sum(ride[measure] < row[column] for ride in group)
            upper_rank = sum(ride[measure] <= row[column] for ride in group)
            assert lower_rank < upper_rank
            assert (
                100 * lower_rank / row.rides - 0.5
                <= int(percentile)
                <= 100 * upper_rank / row.rides + 0.5
            )


def test_finds_all_heavy_hitters_and_excludes_infrequent_riders(spark, folder):
    reported_rides = query_reported_rides(folder, "rider_id IS NOT NULL")
    city_counts = Counter(ride["city_id"] for ride in reported_rides)
    rider_counts = Counter(
        (ride["city_id"], ride["rider_id"]) for ride in reported_rides
    )

    heavy_hitters_df = queries.approx_heavy_riders(spark, folder)
    actual = collect_as_dict(heavy_hitters_df, "city_id rider_id", "rides city_rides")
    assert actual.keys() >= {
        key for key, n in rider_counts.items() if 100 * n >= city_counts[key[0]]
    }
    for (city, rider), (rides, city_rides) in actual.items():
        assert city_rides == city_counts[city]
        assert rider_counts[city, rider] >= 0.005 * city_rides
        assert abs(rides - rider_counts[city, rider]) <= 0.005 * city_rides
