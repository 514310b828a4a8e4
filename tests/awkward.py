"""Synthetic source tables covering edge cases and data quality problems.

Only the invariants that the jobs rely on hold: ids are non-null, and rows sharing an id are exact
duplicates. Values come from short lists of business-rule boundary cases, so ties are common. Each
large table is skewed, with one hot key or duplicated row accounting for a third of its rows.
"""

import random
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from tests.support import epoch

RIDE_ROWS = 9000
HOT_RIDER = HOT_VEHICLE = HOT_RIDE = 1

_RUN = epoch("2024-03-31 23:30:00")
_DAYS = [
    epoch(text)
    for text in (
        "1969-12-31 1970-01-01 2023-10-29 2023-12-03 2023-12-31 2024-01-01 2024-01-02 2024-01-08 "
        "2024-01-31 2024-02-01 2024-02-14 2024-02-15 2024-02-29 2024-03-01 2024-03-02 2024-03-17 "
        "2024-03-18 2024-03-28 2024-03-30 2024-03-31 2024-03-31 2024-04-01 2031-05-05"
    ).split()
]
_SECONDS_OF_DAY = [0, 1, 899, 900, 3599, 3600, 43_200, 79_200, 82_800, 84_600, 86_399]
_AMOUNTS = [0, 0.01, 0.05, 1, 2.5, 3.33, 10, 99.99, -4.2, 12_345.67]
_CITY_IDS = [0, 1, 1, 1, 1, 2, 2, 3, -7, 404]
_NAMES = {1: "Alder ", 2: None, 3: 'Ölß, "東"', 4: "Alder ", -7: ""}


class _RandomDataGenerator(random.Random):
    def among(self, values: Sequence) -> object:
        """Return a random element of ``values``, or occasionally null."""
        return None if self.random() < 0.06 else self.choice(values)

    def key(self, hot_key: int, max_key: int) -> int | None:
        """Return the hot key a third of the time; otherwise a valid key, an unknown key or null."""
        return (
            hot_key
            if self.random() < 1 / 3
            else self.among(range(1, max_key * 11 // 10))
        )

    def epoch(self) -> int | None:
        return self.among([self.choice(_DAYS) + self.choice(_SECONDS_OF_DAY)])

    def time(self) -> datetime | None:
        seconds = self.epoch()
        microseconds = self.choice([0, 0, 0, 1, 999_999])
        return (
            None
            if seconds is None
            else datetime(1970, 1, 1) + timedelta(0, seconds, microseconds)
        )

    def ride(self) -> dict:
        return {
            "rider_id": self.key(HOT_RIDER, 400),
            "vehicle_id": self.key(HOT_VEHICLE, 300),
            "start_time": self.epoch(),
            "ride_amount": self.among(_AMOUNTS),
            "discount": self.among(_AMOUNTS),
            "duration": self.among(
                [-60, 0, 1, 59, 900, 3600, 7200, 7201, 86_400, 400_000]
            ),
            "ride_status": self.among([0, 1, 1, 1, 2, 2, 5, 77]),
        }

    def vehicle_state(self) -> dict:
        boundary_times = [
            _RUN + offset for offset in (-900, -899, -1, 0, 0, 1, 899, 900)
        ]
        return {
            "city_id": self.among(_CITY_IDS),
            "heart_time": self.choice([self.epoch(), self.choice(boundary_times)]),
            "gps_time": self.choice([self.epoch(), *boundary_times]),
            "error_status": self.among([0, 0, 0, 7, 7, 3, -1]),
        }

    def trade(self) -> dict:
        return {
            "rider_id": self.key(HOT_RIDER, 400),
            "city_id": self.among(_CITY_IDS),
            "trade_time": self.time(),
            "amount": self.among(_AMOUNTS),
            "account_pay_amount": self.among([*_AMOUNTS, None, None]),
            "trade_type": self.among([1, 2, 3, 6, 6, 7]),
            "status": self.among([0, 1, 1, 1, 4, 4]),
            "way": self.among([6, 26, 26, 1]),
            "remark": self.among(["", "two\nlines", "確認済み"]),
        }

    def feed(
        self, id_column: str, num_rows: int, make_row: Callable[[], dict]
    ) -> list[dict]:
        """Generate rows with sequential ids, add 10% duplicates and shuffle them."""
        rows = [{id_column: row_id, **make_row()} for row_id in range(1, num_rows + 1)]
        rows += self.choices(rows, k=num_rows // 10)
        return self.sample(rows, len(rows))


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all ten source tables, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    rides = [
        {"ride_id": n, "recorded_at": rng.time(), **rng.ride()}
        for n in range(1, RIDE_ROWS + 1)
    ]
    rides[0] |= {"ride_id": HOT_RIDE, "rider_id": HOT_RIDER, "ride_status": 2}

    def make_settlement_line() -> dict:
        ride = rng.choice(rides)
        return {
            "ride_id": rng.among([ride["ride_id"]] * 9 + [-1]),
            "rider_id": rng.among([ride["rider_id"]] * 9 + [2]),
            "created": rng.time(),
            "debit_cash": rng.among(_AMOUNTS),
        }

    def make_ride_change() -> dict:
        return {
            "op": rng.choice(["insert", "update", "update", "delete", "DELETE"]),
            "changed_at": rng.time(),
            "ride_id": rng.key(HOT_RIDE, 300) or RIDE_ROWS + rng.randint(1, 50),
            **rng.ride(),
        }

    def make_heartbeat() -> dict:
        return {"vehicle_id": rng.key(HOT_VEHICLE, 300) or -1, **rng.vehicle_state()}

    hot_line = {"ride_id": HOT_RIDE, "rider_id": HOT_RIDER}
    hot_line |= {"created": "2024-02-01", "debit_cash": 2}
    hot_trade = rng.trade() | {
        "trade_id": 0,
        "trade_time": "2024-02-01",
        "status": 1,
        "way": 6,
    }
    return {
        "rides": rides,
        "vehicles": [{"vehicle_id": n, **rng.vehicle_state()} for n in range(1, 301)],
        "riders": [
            {
                "rider_id": n,
                "city_id": rng.among(_CITY_IDS),
                "register_date": rng.time(),
            }
            for n in range(1, 401)
        ],
        "trades": rng.feed("trade_id", 3600, rng.trade) + [hot_trade] * 2000,
        "payment_details": [make_settlement_line() for _ in range(4000)]
        + [hot_line] * 2000,
        "subscription_starts": [
            {
                "rider_id": rng.key(HOT_RIDER, 400),
                "plan_id": rng.among([1, 1, 2, 3, 9]),
                "start_time": rng.time(),
            }
            for _ in range(600)
        ],
        "subscription_plans": [
            {"plan_id": n, "price": price} for n, price in enumerate([9.99, 0, None], 1)
        ],
        "cities": [
            {
                "city_id": n,
                "name": name,
                "note": "a\nb",
                "area_detail": "1.5,2.5;" * 5000,
            }
            for n, name in _NAMES.items()
        ],
        "vehicle_heartbeats": rng.feed("beat_id", 8000, make_heartbeat),
        "ride_changes": rng.feed("change_id", 1500, make_ride_change),
    }
