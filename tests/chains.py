"""Test data for three retail chains.

All stores, member IDs, passwords and malformed payloads are synthetic.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import with_ids

# Sixteen orders around 1 to 4 June 2026, few enough to verify totals by hand.
SMALL_ORDERS = with_ids(
    [
        ("2026-05-31 15:59:59", "TWI001", "20", "M1", 999),  # the last second of 31 May
        (
            "2026-05-31 16:00:00",
            "TWI001",
            "20",
            "M1",
            100,
        ),  # the first instant of 1 June
        ("2026-06-01 04:00:00", "TWI001", "20", None, 150),
        ("2026-06-01 15:59:59", "TWI001", "20", " ", 50),  # a space is not a member ID
        (
            "2026-06-01 16:00:00",
            "TWI001",
            "20",
            "\t",
            200,
        ),  # a tab counts as a member ID
        ("2026-06-01 05:00:00", "TWI001", "10", "M1", 500),  # not completed
        ("2026-06-01 05:00:00", "TWI000", "20", "M1", 500),  # the excluded store
        ("2026-06-01 05:00:00", None, "20", "M1", 500),
        ("2026-06-01 05:00:00", "", "20", "M2", 40),  # stored, but not exported
        (
            "2026-06-01 06:00:00",
            "TWI002",
            "20",
            "M3",
            57,
        ),  # forms a rounding tie with the next row
        ("2026-06-01 07:00:00", "TWI002", "20", "", 743),
        (
            "2026-06-02 03:00:00",
            "TWI010",
            "20",
            "M4",
            80,
        ),  # sums to zero with the next row
        ("2026-06-02 04:00:00", "TWI010", "20", None, -80),
        (
            "2026-06-04 03:00:00",
            "POPUP",
            "20",
            "M5",
            600000,
        ),  # missing from all store tables
        ("2026-06-04 03:00:00", "TWI003", "20", "M6", -30),
        (
            "2026-06-04 16:00:00",
            "TWI001",
            "20",
            "M1",
            999,
        ),  # the first instant of 5 June
    ]
)

SMALL_CHAIN = {
    "pos_orders": SMALL_ORDERS,
    "shop": [
        ("TWI001", "北店"),
        ("TWI002", "中店"),
        ("TWI003", "南店"),
        ("TWI010", "東店"),
    ],
    "shop_config": [("TWI001", 0), ("TWI002", 1), ("TWI003", 2), ("TWI010", None)],
    "shops_area": [
        (5, "TWI001", "北", "甲市", "乙區", "1號", None, None, 121.565, 25.045),
        (1, "TWI001", "南", "舊市", "舊區", "9號", None, None, 120.0, 22.0),
        (2, "TWI002", "中", "丙市", None, "2號", None, None, 120.68, 24.14),
        (3, "TWI003", None, None, None, None, None, None, 0.0, 0.0),
        (4, "TWI010", None, "丁市", "", None, None, None, None, None),
    ],
}

_HIGH_VOLUME_STORES = ["TWI001", "TWI002", "TWI042"]
_EDGE_CASE_STORES = [
    "",
    " ",
    "\t",
    "\u3000",
    "\xa0",
    "twi001",
    "TWI001 ",
    "TWI００２",
    "A9\n",
    "TWI000",
]
_LOW_VOLUME_STORES = [
    "MALL2",
    "Z02",
    "FAIR",
    "ｚ",
    "😀1",
    "X" + "9" * 25,
    "TWI100",
    "TWI101",
    "TWI102",
]
_MEMBER_IDS = [
    None,
    None,
    None,
    "",
    "  ",
    "\t",
    "null",
    "m1",
    "M1 ",
    "😀",
    "ｚ",
    "HOUSE",
    "HOUSE",
]
_COORDINATES = [
    (121.565, 25.045),
    (121.565, 25.045),
    (121.575, 25.055),
    (121.59, 25.06),
    (120.125, 24.375),
    (179.999, -16.5),
    (-179.999, -16.5),
    (180.0, 85.0),
    (25.0, 121.5),
    (0.0, 24.0),
    (float("nan"), float("inf")),
    (-0.001, None),
]


def generate_edge_case_chain(seed: int = 7, orders: int = 4000) -> dict[str, list]:
    """Generate all source tables with many nulls, ties, duplicates, outlier dates and odd text."""
    rng = random.Random(seed)
    choice = rng.choice

    def inject_nulls(*values):
        return tuple(None if rng.random() < 0.04 else value for value in values)

    def random_date():
        month_start = choice(
            [date(2026, 1, 1), date(2026, 2, 1), date(2026, 4, 1), date(2026, 6, 1)]
        )
        return choice([month_start, month_start, date(2026, 6, 27)]) + timedelta(
            days=rng.randint(-5, 5)
        )

    def random_timestamp():
        outlier_date = choice([date(1969, 12, 31), date(2026, 3, 8), date(2036, 2, 29)])
        midnight = datetime.combine(
            outlier_date if rng.random() < 0.02 else random_date(), datetime.min.time()
        )
        jitter = timedelta(microseconds=choice([0, 0, 1, -1]))
        return midnight + timedelta(minutes=30 * rng.randrange(48)) + jitter

    def random_shop_code():
        return choice(
            choice(
                [
                    _HIGH_VOLUME_STORES,
                    _HIGH_VOLUME_STORES,
                    _LOW_VOLUME_STORES,
                    _LOW_VOLUME_STORES + _EDGE_CASE_STORES,
                ]
            )
        )

    def random_order_values():
        member_id = choice(
            [choice(_MEMBER_IDS), choice(_MEMBER_IDS), f"M{rng.randrange(150)}"]
        )
        price = choice(
            [0, -80, 80, 57, 743, 100, 100, Decimal(rng.randrange(10**5)) / 100]
        )
        return choice(["20"] * 20 + ["10", "20 ", "020"]), member_id, price

    def make_order():
        created_at, shop_code, (status, member_id, price) = (
            random_timestamp(),
            random_shop_code(),
            random_order_values(),
        )
        member_id = (
            None if shop_code == "TWI002" and created_at.month in (1, 4) else member_id
        )
        delay = timedelta(hours=choice([0, 0, 0, -1, 6, 24, 40, 200]))
        return inject_nulls(
            created_at, shop_code, status, member_id, price, created_at + delay
        )

    order_rows = [make_order() for _ in range(orders)]
    order_rows = with_ids(order_rows + rng.choices(order_rows[:40], k=80))

    def make_order_change():
        order_id, created_at = choice(
            choice([order_rows, order_rows, order_rows[:3], [(10**9, None)]])
        )[:2]
        delay = timedelta(seconds=choice([-1, 0, 59.9, 3600, 3600.000001, 10**7]))
        is_deleted = rng.random() < 0.25
        return inject_nulls(
            order_id,
            (created_at or random_timestamp()) + delay,
            is_deleted,
            *random_order_values(),
        )

    def to_noisy_json(fields):
        sampled_fields = {
            name: value for name, value in fields.items() if rng.random() > 0.04
        }
        payload = json.dumps(
            dict(zip(sampled_fields, inject_nulls(*sampled_fields.values()))),
            default=str,
        )
        return choice(
            [payload] * 25
            + [None, "", "PING", "{}", "[1]", payload[:-1], payload + "}"]
        )

    def make_feed_message():
        status, member_id, price = random_order_values()
        fields = {
            "order_id": choice(
                [orders + rng.randrange(300)] * 12 + ["0042", -1, "x", 10**18]
            ),
            "created_at": choice(
                [f"{random_timestamp():%Y-%m-%d %H:%M:%S}"] * 20
                + ["2026-02-30 10:00:00"]
            ),
            "shop_code": random_shop_code(),
            "status": choice([status, 20]),
            "member_id": member_id,
            "price": choice([str(price)] * 12 + [150, "1,280", "1.234", ""]),
        }
        return *inject_nulls(random_timestamp()), to_noisy_json(fields)

    def make_range_request():
        bounds = [random_date() for _ in range(4)]
        bounds += ["2026-1-5", "1960-01-01", "2999-12-31", "2026-13-01", ""]
        fields = {
            "from": choice(bounds),
            "to": choice(bounds),
            "password": choice(["***"] * 9 + [""]),
        }
        return random_timestamp(), to_noisy_json(fields)

    def make_snapshot():
        def make_store_daily_row():
            fields = {
                "d": choice(["2025-10-01", "2025-10-02", "2025-10-03"]),
                "sc": choice(["A", "B", " ", ""]),
                "st": choice("012"),
                "sn": choice(["甲", ""]),
                "ta": choice([0.1, 0.2, 800.0, -5.5]),
                "ma": choice([0.1, 57.0, 0.0]),
                "mr": 7.13,
                "oc": rng.randrange(9),
                "lat": 25.05,
                "lon": 121.56,
                "addr": choice(["街", ""]),
            }
            return dict(zip(fields, inject_nulls(*fields.values())))

        rows = [make_store_daily_row() for _ in range(choice([0, 3, 30]))]
        rows += choice([[], [], [{"d": "soon", "ta": "x"}, 5]])
        meta = {
            "min_date": "2025-10-01",
            "max_date": "2025-10-03",
            "exported_at": choice(
                ["2025-10-04 08:00:00", "2025-10-05 08:00:00", None, "later"]
            ),
            "store_count": 3,
            "day_count": 3,
        }
        return (
            to_noisy_json({"meta": meta, "store_daily": rows, "overall_daily": []}),
        )

    def make_saved_view():
        bands = choice([None, None, [], [0, 0, None, 12], [3, 4, 5, 6], [7, 8, 9]])
        numeric_filters = choice([None, None, 2]), choice([None, None, 100, 1])
        text_filters = choice([None, "", "", "一般店", "2"]), choice(
            [None, "", "", "", "T2"]
        )
        locked_range = choice(
            [
                (None, None),
                (random_date(), None),
                sorted([random_date(), random_date()]),
                (random_date(), random_date()),
            ]
        )
        return (
            choice([None, random_date()]),
            choice([None, random_date()]),
            bands,
            *numeric_filters,
            *text_filters,
            *locked_range,
        )

    def make_location(shop_code, coordinates):
        text_fields = (
            choice(["北", "南", ""]),
            choice(["市", ""]),
            "區",
            '街 "1"\n',
            "00",
            "9-21",
        )
        return (
            *inject_nulls(shop_code, *text_fields),
            *coordinates,
            *inject_nulls(1, choice([0, 1]), "短"),
        )

    shop_codes = (
        _HIGH_VOLUME_STORES + _LOW_VOLUME_STORES[:-1] + ["TWI000", "NEVER1", " "]
    )
    saved_at = [
        datetime(2025, 1, 1),
        datetime(2026, 1, 31, 16),
        datetime(2026, 4, 1, 3),
    ]
    versions = [
        (choice(shop_codes[2:]), choice(saved_at), choice("甲乙"), choice([0, 0, 1]))
        for _ in range(50)
    ]
    versions += [("TWI001", saved_at[0], "甲", 0), ("TWI001", saved_at[1], "甲", 1)]
    changes = with_ids([make_order_change() for _ in range(500)])
    messages = with_ids([make_feed_message() for _ in range(500)])
    locations = [(choice(shop_codes), choice(_COORDINATES)) for _ in range(5)]
    locations += zip(_HIGH_VOLUME_STORES + _LOW_VOLUME_STORES, _COORDINATES)
    return {
        "pos_orders": order_rows,
        "shop": [(code, choice(["店", "", None, ' "😀" '])) for code in shop_codes],
        "shop_config": [
            (code, choice([0, 0, 1, 1, 2, None])) for code in shop_codes[1:]
        ],
        "shops_area": with_ids([make_location(*entry) for entry in locations]),
        "shop_history": with_ids(
            [inject_nulls(*v) for v in versions] + [("TWI002", saved_at[0], None, 0)]
        ),
        "order_changes": changes + rng.choices(changes, k=30),
        "order_feed": messages + rng.choices(messages, k=30),
        "range_requests": with_ids([make_range_request() for _ in range(200)]),
        "saved_views": with_ids([make_saved_view() for _ in range(40)]),
        "snapshot_archive": with_ids([make_snapshot() for _ in range(60)]),
    }


def generate_patterned_chain(seed: int = 3) -> dict[str, list]:
    """Generate orders with patterns that a model can learn, mixed with some edge cases.

    Stores differ in size, weekend volume and number of guest orders. Each member orders at a
    constant rate until they churn.
    """
    rng = random.Random(seed)
    orders = []

    def add_order(day: int, store: int, member_id: str | None) -> None:
        created_at = datetime(2026, 1, 1, rng.randrange(12)) + timedelta(days=day)
        orders.append(
            (
                created_at,
                f"S{store}",
                "20",
                member_id,
                rng.randrange(80, 300),
                created_at,
            )
        )

    for day in range(181):
        is_weekend = (date(2026, 1, 1) + timedelta(days=day)).weekday() >= 5
        for store in range(6):
            for _ in range(store**2 * (2 if is_weekend else 1)):
                add_order(day, store, None)
    for member in range(1500):
        signup_day = rng.randrange(-60, 170)
        order_rate = rng.uniform(0.02, 0.3)
        churn_day = min(signup_day + int(rng.expovariate(1 / 90)), 181)
        for day in range(max(signup_day, 0), churn_day):
            if rng.random() < order_rate:
                add_order(day, member % 6, f"H{member}")
    edge_case_orders = [
        row[1:] for row in generate_edge_case_chain(orders=300)["pos_orders"]
    ]
    return {
        "pos_orders": with_ids(orders + edge_case_orders),
        "shop_config": [("S0", 1), ("S1", None)],
    }
