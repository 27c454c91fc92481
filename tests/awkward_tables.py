"""Small raw tables in which almost every value is an edge case. All data is synthetic."""

import math
import random
from datetime import date, datetime, timedelta

from tests.building import at

_MICROSECOND = timedelta(microseconds=1)
_SKEWED_USER_ID = 7
_USER_IDS = [-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1, *range(1, 40)]
_POST_IDS = [None, -3, 0, 1, 2, 2**40, *range(100, 110)]
# Starts of months, weeks and reporting periods, plus a time in New York's daylight saving gap.
_BOUNDARY_TIMESTAMPS = [
    datetime(2020, 1, 1),
    *map(
        at,
        (
            "03-10 02:30",
            "04-01",
            "05-01",
            "05-08",
            "05-09",
            "06-01",
            "06-15",
            "06-23",
            "06-24",
            "06-30",
            "07-01",
        ),
    ),
]
_OUT_OF_RANGE_TIMESTAMPS = [
    datetime(1, 1, 1),
    datetime(1582, 10, 4),
    datetime(1970, 1, 1) - _MICROSECOND,
    datetime(9999, 1, 1),
]
_OFFSETS = [
    -_MICROSECOND,
    timedelta(0),
    timedelta(0),
    _MICROSECOND,
    *(timedelta(hours=hours) for hours in (0.25, 1, 2, 72, 168)),
]
_ARRIVAL_DELAYS = [
    -_MICROSECOND,
    *[timedelta(0)] * 4,
    timedelta(hours=2),
    timedelta(hours=2) + _MICROSECOND,
    timedelta(days=7),
    timedelta(days=8),
]
_CHANNELS = [None, "", " ", "ads", " ADS ", "Рассылка", "рассылка ", "unknown", "\tads"]
_ARMS = {
    "premium_price": ["control_1", "control_2", "test", "test", "debug"],
    "feed_ranker": ["control", "test"],
    "splitter": ["a1", "a2"],
    "Splitter ": ["a1"],
    "unplanned": ["x", "y", "Я"],
}
# Deliberately malformed and unusual payloads.
_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "[]",
    '"text"',
    "{}",
    ' {"app_version":"1.0","device":{"locale":"\\u0065n \\"x\\""},"load_ms":0} ',
    '{"app_version":null,"device":"phone","load_ms":"007"}',
    '{"App_Version":"2","device":{"load_ms":5},"load_ms":null}',
    '{"device":{"locale":"ру"},"load_ms":999999999}',
    '{"load_ms":1000000000}',
    '{"load_ms":12.0}',
    '{"load_ms":1e2}',
    '{"load_ms":-1}',
    '{"load_ms":"12\\n"}',
    '{"load_ms":true}',
    '{"load_ms":[1]}',
    '{"app_version":"3","load_ms":5',
    '{"app_version":"3"} trailing',
    '{"app_version":"3"},{"app_version":"4"}',
    "{'app_version':'3'}",
]
_TIMESTAMP_STRINGS = [
    *["2024-07-02 09:15:00", " 2024-03-10 02:30:00 ", "2024-02-29 23:59:59"] * 4,
    *(
        None,
        "",
        " ",
        "2023-02-29 10:00:00",
        "2024-07-02 24:00:00",
        "2024-07-02 10:00:60",
        "2024-7-2 9:15:00",
    ),
    *(
        "2024-07-02T09:15:00",
        "2024-07-02 09:15:00\n",
        "0000-01-01 00:00:00",
        "02.07.2024 09:15:00",
    ),
]
_AMOUNT_STRINGS = [
    *["81.97", " -0.5 ", "0", "007", "999999999999.99", "1.1"] * 3,
    *(
        None,
        "",
        "12,50",
        "1e3",
        "12.345",
        "1.",
        ".5",
        "+1",
        "١٢",
        "5\n",
        "1000000000000",
        "n/a",
    ),
]
_NOTES = [
    None,
    "",
    " ",
    "NULL",
    'a,"b"',
    "back\\",
    '\\"',
    "two\nlines",
    "a\r\nb\rc",
    "\t🙂 ",
    "#",
    "long " * 5000,
]


def generate_edge_case_rows(seed: int, size: int = 600) -> dict[str, list[tuple]]:
    """Generate rows for every raw table, with on the order of ``size`` events per event log."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_ts() -> datetime:
        return choice(_BOUNDARY_TIMESTAMPS) + choice(_OFFSETS)

    def random_user_id() -> int:
        return _SKEWED_USER_ID if rng.random() < 0.3 else choice(_USER_IDS)

    def maybe_null(value):
        return None if rng.random() < 0.08 else value

    def sample_ids(count: int) -> list[int]:
        return rng.sample(range(-count, 2 * count), count)

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rows[:1] * (len(rows) // 3) + rows[: len(rows) // 10]
        return rng.sample(rows, len(rows))

    def make_event_log(count: int, make_fields) -> list[tuple]:
        events = ((event_id, random_ts()) for event_id in sample_ids(count))
        return with_duplicates(
            [
                (event_id, ts, *make_fields(), ts + choice(_ARRIVAL_DELAYS))
                for event_id, ts in events
            ]
        )

    def make_feed_fields() -> tuple:
        return (
            maybe_null(random_user_id()),
            choice([1, 2, choice(_POST_IDS)]),
            choice(["view", "view", "view", "like", "share", "View"]),
        )

    def make_app_event_fields() -> tuple:
        event_type = choice(
            [
                "ad_click",
                "install",
                "open",
                "search",
                "view_item",
                "add_to_cart",
                "purchase",
                "Install",
            ]
        )
        return (
            maybe_null(random_user_id()),
            event_type,
            choice(_CHANNELS),
            choice([None, 0, -5, 700]),
            choice(_PAYLOADS),
        )

    def make_user(user_id: int) -> tuple:
        gender = choice([None, "female", "male", "all"])
        age = choice([None, -1, 17, 18, 24, 25, 54, 55, 124])
        os_name = choice([None, "iOS", "Android", "", "unknown"])
        region = choice([None, "Éa", "north ", "north"])
        return user_id, gender, age, os_name, choice(_CHANNELS), region, random_ts()

    def make_order(order_id: int) -> tuple:
        status = choice(["delivered"] * 6 + [None, "", "Delivered", "canceled"])
        amount = choice([None, -1, 0, 1999, 2000, 49999, 50000, 50001])
        return (
            order_id,
            maybe_null(random_user_id()),
            random_ts(),
            status,
            amount,
            choice(_NOTES),
        )

    def make_change_record(change_id: int) -> tuple:
        export_date = date(2024, 7, rng.randint(1, 3))
        op = choice(["upsert"] * 4 + ["delete", "UPSERT"])
        raw_fields = (
            choice(_TIMESTAMP_STRINGS),
            choice([None, "", " SHIPPED ", "Отменён"]),
            choice(_AMOUNT_STRINGS),
        )
        return (
            change_id,
            export_date,
            op,
            maybe_null(rng.randint(-20, 40)),
            maybe_null(random_user_id()),
            *raw_fields,
        )

    def make_car(car_id: int) -> tuple:
        brand = choice(
            ["Velmora", " velmora "] * 9
            + ["ЖАРВЕНЬ"] * 12
            + ["velmorra", "жарвен", "nvx", "", None]
        )
        categorical_fields = (
            maybe_null(choice(["van", "Van", "coupé"])),
            choice(["", "diesel"]),
            choice(["fwd", "awd"]),
        )
        power = rng.randint(50, 300)
        age_years = rng.randint(0, 20)
        mileage = choice([999999, rng.randint(0, 200000)])
        specs = (
            12 * power + rng.randint(0, 300),
            rng.randint(800, 2000),
            rng.randint(3500, 5000),
            choice([2, 4]),
        )
        price = choice(
            [
                None,
                math.nan,
                math.inf,
                1.0,
                *[100.0 * power - 500 * age_years + rng.gauss(15000, 1500)] * 20,
            ]
        )
        return (
            car_id,
            random_ts().date(),
            brand,
            *categorical_fields,
            maybe_null(power),
            *specs,
            age_years,
            mileage,
            price,
            choice(_NOTES[:-1]),
        )

    def make_assignment() -> tuple:
        experiment = choice(list(_ARMS))
        return (
            random_user_id(),
            experiment,
            choice(_ARMS[experiment]),
            choice(_BOUNDARY_TIMESTAMPS[2:]),
        )

    def make_payment(payment_id: int) -> tuple:
        product = choice(["premium"] * 3 + ["Premium", "coins", None])
        return (
            payment_id,
            maybe_null(random_user_id()),
            random_ts(),
            product,
            choice([0, -999, 999, 1999]),
        )

    def make_line_item() -> tuple:
        category = choice([None, "unknown", "книги", ""])
        return (
            rng.randint(-60, 60),
            rng.randint(1, 25),
            category,
            maybe_null(2),
            maybe_null(choice([0, -1, 1999, 2000])),
        )

    def make_incident(incident_id: int) -> tuple:
        metric = choice([None, "views", "likes", "messages", "ctr"])
        incident_type = choice([None, "outage", "burst", "burst", "Burst"])
        return (
            incident_id,
            metric,
            incident_type,
            (start := random_ts()),
            start + choice(_OFFSETS),
        )

    small_table_size = size // 4 + 1
    clock_error_rows = [
        (10**9 + i, ts, random_user_id(), 1, "view", at("06-10"))
        for i, ts in enumerate(_OUT_OF_RANGE_TIMESTAMPS)
    ]
    weights = {
        "control_1": 1,
        "control_2": 1,
        "test": 2,
        "debug": 0,
        "control": 3,
        "a1": 2**31 - 1,
        "a2": 2**31 - 1,
    }
    arm_rows = [
        (name, arm, weights[arm])
        for name, arms in _ARMS.items()
        for arm in sorted(set(arms) & set(weights))
    ]
    return {
        "app_users": [
            make_user(user_id) for user_id in _USER_IDS if rng.random() < 0.9
        ],
        "feed_actions": make_event_log(2 * size, make_feed_fields) + clock_error_rows,
        "messages": make_event_log(
            small_table_size, lambda: (random_user_id(), maybe_null(random_user_id()))
        ),
        "app_events": make_event_log(2 * size, make_app_event_fields),
        "channel_costs": with_duplicates(
            [
                (
                    cost_id,
                    random_ts().date(),
                    choice([*_CHANNELS[3:], "tv"]),
                    None,
                    choice([-500, 0, 500]),
                )
                for cost_id in sample_ids(20)
            ]
        ),
        "purchases": list(map(make_order, sample_ids(small_table_size))),
        "purchase_items": with_duplicates(
            [make_line_item() for _ in range(small_table_size)]
        ),
        "purchase_changes": with_duplicates(
            list(map(make_change_record, sample_ids(small_table_size)))
        ),
        "cars": list(map(make_car, sample_ids(size))),
        "experiment_arms": [
            *arm_rows,
            ("feed_ranker", "empty", 1),
            ("never_run", "a", 1),
            ("retired", "a", -1),
        ],
        "assignments": with_duplicates([make_assignment() for _ in range(size)]),
        "payments": with_duplicates(
            list(map(make_payment, sample_ids(small_table_size)))
        ),
        "incidents": with_duplicates(list(map(make_incident, sample_ids(80)))),
    }
