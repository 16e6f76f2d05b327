"""Small edge-case tables with ties, boundary values, duplicates, nulls and unusual strings.

All data, including the corrupted payloads, is synthetic. Values are drawn from short lists so
that they collide often, and the data is skewed: one account has over a third of the events.
"""

import random
from datetime import timedelta
from decimal import Decimal

from questlens.functions.times import parse_utc_datetime
from tests.builders import messages

# U+FF5E sorts before the emoji by code point, but after it in UTF-16.
USERS = ["guest"] * 7 + [
    "a",
    "A",
    "a ",
    " ",
    '"q"',
    "～",
    "😀",
    "b\\c",
    "d",
    "e",
    None,
    "",
]
USERNAMES = ["ann", "Ann", "bo\tb", "é", "～", "😀", "", None]
PLATFORMS = ["ios"] * 6 + ["web"] * 3 + ["android", "iOS", " ", "", None]
COUNTRIES = ["US", "US", "us", "NA", "007", "a/b=c", "", None]
COUNTRIES += ["x" * 300, "__HIVE_DEFAULT_PARTITION__"]
VERSIONS = ["7.9.0"] * 4 + ["7.10.0"] * 3 + ["", None]
LEVELS = [1, 1, 1, 2, 2, -1, 65536, 2**31 - 1, -(2**31), None]
EVENT_NAMES = [
    "session_start",
    "level_start",
    "level_complete",
    "purchase",
    "ad_impression",
] * 5
EVENT_NAMES += ["purchase"] * 4 + ["Purchase", "", None]
ITEMS = ['"gem"', '"gem"', '"cape"', '"quiet_skies_pass"', '"GEM"', '"{x"', '""']
ITEMS += ["7", "[1]", "null"]
PURCHASE_VALUES = ["2.49", "2.49", "5", "-2.49", "0", "0.00015"]
PURCHASE_VALUES += ['"2.490"', '"249e-2"', '"-0.00005"', '"2,49"']
PURCHASE_VALUES += [
    '" 1"',
    '"NaN"',
    '""',
    '"[1]"',
    '"1e14"',
    "true",
    "null",
    "[2.49]",
    '{"value": 1}',
]
STAGES = ['1, "difficulty": "easy"'] * 3 + [
    '1, "difficulty": "hard"',
    '2, "difficulty": ""',
]
STAGES += [
    '"1", "difficulty": "easy"',
    '1.0, "difficulty": "easy"',
    '3, "difficulty": 5',
    "4",
]
STAGES += ['2147483648, "difficulty": "easy"', '-5, "difficulty": "easy"']
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "42",
    "[]",
    '[{"user_id": "a"}]',
    '{"user_id": "a", "plat',
    "no json",
]
INVALID_TIMESTAMPS = [
    "2026-02-30 10:00:00",
    "2026-03-16T23:59:00Z",
    "2026-03-16 23:59:00.5",
    1773705540,
]

CUTOFF = parse_utc_datetime("2020-01-01")
MILLISECOND = timedelta(milliseconds=1)
CLOCK_RESET_TIMESTAMPS = [
    CUTOFF - MILLISECOND,
    CUTOFF,
    CUTOFF + MILLISECOND,
    parse_utc_datetime("1970-01-01"),
    None,
]
DAY_OFFSETS = [0, 1, 2, 3, 6, 7, 8, 14, 27, 28, 29, 34, 35, 36, 41]
MINUTE_OFFSETS = [-30, -10, -1, 0, 0, 0, 1, 10, 30, 60, 150]
SECONDS = [0, 0, 0, 0.001, -0.001, 5, 30]
ARRIVAL_DELAYS = [0, 0, 0.25, 1, -2, 90, 86400]


def _random_time_near(rng, base_time):
    return base_time + timedelta(
        minutes=rng.choice(MINUTE_OFFSETS), seconds=rng.choice(SECONDS)
    )


def _params(rng, event_name):
    if rng.random() < 0.08:
        return rng.choice(
            [*MALFORMED_PAYLOADS, '{"nested": {"value": 3, "level_number": 1}}']
        )
    if event_name in ("level_start", "level_complete"):
        return f'{{"level_number": {rng.choice(STAGES)}}}'
    currency = rng.choice(['"USD"'] * 5 + ['"usd"', "null"])
    value = rng.choice(PURCHASE_VALUES)
    item = rng.choice(ITEMS)
    return f'{{"value": {value}, "item_id": {item}, "currency": {currency}}}'


def _random_event(rng, base_time):
    event_time = _random_time_near(rng, base_time)
    event_name = rng.choice(EVENT_NAMES)
    user_id = (
        rng.choice(USERS) if rng.random() < 0.85 else f"player{rng.randrange(130)}"
    )
    user_session_id = f"{user_id}-{base_time:%j}"
    return {
        "event_timestamp": (
            event_time if rng.random() < 0.95 else rng.choice(CLOCK_RESET_TIMESTAMPS)
        ),
        "user_id": user_id,
        "username": rng.choice(USERNAMES),
        "session_id": rng.choice(
            [user_session_id] * 12 + [f"shared{rng.randrange(200)}", "", None]
        ),
        "platform": rng.choice(PLATFORMS),
        "country": rng.choice(COUNTRIES),
        "game_version": rng.choice(VERSIONS),
        "level": rng.choice(LEVELS),
        "event_name": event_name,
        "device_model": rng.choice(["phone", " tablet😀", "", None]),
        "event_params": _params(rng, event_name),
        "arrived_at": event_time + timedelta(seconds=rng.choice(ARRIVAL_DELAYS)),
    }


def _with_duplicates(rng, records):
    late_duplicates = [
        r | {"arrived_at": r["arrived_at"] + timedelta(seconds=3)}
        for r in records[::17]
    ]
    return (
        records
        + rng.choices(records, k=len(records) // 10)
        + late_duplicates
        + records[:1] * 40
    )


def _make_topic_messages(rng, records):
    """Convert records to messages on three partitions, with malformed payloads and offset gaps."""
    topic_messages = messages(
        sorted(records, key=lambda record: record["arrived_at"]), 3, 2**31 - 40
    )
    for message in rng.sample(topic_messages, len(topic_messages) // 25):
        message["payload"] = rng.choice(MALFORMED_PAYLOADS)
    for message in topic_messages[len(topic_messages) // 2 :]:
        message["topic_offset"] += 200_000
    return [message for message in topic_messages if rng.random() < 0.97]


def _maybe_corrupt(rng, record):
    corruptions = [{"event_timestamp": timestamp} for timestamp in INVALID_TIMESTAMPS]
    corruptions += [
        {"level": "3"},
        {"level": 2**31},
        {"level": 1.5},
        {"level": [1]},
        {"user_id": 12},
    ]
    corruptions += [
        {"event_params": {"value": 3}},
        {"game_version": 8},
        {"User_ID": True, "x": None},
    ]
    return record | rng.choice(corruptions) if rng.random() < 0.15 else record


def _random_metric(rng):
    start = parse_utc_datetime("2026-01-10") + timedelta(
        minutes=rng.choice([-1, 0, 1, 2, 3, 4, 5, 1440])
    )
    return {
        "window_start": start,
        "window_end": start + timedelta(minutes=rng.choice([1, 1, 2])),
        "event_name": rng.choice(["purchase", "", None]),
        "platform": rng.choice(["ios", "web", "Web"]),
        "country": rng.choice(["US", "", None]),
        "event_count": rng.choice([0, 1, 2, 2**33]),
        "unique_users": rng.randrange(2),
        "unique_sessions": rng.randrange(2),
    }


def _random_feed_metric(rng):
    corruption = rng.choice(
        [{}] * 8 + [{"window_start": None}, {"window_end": ""}, {"event_count": "7"}]
    )
    return (
        _random_metric(rng)
        | corruption
        | {"arrived_at": parse_utc_datetime("2026-01-20") + timedelta(rng.randrange(3))}
    )


def _random_feed_purchase(rng):
    base_time = parse_utc_datetime(rng.choice(["2026-01-29 12:00", "2026-01-30"]))
    return _random_event(rng, base_time) | {
        "revenue_usd": rng.choice(PURCHASE_VALUES).strip('"')
    }


def _random_dead_letter(rng):
    return {
        "received_at": rng.choice(
            [_random_time_near(rng, parse_utc_datetime("2026-01-28")), "soon", None]
        ),
        "raw_payload": rng.choice(['{"user_id":""q""}', "", None]),
        "error_reason": rng.choice(["missing_user_id", "other", "", None]),
        "kafka_offset": rng.choice([-1, 2**40, "1", None]),
        "kafka_partition": rng.choice([-1, 2**40, None]),
        "arrived_at": _random_time_near(rng, parse_utc_datetime("2026-01-29")),
    }


def _random_revenue_total(rng):
    return {
        "user_id": rng.choice(USERS) or "stored only",
        "username": rng.choice(USERNAMES) or "",
        "country": rng.choice(COUNTRIES) or "",
        "platform": rng.choice(PLATFORMS) or "",
        "total_revenue_usd": Decimal(rng.choice(["0", "2.49", "-2.49", "5"])),
        "purchase_count": rng.randrange(3),
    }


def generate_edge_case_tables(seed=1):
    """Generate records for every input table, keyed by table name."""
    rng = random.Random(seed)
    first_day = parse_utc_datetime("2026-02-02")
    midnight = parse_utc_datetime("2026-03-17")
    history = [
        _random_event(rng, first_day + timedelta(rng.choice(DAY_OFFSETS)))
        for _ in range(2500)
    ]
    insert_ids = rng.sample(range(-9, 999), 300)

    def generate_topic(n_records, make_record):
        return _make_topic_messages(
            rng, _with_duplicates(rng, [make_record(rng) for _ in range(n_records)])
        )

    return {
        "game_events": _with_duplicates(rng, history),
        "event_messages": generate_topic(
            900, lambda rng: _maybe_corrupt(rng, _random_event(rng, midnight))
        ),
        "raw_event_feed": generate_topic(
            200, lambda rng: _maybe_corrupt(rng, _random_event(rng, first_day))
        ),
        "metric_feed": generate_topic(150, _random_feed_metric),
        "purchase_feed": generate_topic(300, _random_feed_purchase),
        "dead_letter_feed": generate_topic(80, _random_dead_letter),
        "stored_metrics": [_random_metric(rng) | {"insert_id": i} for i in insert_ids],
        "stored_revenue": [_random_revenue_total(rng) for _ in range(80)] * 2,
        "shop_catalog": [
            {"item_id": item, "price_usd": Decimal(price)}
            for item, price in [
                ("gem", "2.49"),
                ("cape", "5"),
                ("7", "1"),
                ("unsold", "9"),
            ]
        ],
        "account_reviews": [
            {
                "review_id": review_id,
                "user_id": rng.choice(USERS),
                "reviewed_at": midnight,
                "verdict": rng.choice(["bot", "human", "unclear", "Bot", None]),
            }
            for review_id in insert_ids[:40]
        ],
    }
