"""Explicit schemas for messages and input tables. Schema inference is never used."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
TIMESTAMP = TimestampType()
DATE = DateType()
MONEY = DecimalType(18, 4)

# Running totals use extra precision so that extreme amounts can't overflow and fail a stream.
MONEY_TOTAL = DecimalType(38, 4)


def build_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of `schema`, appending new fields and overriding the types of existing ones."""
    return build_schema(**{field.name: field.dataType for field in schema} | fields)


def select_fields(schema: StructType, names: Iterable[str]) -> StructType:
    """Return a schema with only the named fields, ignoring duplicate names."""
    return StructType([schema[name] for name in dict.fromkeys(names)])


# Message envelope for all topics: offset, partition, broker timestamp and JSON payload.
MESSAGE = build_schema(
    topic_offset=BIGINT, topic_partition=BIGINT, arrived_at=TIMESTAMP, payload=TEXT
)

# Event payload sent by game clients.
EVENT = build_schema(
    event_timestamp=TIMESTAMP,
    user_id=TEXT,
    username=TEXT,
    session_id=TEXT,
    platform=TEXT,
    country=TEXT,
    game_version=TEXT,
    level=INT,
    event_name=TEXT,
    device_model=TEXT,
    event_params=TEXT,
)

# Payloads published by the streaming jobs, as read by the loaders.
MINUTE_METRICS = build_schema(
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    event_name=TEXT,
    platform=TEXT,
    country=TEXT,
    event_count=BIGINT,
    unique_users=BIGINT,
    unique_sessions=BIGINT,
)
PURCHASE = build_schema(
    event_timestamp=TIMESTAMP,
    user_id=TEXT,
    username=TEXT,
    country=TEXT,
    platform=TEXT,
    revenue_usd=TEXT,
    item_id=TEXT,
)
DEAD_LETTER = build_schema(
    received_at=TIMESTAMP,
    raw_payload=TEXT,
    error_reason=TEXT,
    kafka_offset=BIGINT,
    kafka_partition=INT,
)

# Input tables for the batch jobs.
EVENT_HISTORY = extend(EVENT, arrived_at=TIMESTAMP)
INSERTED_METRICS = extend(MINUTE_METRICS, insert_id=BIGINT)
REVENUE_TOTALS = build_schema(
    user_id=TEXT,
    username=TEXT,
    country=TEXT,
    platform=TEXT,
    total_revenue_usd=MONEY,
    purchase_count=BIGINT,
)
SHOP_CATALOG = build_schema(item_id=TEXT, price_usd=MONEY)
ACCOUNT_REVIEWS = build_schema(
    review_id=BIGINT, user_id=TEXT, reviewed_at=TIMESTAMP, verdict=TEXT
)
