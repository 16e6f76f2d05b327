"""Decode messages into typed events, and convert events to raw rows and dead letters.

Every transform here supports both batch and streaming DataFrames, and none causes a shuffle.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    format_string,
    lit,
    pmod,
)
from pyspark.sql.types import StructType

from questlens import schemas
from questlens.functions import rules
from questlens.functions.binding import once
from questlens.functions.json_text import may_contain, parse_object
from questlens.functions.times import (
    add_seconds,
    floor_time,
    format_time,
    parse_time,
    utc_date,
)

# The fields of a published raw event, in order.
RAW_FIELDS = (
    "event_timestamp",
    "event_name",
    "user_id",
    "session_id",
    "platform",
    "country",
    "game_version",
    "level",
    "event_params",
)
IDENTITY_FIELDS = ("username", "device_model")

# The raw table stores `level` as an unsigned 16-bit integer.
_LEVEL_VALUES = 65536

# Template for a dead letter's event summary; values are interpolated without escaping.
_SUMMARY_FORMAT = '{"user_id":"%s","event_name":"%s","platform":"%s"}'
_UNKNOWN_POSITION = -1


def decode_messages(messages: DataFrame, schema: StructType) -> DataFrame:
    """Add `is_object` and the fields of `schema` to every message, parsing its payload once."""
    timestamp_cols = [
        field.name for field in schema if field.dataType == schemas.TIMESTAMP
    ]
    wire_schema = schemas.extend(schema, **dict.fromkeys(timestamp_cols, schemas.TEXT))
    return (
        messages.withColumn("_record", once(parse_object("payload", wire_schema)))
        .selectExpr(
            "* EXCEPT (_record)", "_record IS NOT NULL AS is_object", "_record.*"
        )
        .withColumns({name: parse_time(name) for name in timestamp_cols})
    )


def decode_objects(messages: DataFrame, schema: StructType) -> DataFrame:
    """Decode messages and drop those whose payload isn't a JSON object."""
    return decode_messages(messages, schema).filter("is_object").drop("is_object")


def prefilter_by_event_name(messages: DataFrame, event_name: str | None) -> DataFrame:
    """Drop messages that can't match `event_name`, without parsing. None disables the filter."""
    return (
        messages.filter(may_contain("payload", event_name)) if event_name else messages
    )


def event_schema(*fields: str) -> StructType:
    """Prune the event schema to the validation fields plus `fields`, for faster decoding."""
    return schemas.select_fields(schemas.EVENT, (*rules.VALIDATION_FIELDS, *fields))


def decode_events(messages: DataFrame, fields: Iterable[str] = ()) -> DataFrame:
    """Decode messages into events with the validation fields plus `fields`."""
    return decode_objects(messages, event_schema(*fields))


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Return events that have a user id, an event name, a platform and a plausible timestamp."""
    return events.filter(rules.is_valid())


def counted_events(events: DataFrame) -> DataFrame:
    """Return the events included in metrics: valid ones and those missing only a name."""
    return events.filter(rules.is_valid_for_metrics())


def drop_future_events(events: DataFrame, max_lead_seconds: int) -> DataFrame:
    """Keep events whose timestamp is at most `max_lead_seconds` after their arrival time."""
    return events.filter(
        col("event_timestamp") <= add_seconds("arrived_at", max_lead_seconds)
    )


def valid_events_with_date(events: DataFrame) -> DataFrame:
    """Return valid events, adding the UTC date of their timestamp as `event_date`."""
    return filter_valid_events(events).withColumn(
        "event_date", utc_date("event_timestamp")
    )


def filter_session_events(events: DataFrame) -> DataFrame:
    """Return valid events that have a `session_id`."""
    return filter_valid_events(events).filter(rules.present("session_id"))


def raw_event_records(events: DataFrame, keep_identity: bool = False) -> DataFrame:
    """Format valid events for publishing; `keep_identity` adds the username and device model."""
    fields = RAW_FIELDS + IDENTITY_FIELDS if keep_identity else RAW_FIELDS
    return (
        filter_valid_events(events)
        .withColumn("event_timestamp", format_time("event_timestamp"))
        .select(*fields)
    )


def raw_event_rows(events: DataFrame) -> DataFrame:
    """Convert events to raw table rows: add the date, truncate to seconds and fill nulls."""
    has_required_fields = col("event_timestamp").isNotNull() & rules.present(
        "user_id", "event_name"
    )
    return (
        events.filter(has_required_fields)
        .select(*schemas.EVENT.names)
        .fillna("")
        .withColumns(
            {
                "event_timestamp": floor_time("event_timestamp"),
                "event_date": utc_date("event_timestamp"),
                "level": pmod(coalesce("level", lit(0)), _LEVEL_VALUES),
            }
        )
    )


def dead_letter_records(
    events: DataFrame,
    strict: bool = False,
    keep_message: bool = False,
    now: Column | None = None,
) -> DataFrame:
    """Format rejected events for publishing, timestamped with `now` (default: processing time).

    With `strict`, events that only lack a parseable timestamp are also rejected. With
    `keep_message`, records hold the original payload, offset and partition, not a summary and -1.
    """
    if keep_message:
        payload, offset, partition = map(
            col, ("payload", "topic_offset", "topic_partition")
        )
    else:
        fields = [
            coalesce(name, lit("")) for name in ("user_id", "event_name", "platform")
        ]
        payload = format_string(_SUMMARY_FORMAT, *fields)
        offset = partition = lit(_UNKNOWN_POSITION)
    return events.select(
        format_time(current_timestamp() if now is None else now).alias("received_at"),
        payload.alias("raw_payload"),
        rules.error_reason(strict).alias("error_reason"),
        offset.cast("long").alias("kafka_offset"),
        partition.try_cast("int").alias("kafka_partition"),
    ).filter(col("error_reason").isNotNull())


def dead_letter_rows(letters: DataFrame) -> DataFrame:
    """Convert decoded dead letters to table rows; `received_at` falls back to the arrival time."""
    received_at = coalesce("received_at", "arrived_at")
    return (
        letters.select(
            floor_time(received_at).alias("received_at"),
            utc_date(received_at).alias("received_date"),
            "raw_payload",
            "error_reason",
            "kafka_offset",
            "kafka_partition",
        )
        .fillna("")
        .fillna(0)
    )
