"""Recovery of events rejected only for an invalid timestamp."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_replace,
    timestamp_millis,
    when,
)

from questlens import schemas
from questlens.functions import rules
from questlens.functions.times import parse_time
from questlens.operators.events import decode_objects, event_schema
from questlens.sources.datasets import read_dataset

# Alternative timestamp formats sent by clients.
_ISO_UTC_PATTERN = r"\A(\d{4}-\d\d-\d\d)T(\d\d:\d\d:\d\d(?:\.\d{3})?)Z\z"
_EPOCH_MILLIS_PATTERN = r"\A\d{13}\z"


def repair_event_timestamps(messages: DataFrame) -> DataFrame:
    """Return the events that fail only timestamp validation, with a best-effort timestamp.

    `time_source` is 'iso' or 'epoch' if the client sent a valid timestamp in that format. It is
    'arrival' if the clock was reset or the value is unparseable, and the broker timestamp is used.
    """
    sent_time = col("sent_time")
    event_time = col("event_timestamp")
    is_epoch = sent_time.rlike(_EPOCH_MILLIS_PATTERN)
    epoch_time = timestamp_millis(when(is_epoch, sent_time).cast("long"))
    is_valid = coalesce(rules.has_valid_timestamp(), lit(False))
    time_source = when(~is_valid, "arrival").when(is_epoch, "epoch").otherwise("iso")
    return (
        decode_objects(
            messages, schemas.extend(event_schema(), event_timestamp=schemas.TEXT)
        )
        .withColumns(
            {"sent_time": event_time, "event_timestamp": parse_time("event_timestamp")}
        )
        .filter(rules.error_reason(strict=True) == "invalid_timestamp")
        .withColumn("as_wire", regexp_replace(sent_time, _ISO_UTC_PATTERN, "$1 $2"))
        .withColumn("event_timestamp", coalesce(epoch_time, parse_time("as_wire")))
        .select(
            "topic_partition",
            "topic_offset",
            "user_id",
            "event_name",
            "platform",
            sent_time,
            when(is_valid, event_time)
            .otherwise(col("arrived_at"))
            .alias("event_timestamp"),
            time_source.alias("time_source"),
        )
    )


def recover_misdated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover events that would be rejected for a reset clock or a wrong timestamp format."""
    return repair_event_timestamps(read_dataset(spark, data_dir, "event_messages"))
