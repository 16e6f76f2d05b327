"""Count events, distinct players and distinct sessions per time window."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
    window,
)

from questlens import schemas
from questlens.functions.times import format_time
from questlens.operators.events import counted_events
from questlens.operators.merges import max_by_key

# How late events may arrive before the streaming metrics drop them.
WATERMARK_DELAY_SECONDS = 5
WATERMARK_DELAY = f"{WATERMARK_DELAY_SECONDS} seconds"

DIMENSIONS = ("event_name", "platform", "country")
METRIC_KEY = ("window_start", *DIMENSIONS)
COUNT_COLUMNS = ("event_count", "unique_users", "unique_sessions")

# Versions are compared field by field, nulls first. The highest version of each key is kept.
VERSION_SCHEMA = schemas.build_schema(
    arrived_at=schemas.TIMESTAMP, partition=schemas.BIGINT, position=schemas.BIGINT
)


def members(events: DataFrame) -> DataFrame:
    """Explode each event into one row for its user id and one for its session id, skipping nulls.

    `member` holds the id, and `is_player` is true for user ids.
    """
    member_structs = array(
        struct(lit(True).alias("is_player"), col("user_id").alias("member")),
        struct(lit(False).alias("is_player"), col("session_id").alias("member")),
    )
    return events.select("event_timestamp", *DIMENSIONS, inline(member_structs)).filter(
        col("member").isNotNull()
    )


def member_count_aggregates() -> list[Column]:
    """Return the three count aggregates, which expect one row per member with its `events` count."""
    is_player = col("is_player")
    return [
        F.sum(when(is_player, col("events"))).alias("event_count"),
        count_if(is_player).alias("unique_users"),
        count_if(~is_player).alias("unique_sessions"),
    ]


def compute_window_metrics(
    events: DataFrame, window_duration: str = "1 minute"
) -> DataFrame:
    """Compute exact counts per tumbling window, event name, platform and country.

    Aggregates in two stages: per player and per session, then per group. This distributes a large
    group's ids across the cluster instead of collecting them into one set.

    When streaming, each window is emitted once, when the watermark passes its end, and its state
    is evicted. Only events included in the metrics advance the watermark.
    """
    watermarked = counted_events(events).withWatermark(
        "event_timestamp", WATERMARK_DELAY
    )
    return (
        members(watermarked)
        .groupBy(
            window("event_timestamp", window_duration),
            *DIMENSIONS,
            "is_player",
            "member",
        )
        .agg(count("*").alias("events"))
        .groupBy("window", *DIMENSIONS)
        .agg(*member_count_aggregates())
        .select(*window_bounds(), *DIMENSIONS, *COUNT_COLUMNS)
    )


def window_bounds() -> list[Column]:
    """Flatten the `window` struct of a windowed aggregate into `window_start` and `window_end`."""
    return [
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
    ]


def metric_records(events: DataFrame) -> DataFrame:
    """Compute per-minute metrics and format them for publishing."""
    formatted_bounds = {
        name: format_time(name) for name in ("window_start", "window_end")
    }
    return compute_window_metrics(events).withColumns(formatted_bounds)


def metric_rows(records: DataFrame) -> DataFrame:
    """Convert decoded metric messages to table rows, versioned by arrival, partition and offset."""
    version = struct("arrived_at", "topic_partition", "topic_offset").cast(
        VERSION_SCHEMA
    )
    return (
        records.filter(col("window_start").isNotNull() & col("window_end").isNotNull())
        .fillna(0, list(COUNT_COLUMNS))
        .select(*schemas.MINUTE_METRICS.names, version.alias("version"))
    )


def with_sequence(metrics: DataFrame, sequence: Column) -> DataFrame:
    """Version non-feed rows by `sequence`. Any feed message for the same key supersedes them."""
    version = struct(lit(None), lit(None), sequence).cast(VERSION_SCHEMA)
    return metrics.select(*schemas.MINUTE_METRICS.names, version.alias("version"))


def latest_metrics(
    rows: DataFrame, *also_by: str, version: str = "version"
) -> DataFrame:
    """Return the row with the highest version for each key. Null and '' are distinct keys."""
    merge = max_by_key(METRIC_KEY, by=[version, "window_end", *COUNT_COLUMNS])
    return merge(rows, *also_by).select(
        *schemas.MINUTE_METRICS.names, version, *also_by
    )
