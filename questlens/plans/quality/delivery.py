"""Message delivery audits: late-arriving events and missing offsets."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    zeroifnull,
)

from questlens.functions.money import safe_divide
from questlens.functions.times import MINUTE, add_seconds, floor_time
from questlens.operators.events import counted_events, decode_events
from questlens.operators.metrics import WATERMARK_DELAY_SECONDS
from questlens.operators.ordered import offset_slice, with_preceding_max, with_next_row
from questlens.sources.datasets import CAPTURED_TOPICS, read_dataset
from questlens.workspace import materialize

CANDIDATE_DELAYS_SECONDS = (0, 5, 30, 60, 300, 3600, 86400)


def _with_event_time_progress(messages: DataFrame, *extra_columns: str) -> DataFrame:
    """Return counted events with `window_end` and `latest_before` columns.

    `latest_before` is the maximum event time at earlier offsets in the same topic partition.
    """
    events = counted_events(decode_events(messages)).select(
        "topic_partition", "topic_offset", *extra_columns, "event_timestamp"
    )
    return with_preceding_max(
        materialize(events, "counted-events"),
        keys=["topic_partition"],
        order=col("topic_offset"),
        slice_of=offset_slice(),
        value="event_timestamp",
        name="latest_before",
    ).withColumn(
        "window_end", add_seconds(floor_time("event_timestamp", MINUTE), MINUTE)
    )


def late_events(
    messages: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS
) -> DataFrame:
    """Return events that arrived after their partition's watermark closed their minute window."""
    return (
        _with_event_time_progress(messages, "user_id", "platform")
        .withColumn("watermark_at", add_seconds("latest_before", -delay_seconds))
        .filter(col("window_end") <= col("watermark_at"))
        .drop("latest_before")
    )


def count_late_events_by_delay(
    messages: DataFrame, delays_seconds: Sequence[int] = CANDIDATE_DELAYS_SECONDS
) -> DataFrame:
    """Count late events and affected minute windows for each candidate watermark delay."""
    late_counts = [
        count_if(col("window_end") <= add_seconds("latest_before", -delay))
        for delay in delays_seconds
    ]
    minute_counts = (
        _with_event_time_progress(messages)
        .groupBy("window_end")
        .agg(count("*").alias("events"), array(*late_counts).alias("late"))
    )
    totals = [
        struct(
            lit(delay).alias("delay_seconds"),
            zeroifnull(F.sum("events")).alias("events"),
            zeroifnull(F.sum(col("late")[i])).alias("late_events"),
            safe_divide(F.sum(col("late")[i]), F.sum("events")).alias("late_share"),
            count_if(col("late")[i] > 0).alias("affected_minutes"),
        )
        for i, delay in enumerate(delays_seconds)
    ]
    return minute_counts.agg(array(*totals).alias("totals")).select(inline("totals"))


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive messages in each `topic` and partition."""
    keys = ["topic", "topic_partition"]
    order = ["topic_offset", "arrived_at"]
    adjacent_pairs = with_next_row(
        messages.select(*keys, *order), keys, order, offset_slice()
    )
    offset = col("topic_offset")
    next_offset = col("next.topic_offset")
    return adjacent_pairs.filter(next_offset - offset > 1).select(
        "topic",
        "topic_partition",
        (offset + 1).alias("first_missing"),
        (next_offset - 1).alias("last_missing"),
        (next_offset - offset - 1).alias("missing"),
        col("arrived_at").alias("before_at"),
        col("next.arrived_at").alias("after_at"),
    )


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the events that arrive too late for the live minute metrics."""
    return late_events(read_dataset(spark, data_dir, "event_messages"))


def watermark_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many events the minute metrics would drop per delay, to tune the watermark."""
    return count_late_events_by_delay(read_dataset(spark, data_dir, "event_messages"))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in the five captured topics, which suggest message loss."""
    topic_dfs = [
        read_dataset(spark, data_dir, name).withColumn("topic", lit(name))
        for name in CAPTURED_TOPICS
    ]
    return find_offset_gaps(reduce(DataFrame.unionByName, topic_dfs))
