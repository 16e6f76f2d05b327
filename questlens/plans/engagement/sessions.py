"""Play session summaries, peak concurrency and event transitions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from questlens.functions import rules
from questlens.functions.money import safe_divide, sum_money
from questlens.functions.params import purchase_amount
from questlens.functions.times import millis_between, utc_date
from questlens.operators.events import filter_session_events
from questlens.operators.ordered import time_slice
from questlens.operators.sequences import SESSION_KEY, count_transitions
from questlens.sources.datasets import read_events


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Aggregate duration, levels, ads and revenue per player and session id."""
    started_at = F.min("event_timestamp")
    ended_at = F.max("event_timestamp")
    return (
        filter_session_events(events)
        .withColumn("amount", purchase_amount())
        .groupBy("user_id", "session_id")
        .agg(
            started_at.alias("started_at"),
            ended_at.alias("ended_at"),
            millis_between(started_at, ended_at).alias("duration_ms"),
            count("*").alias("events"),
            count_if(rules.has_event_name(rules.LEVEL_START)).alias("levels_started"),
            count_if(rules.has_event_name(rules.LEVEL_COMPLETE)).alias(
                "levels_completed"
            ),
            count_if(rules.has_event_name(rules.AD_IMPRESSION)).alias("ads"),
            count("amount").alias("purchases"),
            sum_money("amount").alias("revenue"),
        )
    )


def _compute_concurrency_deltas(events: DataFrame) -> DataFrame:
    """Count sessions `opened` and the net `change` in open sessions per platform and `moment`."""
    # A session is still open at its last event, so it closes one microsecond later.
    closes_at = timestamp_micros(unix_micros(F.max("event_timestamp")) + 1)
    boundaries = array(
        struct(F.min("event_timestamp").alias("moment"), lit(1).alias("change")),
        struct(closes_at.alias("moment"), lit(-1).alias("change")),
    )
    return (
        filter_session_events(events)
        .groupBy(*SESSION_KEY, "platform")
        .agg(boundaries.alias("ends"))
        .select("platform", inline("ends"))
        .groupBy("platform", "moment")
        .agg(
            count_if(col("change") > 0).alias("opened"), F.sum("change").alias("change")
        )
    )


def compute_daily_peak_concurrency(events: DataFrame) -> DataFrame:
    """Compute peak concurrent sessions per date and platform, measured at session start times.

    A local peak is first computed per time slice from a running sum that starts at zero. Adding
    the sessions already open at the start of the slice then needs only one row per slice.
    """
    slice_window = Window.partitionBy("platform", "slice").orderBy("moment")
    platform_window = Window.partitionBy("platform").orderBy("slice")
    has_starts = col("opened") > 0
    earliest_peak = min_by("moment", when(has_starts, struct(-col("open"), "moment")))
    open_before_slice = F.sum("change").over(platform_window) - col("change")
    return (
        _compute_concurrency_deltas(events)
        .withColumn("slice", time_slice("moment"))
        .withColumn("open", F.sum("change").over(slice_window))
        .groupBy("platform", "slice")
        .agg(
            F.sum("opened").alias("opened"),
            F.sum("change").alias("change"),
            F.max(when(has_starts, col("open"))).alias("open"),
            earliest_peak.alias("moment"),
        )
        .withColumn("open", col("open") + open_before_slice)
        .filter(has_starts)
        .groupBy(utc_date("moment").alias("event_date"), "platform")
        .agg(
            F.sum("opened").alias("sessions_opened"),
            F.max("open").alias("peak_sessions"),
            earliest_peak.alias("peak_at"),
        )
    )


def compute_transition_probabilities(events: DataFrame) -> DataFrame:
    """Compute transition probabilities between event types; `to_event` is null at session end."""
    total_outgoing = F.sum("transitions").over(Window.partitionBy("from_event"))
    return (
        count_transitions(events, ["event_name"])
        .select(
            col("source.event_name").alias("from_event"),
            col("target.event_name").alias("to_event"),
            "transitions",
        )
        .withColumn("probability", safe_divide("transitions", total_outgoing))
    )


def session_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per play session in the event history."""
    return summarize_sessions(read_events(spark, data_dir))


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily peak concurrent sessions per platform, for capacity planning."""
    return compute_daily_peak_concurrency(read_events(spark, data_dir))


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transition counts and probabilities between event types, including session exits."""
    return compute_transition_probabilities(read_events(spark, data_dir))
