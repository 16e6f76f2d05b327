"""Streaming rules that evaluate each event against the same player's recent events.

A stream-stream join would emit every pair of events within the lookback. Instead, events are
grouped into sliding windows of twice the lookback: each window emits results for events in its
second half, and its first half supplies their history. Window state is a set, so duplicates are
removed before the shuffle, and a hot account is split by time. A late event causes its windows to
re-emit their results, and the watermark evicts windows that can no longer change.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    get,
    inline,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from questlens import schemas
from questlens.functions import rules
from questlens.functions.sorted_arrays import counts_at_or_before
from questlens.functions.times import MINUTE, add_seconds, millis_between
from questlens.operators.events import event_schema, filter_session_events
from questlens.operators.merges import max_by_key
from questlens.operators.revenue import purchase_events
from questlens.schemas import BIGINT, INT, TEXT, TIMESTAMP
from questlens.sources.tables import TableSpec, partition_by_date
from questlens.streaming.views import ALLOWED_LATENESS, LiveView

_ATTEMPT_KEY = ("user_id", "session_id", "level")


def _assign_lookback_windows(
    events: DataFrame, seconds: int, allowed_lateness: str
) -> DataFrame:
    window = F.window("event_timestamp", f"{2 * seconds} seconds", f"{seconds} seconds")
    return events.withWatermark("event_timestamp", allowed_lateness).select("*", window)


def _in_second_half(event_time: Column, seconds: int) -> Column:
    return event_time >= add_seconds("window.start", seconds)


def level_attempts(
    events: DataFrame,
    lookback_seconds: int = 30 * MINUTE,
    allowed_lateness: str = ALLOWED_LATENESS,
) -> DataFrame:
    """Match each level completion to that level's latest start within the session and lookback."""
    event_time = col("event_timestamp")
    is_start = rules.has_event_name(rules.LEVEL_START)
    starts = col("starts")
    completions = col("completions")
    level_events = filter_session_events(events).filter(
        rules.has_event_name(rules.LEVEL_START, rules.LEVEL_COMPLETE)
        & col("level").isNotNull()
    )
    matches = zip_with(
        completions,
        counts_at_or_before(starts, completions),
        lambda completed_at, start_count: struct(
            get(starts, start_count - 1).alias("started_at"),
            completed_at.alias("completed_at"),
        ),
    )
    return (
        _assign_lookback_windows(level_events, lookback_seconds, allowed_lateness)
        .filter(is_start | _in_second_half(event_time, lookback_seconds))
        .groupBy("window", *_ATTEMPT_KEY)
        .agg(
            sort_array(collect_set(when(is_start, event_time))).alias("starts"),
            sort_array(collect_set(when(~is_start, event_time))).alias("completions"),
        )
        .select(*_ATTEMPT_KEY, inline(matches))
        .filter(col("started_at") >= add_seconds("completed_at", -lookback_seconds))
        .withColumn("duration_ms", millis_between("started_at", "completed_at"))
    )


def purchase_bursts(
    events: DataFrame,
    min_purchases: int = 4,
    lookback_seconds: int = MINUTE,
    allowed_lateness: str = ALLOWED_LATENESS,
) -> DataFrame:
    """Flag the timestamps at which a player has made at least `min_purchases` within the lookback.

    Purchases are deduplicated by player, timestamp and parameters.
    """
    times = col("times")
    purchase = struct(
        col("event_timestamp").alias("at"),
        unhex(sha2("event_params", 256)).alias("params"),
    )
    expired_counts = counts_at_or_before(
        times, transform(times, lambda ts: add_seconds(ts, -lookback_seconds))
    )
    rolling_counts = transform(
        expired_counts,
        lambda first_idx, last_idx: struct(
            times[last_idx].alias("flagged_at"),
            times[first_idx].alias("first_purchase_at"),
            (last_idx - first_idx + 1).alias("recent_purchases"),
            get(times, last_idx + 1)
            .eqNullSafe(times[last_idx])
            .alias("more_at_this_time"),
        ),
    )
    return (
        _assign_lookback_windows(
            purchase_events(events), lookback_seconds, allowed_lateness
        )
        .groupBy("window", "user_id")
        .agg(sort_array(collect_set(purchase)["at"]).alias("times"))
        .filter(size(times) >= min_purchases)
        .select("window", "user_id", inline(rolling_counts))
        .filter(_in_second_half(col("flagged_at"), lookback_seconds))
        .filter((col("recent_purchases") >= min_purchases) & ~col("more_at_this_time"))
        .drop("window", "more_at_this_time")
    )


LEVEL_ATTEMPTS = LiveView(
    table=TableSpec(
        name="level_attempts",
        schema=schemas.build_schema(
            user_id=TEXT,
            session_id=TEXT,
            level=INT,
            started_at=TIMESTAMP,
            completed_at=TIMESTAMP,
            duration_ms=BIGINT,
        ),
        partitioning=partition_by_date("completed_at", "completion_date"),
        sort_by=("user_id", "completed_at"),
        merge=max_by_key(
            key=[*_ATTEMPT_KEY, "completed_at"], by=["started_at", "duration_ms"]
        ),
    ),
    reads=event_schema(*_ATTEMPT_KEY),
    transform=level_attempts,
    trusts_clocks=True,
    mode="update",
)

PURCHASE_BURSTS = LiveView(
    table=TableSpec(
        name="purchase_bursts",
        schema=schemas.build_schema(
            user_id=TEXT,
            flagged_at=TIMESTAMP,
            first_purchase_at=TIMESTAMP,
            recent_purchases=BIGINT,
        ),
        partitioning=partition_by_date("flagged_at", "flag_date"),
        sort_by=("user_id", "flagged_at"),
        merge=max_by_key(
            key=["user_id", "flagged_at"], by=["recent_purchases", "first_purchase_at"]
        ),
    ),
    reads=event_schema("event_params"),
    only_named=rules.PURCHASE,
    transform=purchase_bursts,
    trusts_clocks=True,
    mode="update",
)
