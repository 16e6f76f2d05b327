"""Per-player live views: inactivity-based sessions and current profiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    pmod,
    session_window,
    struct,
    when,
)

from questlens import schemas
from questlens.functions import rules
from questlens.operators.events import event_schema, filter_valid_events
from questlens.operators.metrics import WATERMARK_DELAY
from questlens.schemas import BIGINT, INT, TEXT, TIMESTAMP
from questlens.sources.tables import Partitioning, TableSpec, partition_by_date
from questlens.streaming.views import LiveView

PROFILE_ATTRIBUTES = ("username", "platform", "country", "game_version", "level")
_PROFILE_BUCKETS = 8


def play_sessions(events: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Sessionize each player's events with an inactivity timeout of `gap`, ignoring session IDs.

    On a stream, each session is emitted once, when the watermark is `gap` past its last event.
    """
    return (
        filter_valid_events(events)
        .withWatermark("event_timestamp", WATERMARK_DELAY)
        .groupBy("user_id", session_window("event_timestamp", gap))
        .agg(
            F.min("event_timestamp").alias("started_at"),
            F.max("event_timestamp").alias("ended_at"),
            count("*").alias("events"),
            count_if(rules.has_event_name(rules.LEVEL_COMPLETE)).alias(
                "levels_completed"
            ),
            count_if(rules.has_event_name(rules.PURCHASE)).alias("purchase_events"),
        )
        .drop("session_window")
    )


def profile_facts(events: DataFrame) -> DataFrame:
    """Convert each valid event to a single-event profile with timestamped attributes."""

    def build_timestamped_attribute(name: str) -> Column:
        is_text = schemas.EVENT[name].dataType == TEXT
        is_present = rules.present(name) if is_text else col(name).isNotNull()
        timestamped = struct(
            col("event_timestamp").alias("at"), col(name).alias("value")
        )
        return when(is_present, timestamped).alias(name)

    return filter_valid_events(events).select(
        "user_id",
        col("event_timestamp").alias("first_seen_at"),
        col("event_timestamp").alias("last_seen_at"),
        lit(1).alias("events"),
        *map(build_timestamped_attribute, PROFILE_ATTRIBUTES),
    )


def merge_profiles(profiles: DataFrame) -> DataFrame:
    """Merge profiles per player, keeping each attribute's latest value regardless of row order."""
    return profiles.groupBy("user_id").agg(
        F.min("first_seen_at").alias("first_seen_at"),
        F.max("last_seen_at").alias("last_seen_at"),
        F.sum("events").alias("events"),
        *[F.max(name).alias(name) for name in PROFILE_ATTRIBUTES],
    )


def current_values(profiles: DataFrame) -> DataFrame:
    """Replace each timestamped attribute struct with its value."""
    return profiles.withColumns(
        {name: col(f"{name}.value") for name in PROFILE_ATTRIBUTES}
    )


PLAY_SESSIONS = LiveView(
    table=TableSpec(
        name="play_sessions",
        schema=schemas.build_schema(
            user_id=TEXT,
            started_at=TIMESTAMP,
            ended_at=TIMESTAMP,
            events=BIGINT,
            levels_completed=BIGINT,
            purchase_events=BIGINT,
        ),
        partitioning=partition_by_date("started_at", "start_date"),
        sort_by=("user_id", "started_at"),
    ),
    reads=event_schema(),
    transform=play_sessions,
    trusts_clocks=True,
)

PLAYER_PROFILES = LiveView(
    table=TableSpec(
        name="player_profiles",
        schema=schemas.build_schema(
            user_id=TEXT,
            first_seen_at=TIMESTAMP,
            last_seen_at=TIMESTAMP,
            events=BIGINT,
            **{
                name: schemas.build_schema(
                    at=TIMESTAMP, value=schemas.EVENT[name].dataType
                )
                for name in PROFILE_ATTRIBUTES
            },
        ),
        partitioning=Partitioning(
            "bucket", lambda: pmod(F.hash("user_id"), _PROFILE_BUCKETS), INT
        ),
        sort_by=("user_id",),
        merge=merge_profiles,
        present=current_values,
    ),
    reads=event_schema(*PROFILE_ATTRIBUTES),
    transform=profile_facts,
)
