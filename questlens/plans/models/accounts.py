"""Detect linked accounts and bots."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    count,
    count_if,
    greatest,
    hypot,
    lit,
    log1p,
    pmod,
    sin,
    stddev,
    unix_seconds,
    when,
    xxhash64,
)

from questlens.functions import rules
from questlens.functions.money import safe_divide
from questlens.functions.times import DAY, millis_between
from questlens.operators.components import connected_components
from questlens.operators.events import filter_valid_events
from questlens.operators.ordered import time_slice, with_next_row
from questlens.operators.skew import lookup_join
from questlens.sources.datasets import read_events
from questlens.workspace import materialize

# For each bot signal: its weight in the score and the observations needed for 50% confidence.
_TIMING_WEIGHT, _TIMING_EVIDENCE = 0.6, 4
_HOURS_WEIGHT, _HOURS_EVIDENCE = 0.15, 50
_WINS_WEIGHT, _WINS_EVIDENCE = 0.25, 4

# Human baselines: minimum standard deviation of log level duration, and typical win rate.
_HUMAN_TIME_SPREAD = 0.5
_HUMAN_WIN_RATE = 0.7

BOT_SCORE_THRESHOLD = 0.6


def group_linked_accounts(events: DataFrame) -> DataFrame:
    """Assign each account to its connected component in the graph of shared sessions.

    Each account in a session is linked to that session's minimum `user_id`, which connects them
    without generating all pairs.
    """
    session_id = when(rules.present("session_id"), col("session_id")).alias(
        "session_id"
    )
    user_sessions = materialize(
        filter_valid_events(events).select("user_id", session_id).distinct(), "visits"
    )
    non_null_sessions = user_sessions.dropna()
    shared_sessions = (
        non_null_sessions.groupBy("session_id")
        .agg(F.min("user_id").alias("anchor"), count("*").alias("accounts"))
        .filter(col("accounts") > 1)
    )
    edges = lookup_join(non_null_sessions, shared_sessions, "session_id").select(
        "user_id", "anchor"
    )
    members = materialize(
        connected_components(edges).toDF("user_id", "component"), "members"
    )
    groups = members.groupBy("component").agg(
        F.min("user_id").alias("group_id"), count("*").alias("group_size")
    )
    return (
        user_sessions.select("user_id")
        .distinct()
        .join(lookup_join(members, groups, "component"), "user_id", "left")
        .select(
            "user_id",
            coalesce("group_id", "user_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def _compute_level_duration_stats(events: DataFrame) -> DataFrame:
    """Return each player's number of timed wins and the standard deviation of their log durations.

    Each start is paired with the player's next event at that level, with starts sorted first on
    timestamp ties. Pairing ignores sessions because some clients create one per event.
    Simultaneous starts from multiple sessions on a shared account can't be timed and are excluded.
    """
    is_win = rules.has_event_name(rules.LEVEL_COMPLETE).alias("is_win")
    level_events = (
        filter_valid_events(events)
        .filter(rules.has_event_name(rules.LEVEL_START, rules.LEVEL_COMPLETE))
        .groupBy("user_id", "level", "event_timestamp", is_win)
        .agg(
            (F.min(xxhash64("session_id")) == F.max(xxhash64("session_id"))).alias(
                "is_alone"
            )
        )
    )
    duration_ms = millis_between("event_timestamp", "next.event_timestamp")
    return (
        with_next_row(
            level_events,
            ["user_id", "level"],
            ["event_timestamp", "is_win"],
            time_slice(),
        )
        .filter(col("is_alone") & ~col("is_win") & col("next.is_win"))
        .groupBy("user_id")
        .agg(
            count("*").alias("timed_levels"),
            stddev(log1p(duration_ms)).alias("time_spread"),
        )
    )


def score_bots(events: DataFrame) -> DataFrame:
    """Score each account from 0 to 1 for bot-like behaviour.

    The signals are near-constant level durations (`time_spread` near 0), activity distributed
    evenly across the day (`hour_spread` near 1), and a very high win rate. Each is discounted when
    its sample size is small. The hour and win signals combined stay below the threshold, so a
    shared guest account or a highly skilled player isn't flagged.
    """
    time_of_day_angle = pmod(unix_seconds("event_timestamp"), DAY) * (2 * math.pi / DAY)
    hour_spread = 1 - hypot(avg(cos(time_of_day_angle)), avg(sin(time_of_day_angle)))
    wins = count_if(rules.has_event_name(rules.LEVEL_COMPLETE))
    attempts = greatest(count_if(rules.has_event_name(rules.LEVEL_START)), wins)
    features = (
        filter_valid_events(events)
        .groupBy("user_id")
        .agg(
            count("*").alias("events"),
            hour_spread.alias("hour_spread"),
            attempts.alias("attempts"),
            safe_divide(wins, attempts).alias("win_rate"),
        )
    )

    def score_signal(
        strength: Column, count_col: str, half_confidence_count: int
    ) -> Column:
        confidence = col(count_col) / (col(count_col) + half_confidence_count)
        return greatest(strength, lit(0.0)) * confidence

    regularity = 1 - col("time_spread") / _HUMAN_TIME_SPREAD
    excess_win_rate = (col("win_rate") - _HUMAN_WIN_RATE) / (1 - _HUMAN_WIN_RATE)
    score = (
        _TIMING_WEIGHT * score_signal(regularity, "timed_levels", _TIMING_EVIDENCE)
        + _HOURS_WEIGHT * score_signal(col("hour_spread"), "events", _HOURS_EVIDENCE)
        + _WINS_WEIGHT * score_signal(excess_win_rate, "attempts", _WINS_EVIDENCE)
    )
    return (
        features.join(_compute_level_duration_stats(events), "user_id", "left")
        .fillna(0, ["timed_levels"])
        .withColumn("bot_score", score)
        .withColumn("suspected", col("bot_score") >= BOT_SCORE_THRESHOLD)
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that share sessions, to count distinct people and detect account rings."""
    return group_linked_accounts(read_events(spark, data_dir))


def bot_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts for bot-like behaviour, to exclude bots from metrics and leaderboards."""
    return score_bots(read_events(spark, data_dir))
