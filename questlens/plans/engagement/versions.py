"""Game version history and adoption. Timestamp ties resolve to the greatest version string."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lag, lead, lit, struct

from questlens.functions import rules
from questlens.functions.money import safe_divide
from questlens.operators.events import valid_events_with_date
from questlens.operators.ordered import time_slice
from questlens.sources.datasets import read_events

_INSTALL_KEY = ("user_id", "platform")


def _filter_versioned_events(events: DataFrame) -> DataFrame:
    return valid_events_with_date(events).filter(rules.present("game_version"))


def _merge_version_intervals(intervals: DataFrame, *group_cols: str) -> DataFrame:
    """Merge each open interval with the consecutive same-version intervals in its group.

    An interval is open if its `valid_to` is null. Only a group's last interval stays open.
    """
    window = Window.partitionBy(*group_cols).orderBy("valid_from")
    extends_previous = lag("valid_to").over(window).isNull() & col(
        "game_version"
    ).eqNullSafe(lag("game_version").over(window))
    return (
        intervals.withColumn("starts_run", ~extends_previous)
        .withColumn("run", count_if("starts_run").over(window))
        .groupBy(*group_cols, "run", "game_version")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max("last_seen_at").alias("last_seen_at"),
            F.max("valid_to").alias("valid_to"),
        )
        .withColumn("valid_to", coalesce("valid_to", lead("valid_from").over(window)))
    )


def build_version_intervals(events: DataFrame) -> DataFrame:
    """Build contiguous, non-overlapping version intervals (SCD Type 2) per player and platform.

    Intervals are first built within time slices. Only a slice's first and last intervals can cross
    its boundaries, so only those are merged per player, however often an account switches versions.
    """
    observations = (
        _filter_versioned_events(events)
        .groupBy(*_INSTALL_KEY, col("event_timestamp").alias("valid_from"))
        .agg(F.max("game_version").alias("game_version"))
        .withColumns(
            {
                "last_seen_at": col("valid_from"),
                "valid_to": lit(None).cast("timestamp"),
                "slice": time_slice("valid_from"),
            }
        )
    )
    intervals = _merge_version_intervals(observations, *_INSTALL_KEY, "slice").drop(
        "slice"
    )
    is_boundary = (col("run") == 1) | col("valid_to").isNull()
    return (
        intervals.filter(~is_boundary)
        .unionByName(
            _merge_version_intervals(intervals.filter(is_boundary), *_INSTALL_KEY)
        )
        .drop("run")
    )


def compute_version_shares(events: DataFrame) -> DataFrame:
    """Compute version shares per date and platform, using each player's last version that day."""
    last_version = F.max(struct("event_timestamp", "game_version"))["game_version"]
    total_players = F.sum("players").over(Window.partitionBy("event_date", "platform"))
    return (
        _filter_versioned_events(events)
        .groupBy("event_date", *_INSTALL_KEY)
        .agg(last_version.alias("game_version"))
        .groupBy("event_date", "platform", "game_version")
        .agg(count("*").alias("players"))
        .withColumn("share", safe_divide("players", total_players))
    )


def player_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's game version history per platform."""
    return build_version_intervals(read_events(spark, data_dir))


def version_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily version adoption among each platform's active players."""
    return compute_version_shares(read_events(spark, data_dir))
