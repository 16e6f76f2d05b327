"""Level progression and churn metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    struct,
    when,
    zeroifnull,
)

from questlens.functions.money import safe_divide
from questlens.operators.events import valid_events_with_date
from questlens.operators.levels import STAGE_KEY, count_plays_per_stage
from questlens.sources.datasets import read_events
from questlens.workspace import materialize


def compute_progress_by_stage(events: DataFrame) -> DataFrame:
    """Count starts, completions and stuck players per level and difficulty.

    A player is stuck if they started the stage and never completed its level at any difficulty.
    """
    has_started = col("starts") > 0
    has_completed = col("completes") > 0
    has_cleared_level = bool_or(has_completed).over(
        Window.partitionBy("user_id", "level_number")
    )
    return (
        count_plays_per_stage(events)
        .withColumn("cleared", has_cleared_level)
        .groupBy(*STAGE_KEY)
        .agg(
            F.sum("starts").alias("starts"),
            F.sum("completes").alias("completes"),
            count_if(has_started).alias("players_started"),
            count_if(has_completed).alias("players_completed"),
            count_if(has_started & ~col("cleared")).alias("players_stuck"),
        )
        .withColumn("completion_rate", safe_divide("completes", "starts"))
    )


def compute_churn_by_level(events: DataFrame, inactivity_days: int = 7) -> DataFrame:
    """Count total and churned players by their last reported level.

    A player has churned if they weren't active in the last `inactivity_days` days of the history.
    Players who never reported a level are grouped under a null level.
    """
    timestamped_level = when(
        col("level").isNotNull(), struct("event_timestamp", "level")
    )
    last_seen = materialize(
        valid_events_with_date(events)
        .groupBy("user_id")
        .agg(
            F.max(timestamped_level)["level"].alias("level"),
            F.max("event_date").alias("last_date"),
        )
        .groupBy("level", "last_date")
        .agg(count("*").alias("players")),
        "last-seen",
    )
    days_since_active = datediff(
        last_seen.select(F.max("last_date")).scalar(), "last_date"
    )
    return (
        last_seen.withColumn(
            "gone", when(days_since_active >= inactivity_days, col("players"))
        )
        .groupBy("level")
        .agg(
            F.sum("players").alias("players"),
            zeroifnull(F.sum("gone")).alias("quit_players"),
        )
        .withColumn("quit_share", safe_divide("quit_players", "players"))
    )


def level_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return player progression metrics per level and difficulty."""
    return compute_progress_by_stage(read_events(spark, data_dir))


def quit_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return player churn by last reported level."""
    return compute_churn_by_level(read_events(spark, data_dir))
