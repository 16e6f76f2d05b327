"""Audience size and retention metrics. A player is active on any date with a valid event."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    struct,
    when,
)

from questlens.functions.money import safe_divide
from questlens.functions.times import utc_date, week_start
from questlens.operators.calendar import (
    global_max_date,
    first_active_date,
    distinct_player_days,
)
from questlens.operators.events import valid_events_with_date
from questlens.operators.metrics import (
    COUNT_COLUMNS,
    DIMENSIONS,
    compute_window_metrics,
)
from questlens.sources.datasets import read_events
from questlens.workspace import materialize

WEEK_DAYS = 7
MONTH_DAYS = 28
RETENTION_DAYS = (1, 3, 7, 14, 28)


def count_active_players(events: DataFrame) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active player counts for each date with activity.

    Each active day covers the dates until the player's next one (28 at most), so each player is
    counted exactly once per date. Rows are pre-aggregated by coverage length before the explode.
    """
    date = col("event_date")
    player_window = Window.partitionBy("user_id").orderBy("event_date")
    days_covered = least(
        datediff(lead(date).over(player_window), date), lit(MONTH_DAYS)
    )
    age = col("age")

    def sum_players_if(condition: Column) -> Column:
        return F.sum(when(condition, col("players")).otherwise(0))

    return (
        distinct_player_days(events)
        .withColumns(
            {
                "stands_for": days_covered,
                "is_first": lag(date).over(player_window).isNull(),
            }
        )
        .groupBy(date, "stands_for", "is_first")
        .agg(count("*").alias("players"))
        .withColumn("age", explode(sequence(lit(0), col("stands_for") - 1)))
        .groupBy(date_add(date, age).alias("event_date"))
        .agg(
            sum_players_if(age == 0).alias("dau"),
            sum_players_if(age < WEEK_DAYS).alias("wau"),
            F.sum("players").alias("mau"),
            sum_players_if((age == 0) & col("is_first")).alias("new_players"),
        )
        .filter(col("dau") > 0)
        .withColumn("stickiness", safe_divide("dau", "mau"))
    )


def measure_retention(
    events: DataFrame, day_offsets: Sequence[int] = RETENTION_DAYS
) -> DataFrame:
    """Compute day-N retention: the share of each day's new players active exactly N days later.

    Offsets beyond the end of the event history are excluded.
    """
    cohort_age = datediff("event_date", "cohort_date")
    retained_counts = [
        struct(
            lit(offset).alias("day_offset"),
            count_if(cohort_age == offset).alias("retained"),
        )
        for offset in day_offsets
    ]
    return (
        distinct_player_days(events)
        .withColumn("cohort_date", first_active_date())
        .groupBy("cohort_date")
        .agg(
            count_if(cohort_age == 0).alias("cohort_size"),
            array(*retained_counts).alias("returns"),
            F.max("event_date").alias("last_date"),
        )
        .withColumn("last_date", global_max_date("last_date"))
        .select("*", inline("returns"))
        .filter(date_add("cohort_date", "day_offset") <= col("last_date"))
        .select("cohort_date", "day_offset", "cohort_size", "retained")
        .withColumn("retention", safe_divide("retained", "cohort_size"))
    )


def compute_weekly_lifecycle(events: DataFrame) -> DataFrame:
    """Count active players (split into new, retained and returning) and lapsed players per week."""
    week = col("week_start")
    player_window = Window.partitionBy("user_id").orderBy("week_start")
    gap_days = col("days_away")
    weekly_counts = (
        valid_events_with_date(events)
        .select("user_id", week_start("event_date").alias("week_start"))
        .distinct()
        .withColumn("days_away", datediff(week, lag(week).over(player_window)))
        .groupBy(week)
        .agg(
            count("*").alias("active_players"),
            count_if(gap_days.isNull()).alias("new_players"),
            count_if(gap_days == WEEK_DAYS).alias("retained_players"),
            count_if(gap_days > WEEK_DAYS).alias("returning_players"),
        )
    )

    def sum_for_week(weeks_ago: int, name: str) -> Column:
        return F.sum(when(col("weeks_ago") == weeks_ago, col(name)).otherwise(0))

    lapsed = sum_for_week(1, "active_players") - sum_for_week(0, "retained_players")
    return (
        weekly_counts.withColumn("last_week", global_max_date("week_start"))
        .withColumn("weeks_ago", explode(lit([0, 1])))
        .withColumn("week_start", date_add(week, col("weeks_ago") * WEEK_DAYS))
        .filter(week <= col("last_week"))
        .groupBy(week)
        .agg(
            *[sum_for_week(0, name).alias(name) for name in weekly_counts.columns[1:]],
            lapsed.alias("lapsed_players"),
        )
    )


def measure_streaks(events: DataFrame) -> DataFrame:
    """Compute each player's longest and current streak of consecutive active days."""
    date = col("event_date")
    # Gaps and islands: the date minus its row number is constant across consecutive dates.
    streak_key = date_sub(
        date, row_number().over(Window.partitionBy("user_id").orderBy(date))
    )
    longest_first = struct(-col("days"), "first_date")
    player_streaks = materialize(
        distinct_player_days(events)
        .withColumn("run", streak_key)
        .groupBy("user_id", "run")
        .agg(
            count("*").cast("int").alias("days"),
            F.min(date).alias("first_date"),
            F.max(date).alias("last_date"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("days").cast("int").alias("active_days"),
            F.max("days").alias("longest_streak"),
            min_by("first_date", longest_first).alias("longest_start"),
            max_by("days", "last_date").alias("latest_streak"),
            F.max("last_date").alias("last_date"),
        ),
        "player-streaks",
    )
    is_ongoing = col("last_date") == player_streaks.select(F.max("last_date")).scalar()
    current_streak = when(is_ongoing, col("latest_streak")).otherwise(0)
    return player_streaks.withColumn("current_streak", current_streak).drop(
        "latest_streak", "last_date"
    )


def daily_session_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily session metrics from events, as per-minute distinct counts are not additive."""
    daily_metrics = compute_window_metrics(read_events(spark, data_dir), "1 day")
    return daily_metrics.select(
        utc_date("window_start").alias("event_date"), *DIMENSIONS, *COUNT_COLUMNS
    )


def active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, weekly and monthly active players, with new players and stickiness."""
    return count_active_players(read_events(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day 1, 3, 7, 14 and 28 retention for each daily cohort of new players."""
    return measure_retention(read_events(spark, data_dir))


def player_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the weekly change in active players by lifecycle stage."""
    return compute_weekly_lifecycle(read_events(spark, data_dir))


def play_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's longest and current streak of active days."""
    return measure_streaks(read_events(spark, data_dir))
