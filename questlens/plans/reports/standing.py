"""Standard reports, each computed from its stored table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from questlens import schemas
from questlens.functions.money import as_money, sum_as_wide_decimal
from questlens.operators.events import decode_objects
from questlens.operators.metrics import latest_metrics
from questlens.sources.datasets import read_dataset
from questlens.sources.tables import Table


def top_players(revenue_totals: DataFrame, size: int = 10) -> DataFrame:
    """Return the top players by revenue across all countries and platforms.

    A player stored under two usernames gets two rows. Revenue that overflows the output column
    is returned as null, but is still ranked by its full value.
    """
    return (
        revenue_totals.groupBy("user_id", "username")
        .agg(
            sum_as_wide_decimal("total_revenue_usd").alias("revenue"),
            F.sum("purchase_count").alias("purchases"),
        )
        .orderBy(desc("revenue"), "user_id", "username")
        .limit(size)
        .withColumn("revenue", as_money(col("revenue")))
    )


def compute_platform_activity(metrics: DataFrame, size: int = 20) -> DataFrame:
    """Aggregate events and users by minute and platform, and return the latest `size` rows.

    `metrics` must have one row per key. `users` is a sum of distinct counts, so a player is
    counted once per event name and country.
    """
    # Only the latest windows can appear in the result, so filter out older rows before merging.
    latest_windows = (
        metrics.select("window_start")
        .distinct()
        .orderBy(desc("window_start"))
        .limit(size)
    )
    return (
        metrics.filter(
            col("window_start") >= latest_windows.select(F.min("window_start")).scalar()
        )
        .groupBy("window_start", "platform")
        .agg(F.sum("event_count").alias("events"), F.sum("unique_users").alias("users"))
        .orderBy(desc("window_start"), "platform")
        .limit(size)
    )


def get_latest_activity(metrics_table: Table, size: int = 20) -> DataFrame:
    """Run `compute_platform_activity`, reading only the latest partition if it has enough rows."""
    dates = metrics_table.partitions()[::-1]
    report = compute_platform_activity(metrics_table.read(dates[:1]), size)
    # Each date partition yields at least one row, so at most `size` partitions are needed.
    return (
        report
        if report.count() == size
        else compute_platform_activity(metrics_table.read(dates[:size]), size)
    )


def count_by_reason(dead_letters: DataFrame) -> DataFrame:
    """Count dead-letter records by error reason."""
    return dead_letters.groupBy("error_reason").agg(count("*").alias("cnt"))


def top_players_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten players by revenue from the stored revenue table."""
    return top_players(read_dataset(spark, data_dir, "stored_revenue"))


def platform_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest activity from the stored metrics, deduplicating replayed windows."""
    stored_metrics = read_dataset(spark, data_dir, "stored_metrics")
    return compute_platform_activity(
        latest_metrics(stored_metrics, version="insert_id")
    )


def dead_letter_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dead-letter feed's records by error reason, treating a null reason as ''."""
    feed = read_dataset(spark, data_dir, "dead_letter_feed")
    reasons = decode_objects(
        feed, schemas.select_fields(schemas.DEAD_LETTER, ["error_reason"])
    )
    return count_by_reason(reasons.select("error_reason").fillna(""))
