"""Overcounting in minute metric rollups, caused by replayed rows and summed distinct counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, max_by, struct

from questlens.functions.money import safe_divide
from questlens.functions.times import MINUTE, floor_time, utc_date
from questlens.operators.events import counted_events
from questlens.operators.metrics import COUNT_COLUMNS, METRIC_KEY
from questlens.sources.datasets import read_dataset, read_events


def compute_replay_overcount(stored_metrics: DataFrame) -> DataFrame:
    """Compare all stored metric rows with the latest row per key, by date and platform."""
    counts = struct(*COUNT_COLUMNS)
    key_stats = stored_metrics.groupBy(*METRIC_KEY).agg(
        count("*").alias("stored_rows"),
        (F.min(counts) != F.max(counts)).alias("changed"),
        F.sum("event_count").alias("stored_events"),
        max_by("event_count", "insert_id").alias("live_events"),
    )
    return (
        key_stats.groupBy(utc_date("window_start").alias("window_date"), "platform")
        .agg(
            F.sum("stored_rows").alias("stored_rows"),
            count("*").alias("live_rows"),
            count_if("changed").alias("changed_keys"),
            F.sum("stored_events").alias("stored_events"),
            F.sum("live_events").alias("live_events"),
        )
        .withColumn("overcount_ratio", safe_divide("stored_events", "live_events"))
    )


def compare_distinct_and_summed_users(events: DataFrame) -> DataFrame:
    """Compare distinct users with the sum of per-group distinct counts, by minute and platform."""
    return (
        counted_events(events)
        .withColumn("window_start", floor_time("event_timestamp", MINUTE))
        .groupBy(*METRIC_KEY, "user_id")
        .agg(count("*").alias("events"))
        .groupBy("window_start", "platform")
        .agg(
            F.sum("events").alias("events"),
            count_distinct("user_id").alias("true_users"),
            count("*").alias("summed_users"),
        )
    )


def metric_replay_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much a report overcounts if it reads replayed rows before deduplication."""
    return compute_replay_overcount(read_dataset(spark, data_dir, "stored_metrics"))


def summed_users_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the activity report's summed users exceed the distinct user count."""
    return compare_distinct_and_summed_users(read_events(spark, data_dir))
