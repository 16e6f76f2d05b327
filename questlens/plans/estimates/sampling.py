"""Deterministic sampling of players with their full event history, for low-cost funnel analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, pmod, xxhash64

from questlens import schemas
from questlens.operators.events import filter_valid_events
from questlens.sources.datasets import read_events
from questlens.sources.tables import Table, TableSpec, partition_by_date
from questlens.workspace import resolve_output_folders

SAMPLED_EVENTS = TableSpec(
    name="sampled_events",
    schema=schemas.EVENT_HISTORY,
    partitioning=partition_by_date("event_timestamp", "event_date"),
    sort_by=("user_id", "event_timestamp"),
)


def sample_events_by_player(events: DataFrame, num_buckets: int = 10) -> DataFrame:
    """Return all valid events for 1 in `num_buckets` players, selected by a hash of `user_id`."""
    return filter_valid_events(events).filter(
        pmod(xxhash64("user_id"), num_buckets) == 0
    )


def sample_players(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the events of a 10% sample of players and return a summary row per sampled player."""
    table = Table(spark, SAMPLED_EVENTS, resolve_output_folders(spark, output).tables)
    table.replace_all(sample_events_by_player(read_events(spark, data_dir)))
    return (
        table.read()
        .groupBy("user_id")
        .agg(
            count("*").alias("events"),
            F.min("event_timestamp").alias("first_seen_at"),
            F.max("event_timestamp").alias("last_seen_at"),
        )
    )
