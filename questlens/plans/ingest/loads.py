"""Run each loader individually against a captured feed. Each query returns the loaded table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from questlens.operators.metrics import with_sequence
from questlens.sources.datasets import read_dataset, stream_dataset
from questlens.sources.tables import Table
from questlens.streaming import routes
from questlens.streaming.runner import Runner
from questlens.workspace import resolve_output_folders


def _run_loader(
    route: routes.Route,
    feed: DataFrame,
    output: str | None,
    earlier: DataFrame | None = None,
) -> DataFrame:
    spark = feed.sparkSession
    folders = resolve_output_folders(spark, output)
    table = Table(spark, route.table, folders.tables)
    if earlier is not None:
        table.append(earlier, label="imported")
    Runner(spark, folders.checkpoints).run(route.loader_name, route.loader(feed, table))
    return table.records()


def load_raw_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the feed of validated events to the raw table, partitioned by event date."""
    feed = stream_dataset(spark, data_dir, "raw_event_feed")
    return _run_loader(routes.RAW_EVENTS, feed, output)


def load_session_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the per-minute metrics feed into the stored table, keeping the latest row per key."""
    existing = with_sequence(
        read_dataset(spark, data_dir, "stored_metrics"), col("insert_id")
    )
    feed = stream_dataset(spark, data_dir, "metric_feed")
    return _run_loader(routes.SESSION_METRICS, feed, output, earlier=existing)


def load_player_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add the purchase feed to the stored totals per country, player and platform."""
    existing = read_dataset(spark, data_dir, "stored_revenue")
    feed = stream_dataset(spark, data_dir, "purchase_feed")
    return _run_loader(routes.PLAYER_REVENUE, feed, output, earlier=existing)


def load_dead_letters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the feed of rejected events to the dead-letter table, partitioned by received date."""
    feed = stream_dataset(spark, data_dir, "dead_letter_feed")
    return _run_loader(routes.DEAD_LETTER, feed, output)
