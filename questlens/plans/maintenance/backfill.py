"""Backfill stored tables from the event history, using the same logic as the streaming jobs.

Backfills overwrite instead of appending, so they are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from questlens.operators.events import raw_event_rows, filter_valid_events
from questlens.operators.metrics import compute_window_metrics, with_sequence
from questlens.operators.revenue import purchases, revenue_rows, sum_revenue
from questlens.sources import warehouse
from questlens.sources.datasets import read_events
from questlens.sources.tables import Table
from questlens.workspace import resolve_output_folders


def rebuild_raw_events(events: DataFrame, table: Table) -> None:
    """Overwrite the date partitions covered by `events`, preserving the username and device."""
    table.replace_partitions(raw_event_rows(filter_valid_events(events)))


def rebuild_session_metrics(events: DataFrame, table: Table) -> None:
    """Overwrite the date partitions covered by `events`, including all late-arriving events."""
    table.replace_partitions(with_sequence(compute_window_metrics(events), lit(0)))


def rebuild_player_revenue(events: DataFrame, table: Table) -> None:
    """Overwrite all totals. They have no date dimension, so `events` must be the full history."""
    table.replace_all(sum_revenue(revenue_rows(purchases(events))))


def backfill_raw_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the raw table from the event history and return it."""
    table = Table(
        spark, warehouse.RAW_EVENTS, resolve_output_folders(spark, output).tables
    )
    rebuild_raw_events(read_events(spark, data_dir), table)
    return table.records()


def backfill_session_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the per-minute metrics from the event history and return them."""
    table = Table(
        spark, warehouse.SESSION_METRICS, resolve_output_folders(spark, output).tables
    )
    rebuild_session_metrics(read_events(spark, data_dir), table)
    return table.records()


def backfill_player_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the revenue totals from the event history and return them."""
    table = Table(
        spark, warehouse.PLAYER_REVENUE, resolve_output_folders(spark, output).tables
    )
    rebuild_player_revenue(read_events(spark, data_dir), table)
    return table.records()
