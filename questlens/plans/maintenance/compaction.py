"""Compact exported tables that still have multiple rows per key into stored tables.

The input is never modified and the result is committed atomically, so an interrupted rewrite loses
no data. Use `Table.compact` to compact an existing stored table in place.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from questlens.operators.metrics import latest_metrics, with_sequence
from questlens.operators.revenue import sum_revenue
from questlens.sources import warehouse
from questlens.sources.datasets import read_dataset
from questlens.sources.tables import Table
from questlens.workspace import resolve_output_folders


def compact_session_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate session metrics, keeping the last inserted row per key."""
    sequenced_metrics = with_sequence(
        read_dataset(spark, data_dir, "stored_metrics"), col("insert_id")
    )
    table = Table(
        spark, warehouse.SESSION_METRICS, resolve_output_folders(spark, output).tables
    )
    table.replace_all(latest_metrics(sequenced_metrics))
    return table.records()


def compact_player_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate partial revenue sums into one row per key."""
    table = Table(
        spark, warehouse.PLAYER_REVENUE, resolve_output_folders(spark, output).tables
    )
    table.replace_all(sum_revenue(read_dataset(spark, data_dir, "stored_revenue")))
    return table.records()
