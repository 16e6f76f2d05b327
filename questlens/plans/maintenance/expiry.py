"""Limit the size of the minute metrics table by rolling old partitions up into a daily summary."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from questlens import schemas
from questlens.functions.times import DAY, floor_time
from questlens.operators.merges import max_by_key
from questlens.operators.metrics import COUNT_COLUMNS, DIMENSIONS, with_sequence
from questlens.schemas import BIGINT, TEXT, TIMESTAMP
from questlens.sources.datasets import read_dataset
from questlens.sources.tables import (
    Table,
    TableSpec,
    SelfCleaningTable,
    partition_by_date,
)
from questlens.sources.warehouse import SESSION_METRICS
from questlens.workspace import resolve_output_folders

logger = logging.getLogger(__name__)

EXPIRY_CUTOFF = date(2026, 1, 1)

_SUMMARY_KEY = ("period_start", *DIMENSIONS)
_METRIC_COLUMNS = ("minutes", "event_count", "peak_users", "peak_sessions")

DAILY_SUMMARY = TableSpec(
    name="daily_metrics_summary",
    schema=schemas.build_schema(
        period_start=TIMESTAMP,
        **dict.fromkeys(DIMENSIONS, TEXT),
        **dict.fromkeys(_METRIC_COLUMNS, BIGINT)
    ),
    partitioning=partition_by_date("period_start", "period_date"),
    sort_by=_SUMMARY_KEY,
    # Keep the most complete summary per key, so neither retrying an interrupted rollup nor
    # replaying a single minute of an expired date can double-count or reduce the totals.
    merge=max_by_key(key=_SUMMARY_KEY, by=_METRIC_COLUMNS),
)


def aggregate_daily_metrics(minute_metrics: DataFrame) -> DataFrame:
    """Aggregate by date and dimensions. Distinct counts aren't additive, so keep their maximums."""
    return minute_metrics.groupBy(
        floor_time("window_start", DAY).alias("period_start"), *DIMENSIONS
    ).agg(
        count("*").alias("minutes"),
        F.sum("event_count").alias("event_count"),
        F.max("unique_users").alias("peak_users"),
        F.max("unique_sessions").alias("peak_sessions"),
    )


def expire_minute_metrics(
    minute_table: Table, summary_table: Table, cutoff: date
) -> None:
    """Drop minute partitions before `cutoff`, only after writing their daily summaries."""
    summary_table.create()

    def summarize_and_drop(df: DataFrame) -> DataFrame:
        summary_table.append(aggregate_daily_metrics(df))
        return df.limit(0)

    expired_partitions = [
        day for day in minute_table.partitions() if day < cutoff.isoformat()
    ]
    minute_table.rewrite(expired_partitions, summarize_and_drop)


def expire_session_metrics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = EXPIRY_CUTOFF,
) -> DataFrame:
    """Roll up minute metrics before `as_of` to daily grain and return the union of both tables.

    If the minute table doesn't exist under `output`, it is seeded from the stored metrics.
    Superseded folders written by this run are deleted. Older ones are logged and left for the
    storage layer to expire.
    """
    root = resolve_output_folders(spark, output).tables
    minute_table = SelfCleaningTable(spark, SESSION_METRICS, root)
    summary_table = Table(spark, DAILY_SUMMARY, root)
    if not minute_table.has_been_written():
        stored_metrics = read_dataset(spark, data_dir, "stored_metrics")
        minute_table.append(with_sequence(stored_metrics, col("insert_id")))
    expire_minute_metrics(minute_table, summary_table, as_of)
    minute_table.free_own_superseded()
    for folder in minute_table.superseded_folders():
        logger.info("No longer read: %s", folder)

    daily_metrics = summary_table.records().select(lit("day").alias("grain"), "*")
    minute_count = lit(1).cast("long")
    minute_metrics = minute_table.read().select(
        lit("minute"), "window_start", *DIMENSIONS, minute_count, *COUNT_COLUMNS
    )
    return daily_metrics.union(minute_metrics)
