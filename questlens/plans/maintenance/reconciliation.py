"""Reconcile live minute metrics against the source events to find what needs a backfill."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest

from questlens.operators.events import decode_events
from questlens.operators.metrics import (
    COUNT_COLUMNS,
    METRIC_KEY,
    compute_window_metrics,
)
from questlens.plans.ingest.recovery import resume_session_metrics
from questlens.sources.datasets import read_dataset
from questlens.streaming import routes


def find_metric_discrepancies(events: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return the differences for groups whose `metrics` don't match an exact count of `events`.

    A negative difference means the metrics overcount. Windows after the latest one in
    `metrics` are still open and are excluded.
    """
    latest_window = metrics.select(F.max("window_start")).scalar()
    expected = compute_window_metrics(events).filter(
        col("window_start") <= latest_window
    )
    negated = metrics.withColumns({name: -col(name) for name in COUNT_COLUMNS})
    diff_cols = dict(
        zip(COUNT_COLUMNS, ("missing_events", "missing_users", "missing_sessions"))
    )
    return (
        expected.unionByName(negated)
        .groupBy(*METRIC_KEY)
        .agg(
            *[
                F.sum(count_col).alias(diff_col)
                for count_col, diff_col in diff_cols.items()
            ]
        )
        .filter(greatest(*map(F.abs, diff_cols.values())) > 0)
    )


def reconcile_live_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report live metric undercounts caused by late events after reading the topic in two runs."""
    messages = read_dataset(spark, data_dir, "event_messages")
    events = decode_events(messages, routes.SESSION_METRICS.event_fields)
    return find_metric_discrepancies(events, resume_session_metrics(spark, data_dir))
