"""Recovery drills: stop a job part of the way through a capture, restart it, return its output.

They show, on a cluster's own storage and settings, that a restart loses and repeats nothing.
"""

from datetime import datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from questlens.functions.times import parse_utc_datetime
from questlens.sources.datasets import read_dataset
from questlens.sources.replay import replay
from questlens.sources.tables import Table
from questlens.sources.topics import FolderBroker
from questlens.sources.warehouse import Warehouse
from questlens.streaming import routes
from questlens.streaming.runner import Runner, create_batch_writer
from questlens.streaming.service import IngestService
from questlens.workspace import resolve_output_folders

# When the drills stop their jobs by default, in arrival time.
EVENT_TOPIC_STOP = parse_utc_datetime("2026-03-17 00:00:30")
PURCHASE_FEED_STOP = parse_utc_datetime("2026-01-29 12:00:00")


class DrillCrash(RuntimeError):
    """The failure that a drill causes on purpose."""


def load_and_crash(
    runner: Runner, route: routes.Route, feed: DataFrame, table: Table
) -> None:
    """Run a loader that dies after storing a batch and before the stream records its progress."""

    def store_then_crash(rows: DataFrame, label: str) -> bool:
        table.append(rows, label)
        raise DrillCrash(label)

    try:
        runner.run(
            route.loader_name, create_batch_writer(route.rows(feed), store_then_crash)
        )
    except StreamingQueryException as failure:
        if DrillCrash.__name__ not in str(failure):
            raise


def resume_session_metrics(
    spark: SparkSession, data_dir: str, stop_at: datetime = EVENT_TOPIC_STOP
) -> DataFrame:
    """Restart the metrics job in the middle of a minute and return all that it published.

    Open windows carry over with their players and sessions; closed ones stay closed.
    """
    route = routes.SESSION_METRICS
    folders = resolve_output_folders(spark)
    broker = FolderBroker(folders.topics)
    runner = Runner(spark, folders.checkpoints)
    capture = read_dataset(spark, data_dir, "event_messages")
    for messages in replay(capture, [stop_at], folders.inbox):
        runner.run(route.job_name, route.job(messages, broker))
    return route.rows(broker.read(spark, route.topic)).drop("version")


def resume_player_revenue(
    spark: SparkSession, data_dir: str, stop_at: datetime = PURCHASE_FEED_STOP
) -> DataFrame:
    """Crash the revenue loader right after a write, restart it and return the totals.

    The restart is handed the written batch again, and must not add it a second time.
    """
    route = routes.PLAYER_REVENUE
    folders = resolve_output_folders(spark)
    table = Table(spark, route.table, folders.tables)
    runner = Runner(spark, folders.checkpoints)
    deliveries = replay(
        read_dataset(spark, data_dir, "purchase_feed"), [stop_at], folders.inbox
    )
    load_and_crash(runner, route, next(deliveries), table)
    runner.run(route.loader_name, route.loader(next(deliveries), table))
    return table.read()


def resume_event_routing(
    spark: SparkSession, data_dir: str, stop_at: datetime = EVENT_TOPIC_STOP
) -> DataFrame:
    """Restart the two append-only routes and count their stored rows by date and by reason."""
    folders = resolve_output_folders(spark)
    broker = FolderBroker(folders.topics)
    service = IngestService.on_broker(
        spark,
        broker,
        folders.tables,
        folders.checkpoints,
        [routes.RAW_EVENTS, routes.DEAD_LETTER],
    )
    capture = read_dataset(spark, data_dir, "event_messages")
    for _ in replay(capture, [stop_at], broker.folder(routes.EVENT_TOPIC)):
        service.catch_up()
    # One more restart, without new input, must add nothing.
    service.catch_up()

    def count_by(table: Table, label: str) -> DataFrame:
        return (
            table.read()
            .groupBy(col(label).cast("string").alias("label"))
            .agg(count("*").alias("stored_rows"))
            .select(lit(table.spec.name).alias("table_name"), "label", "stored_rows")
        )

    tables = Warehouse(spark, folders.tables)
    return count_by(tables.raw_events, "event_date").unionByName(
        count_by(tables.dead_letter_events, "error_reason")
    )


def job_consumer_lag(
    spark: SparkSession,
    data_dir: str,
    job: str = routes.PLAYER_REVENUE.name,
    stop_at: datetime = EVENT_TOPIC_STOP,
) -> DataFrame:
    """Stop all four jobs, let one catch up alone, and report each job's lag per partition."""
    folders = resolve_output_folders(spark)
    broker = FolderBroker(folders.topics)
    service = IngestService.on_broker(
        spark, broker, folders.tables, folders.checkpoints
    )
    capture = read_dataset(spark, data_dir, "event_messages")
    deliveries = replay(capture, [stop_at], broker.folder(routes.EVENT_TOPIC))
    for running in (service, service.only([job])):
        next(deliveries)
        running.catch_up()
    return service.lag()
