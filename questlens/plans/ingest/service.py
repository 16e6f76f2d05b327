"""Run all jobs and loaders together against the captured event topic."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from questlens.sources.datasets import read_dataset, stream_dataset
from questlens.sources.topics import Broker, FolderBroker
from questlens.sources.warehouse import Warehouse
from questlens.streaming.routes import EVENT_TOPIC, ROUTES, Route
from questlens.streaming.service import CHECKPOINT_INTERVAL, IngestService
from questlens.workspace import resolve_output_folders

_TEST_TRIGGER_INTERVAL = "200 milliseconds"


@dataclass(frozen=True)
class CaptureBroker(FolderBroker):
    """A folder-backed broker that reads the event topic from the capture in `data_dir`."""

    data_dir: str

    def subscribe(self, spark: SparkSession, topic: str, consumer: str) -> DataFrame:
        """Return a topic's messages as a streaming DataFrame."""
        if topic == EVENT_TOPIC:
            return stream_dataset(spark, self.data_dir, "event_messages")
        return super().subscribe(spark, topic, consumer)

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        """Return all messages currently in a topic as a batch DataFrame."""
        if topic == EVENT_TOPIC:
            return read_dataset(spark, self.data_dir, "event_messages")
        return super().read(spark, topic)


def create_capture_service(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    routes: Sequence[Route] = ROUTES,
) -> IngestService:
    """Create an ingest service that reads the captured event topic and writes topics to folders."""
    folders = resolve_output_folders(spark, output)
    broker = CaptureBroker(folders.topics, data_dir)
    return IngestService.on_broker(
        spark, broker, folders.tables, folders.checkpoints, routes
    )


def run_all_jobs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoints: str | None = None,
) -> DataFrame:
    """Create and load the four tables, and report how many messages each accounts for.

    Logs the status of every job and loader, and raises if one fails. Progress is stored under
    `checkpoints`, by default inside `output`, so rerunning without new messages is a
    no-op.
    """
    service = create_capture_service(spark, data_dir, output)
    if checkpoints:
        service = replace(service, checkpoints=checkpoints)
    warehouse = Warehouse(spark, service.tables).create()
    service.catch_up()
    return warehouse.event_counts()


def live_broker_jobs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    broker: Broker | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Run the four jobs and their loaders on a broker, and report each job's topic and table.

    Each job consumes the event topic independently from the earliest offset. With a live `broker`,
    jobs checkpoint every 60 seconds and run until their streams are stopped. Otherwise they read
    the capture in `data_dir` with a shorter trigger interval and stop once it is consumed.
    """
    folders = resolve_output_folders(spark, output)
    active_broker = broker or CaptureBroker(folders.topics, data_dir)
    service = IngestService.on_broker(
        spark, active_broker, folders.tables, folders.checkpoints
    )
    if broker:
        service.serve(interval or CHECKPOINT_INTERVAL)
    else:
        with service.live(interval or _TEST_TRIGGER_INTERVAL) as queries:
            for query in queries:
                query.processAllAvailable()
    published_counts = [
        service.broker.read(spark, route.topic).agg(
            lit(route.job_name).alias("job"),
            lit(route.topic).alias("topic"),
            count("*").alias("published_messages"),
            lit(route.table.name).alias("table_name"),
        )
        for route in service.routes
    ]
    stored_counts = Warehouse(spark, service.tables).event_counts()
    return (
        reduce(DataFrame.unionByName, published_counts)
        .join(stored_counts, "table_name")
        .select("job", "topic", "published_messages", "table_name", "events")
    )
