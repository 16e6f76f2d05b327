"""Run each streaming job individually against the captured event topic.

Each query returns all records in its job's output topic. Rerunning with the same `output` resumes
the job from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, from_json, inline

from questlens.sources.datasets import stream_dataset
from questlens.sources.topics import FolderBroker
from questlens.streaming import routes
from questlens.streaming.runner import Runner
from questlens.workspace import resolve_output_folders


def _run_job(
    spark: SparkSession, data_dir: str, route: routes.Route, output: str | None
) -> DataFrame:
    folders = resolve_output_folders(spark, output)
    broker = FolderBroker(folders.topics)
    records = route.records(stream_dataset(spark, data_dir, "event_messages"))
    Runner(spark, folders.checkpoints).run(
        route.job_name, broker.publisher(records, route.topic)
    )
    parsed_payload = from_json("payload", records.schema.simpleString())
    return broker.read(spark, route.topic).select(inline(array(parsed_payload)))


def raw_events_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate events and publish all valid ones, including duplicates and late arrivals."""
    return _run_job(spark, data_dir, routes.RAW_EVENTS, output)


def session_metrics_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish exact counts for each one-minute window once event time is 5 seconds past its end."""
    return _run_job(spark, data_dir, routes.SESSION_METRICS, output)


def player_revenue_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish every purchase with its value and item as sent by the client."""
    return _run_job(spark, data_dir, routes.PLAYER_REVENUE, output)


def dead_letter_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish every rejected event with its error reason, a summary and its received timestamp."""
    return _run_job(spark, data_dir, routes.DEAD_LETTER, output)
