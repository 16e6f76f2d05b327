"""Readers for the input tables in a data folder, each a file or folder named `<name>.parquet`.

The ingest service's output folder can also be used as a data folder, in which case its event
history, metrics and revenue tables are read in place.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from questlens import schemas
from questlens.sources import warehouse
from questlens.sources.folders import Folder
from questlens.sources.tables import Table
from questlens.workspace import resolve_output_folders

CAPTURED_TOPICS = (
    "event_messages",
    "raw_event_feed",
    "metric_feed",
    "purchase_feed",
    "dead_letter_feed",
)

DATASETS = {
    "game_events": schemas.EVENT_HISTORY,
    **dict.fromkeys(CAPTURED_TOPICS, schemas.MESSAGE),
    "stored_metrics": schemas.INSERTED_METRICS,
    "stored_revenue": schemas.REVENUE_TOTALS,
    "shop_catalog": schemas.SHOP_CATALOG,
    "account_reviews": schemas.ACCOUNT_REVIEWS,
}

_SERVICE_TABLES = {
    "game_events": warehouse.EVENT_HISTORY,
    "stored_metrics": warehouse.SESSION_METRICS,
    "stored_revenue": warehouse.PLAYER_REVENUE,
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    if name in _SERVICE_TABLES and not Folder(spark, data_dir).holds(f"{name}.parquet"):
        table = Table(
            spark, _SERVICE_TABLES[name], resolve_output_folders(spark, data_dir).tables
        )
        if table.exists():
            # The table already has one row per key, so insertion order doesn't matter.
            df = table.read_stored().withColumn("insert_id", lit(0).cast("long"))
            return df.select(DATASETS[name].names)
    return _read_files(spark, data_dir, name)


def _read_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(DATASETS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream whose first micro-batch contains all existing rows."""
    # A file stream can only read a single file through a glob, and a glob with no matches just
    # leaves the stream idle. Go through the batch reader so that a missing table raises an error.
    schema = _read_files(spark, data_dir, name).schema
    return spark.readStream.schema(schema).parquet(f"{data_dir}/{{{name}.parquet}}")


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unvalidated event history."""
    return read_dataset(spark, data_dir, "game_events")
