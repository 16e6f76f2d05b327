"""Output paths and holdout evaluation reporting for fitted models."""

import logging
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import SparkSession

from questlens.workspace import resolve_output_folders

logger = logging.getLogger(__name__)


def new_model_path(spark: SparkSession, output: str | None, name: str) -> str:
    """Return `models/<name>/<timestamp>` under `output`, so earlier models aren't overwritten."""
    model_path = f"{resolve_output_folders(spark, output).models}/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    logger.info("Saving %s to %s", name, model_path)
    return model_path


def report_evaluation_metrics(
    spark: SparkSession, model_path: str, metrics: dict[str, float | None]
) -> None:
    """Log a model's holdout metrics and write them as JSON to `<model_path>/quality`."""
    logger.info("Held-out quality: %s", metrics)
    metrics_table = pa.table(
        {name: pa.array([value], pa.float64()) for name, value in metrics.items()}
    )
    spark.createDataFrame(metrics_table).write.json(
        f"{model_path}/quality", ignoreNullFields=False
    )
