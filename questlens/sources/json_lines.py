"""Readers that load JSON Lines files as messages, one payload per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_valid_utf8


def _to_messages(lines: DataFrame) -> DataFrame:
    """Convert lines to messages with null offset and partition, and file mtime as arrival time."""
    return lines.select(
        lit(None).cast("long").alias("topic_offset"),
        lit(None).cast("long").alias("topic_partition"),
        col("_metadata.file_modification_time").alias("arrived_at"),
        make_valid_utf8("value").alias("payload"),
    )


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON Lines file or folder as messages."""
    return _to_messages(spark.read.text(path))


def stream_json_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream messages from JSON Lines files as they arrive in `input_dir`."""
    return _to_messages(spark.readStream.text(input_dir))
