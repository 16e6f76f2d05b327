"""Topics of unkeyed JSON messages, backed by Kafka or the file system.

Both backends return messages with the `schemas.MESSAGE` schema, so jobs work the same way with
either one.
"""

import json
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    from_json,
    lit,
    make_valid_utf8,
    struct,
    substring_index,
    to_json,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from questlens.schemas import MESSAGE
from questlens.sources.folders import Folder


def _row_to_json() -> Column:
    """Serialize the whole row as a JSON object, including null fields."""
    return to_json(struct("*"), {"ignoreNullFields": "false"})


class Broker(Protocol):
    """Interface for reading from and publishing to named topics."""

    def subscribe(self, spark: SparkSession, topic: str, consumer: str) -> DataFrame:
        """Stream a topic's messages, starting from the earliest."""

    def publisher(self, records: DataFrame, topic: str) -> DataStreamWriter:
        """Return a stream writer that publishes one message per row."""

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        """Read all messages currently in a topic."""

    def read_progress(
        self, spark: SparkSession, topic: str, checkpoint: str
    ) -> DataFrame:
        """Read a topic's messages with a `consumed` flag based on a stream's checkpoint."""


def _get_last_committed_batch_id(checkpoint: Folder) -> int | None:
    """Return the ID of the stream's last committed batch, or None if there is none."""
    file_names = (path.partition("/")[2] for path in checkpoint.find("commits/*"))
    return max((int(name) for name in file_names if name.isdigit()), default=None)


@dataclass(frozen=True)
class FolderBroker:
    """Broker that stores topics as Parquet folders under `root`. Publishing is exactly-once."""

    root: str

    def folder(self, topic: str) -> str:
        """Return the path of a topic's folder."""
        return f"{self.root}/{topic}"

    def subscribe(self, spark: SparkSession, topic: str, consumer: str) -> DataFrame:
        """Stream a topic's messages. Each consumer's position is tracked in its checkpoint."""
        Folder(spark, self.root).make(topic)
        return spark.readStream.schema(MESSAGE).parquet(self.folder(topic))

    def publisher(self, records: DataFrame, topic: str) -> DataStreamWriter:
        """Return a stream writer. Folders have no offsets, so batch time orders the messages."""
        messages = records.select(
            lit(None).cast("long").alias("topic_offset"),
            lit(None).cast("long").alias("topic_partition"),
            current_timestamp().alias("arrived_at"),
            _row_to_json().alias("payload"),
        )
        return messages.writeStream.format("parquet").option("path", self.folder(topic))

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        """Read all messages published to a topic so far."""
        return spark.read.schema(MESSAGE).parquet(self.folder(topic))

    def read_progress(
        self, spark: SparkSession, topic: str, checkpoint: str
    ) -> DataFrame:
        """Read a topic's messages, flagging those in a committed batch's files as `consumed`."""
        messages = self.read(spark, topic)
        batch_id = _get_last_committed_batch_id(Folder(spark, checkpoint))
        if batch_id is None:
            return messages.withColumn("consumed", lit(False))
        consumed_files = (
            spark.read.schema("path string, batchId long")
            .json(f"{checkpoint}/sources/0")
            .filter(col("batchId") <= batch_id)
            .select(
                substring_index("path", "/", -1).alias("file"),
                lit(True).alias("consumed"),
            )
            .distinct()
        )
        messages_with_file = messages.withColumn(
            "file", substring_index("_metadata.file_path", "/", -1)
        )
        return (
            messages_with_file.join(consumed_files, "file", "left")
            .fillna(False, ["consumed"])
            .drop("file")
        )


@dataclass(frozen=True)
class KafkaBroker:
    """Kafka-backed broker. Requires the spark-sql-kafka package; publishing is at-least-once.

    `options` are passed to both the reader and the writer, for example for authentication.
    """

    servers: str
    max_offsets_per_batch: int | None = None
    options: dict[str, str] = field(default_factory=dict)
    connector: str = "kafka"

    def reader_options(self, topic: str, consumer: str) -> dict[str, str]:
        """Return options to read a topic from the earliest offset in a dedicated consumer group."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.group.id": f"questlens-{consumer}",
            "subscribe": topic,
            "startingOffsets": "earliest",
        }
        if self.max_offsets_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.max_offsets_per_batch)
        return options | self.options

    def writer_options(self, topic: str) -> dict[str, str]:
        """Return options to publish to a topic."""
        return {"kafka.bootstrap.servers": self.servers, "topic": topic} | self.options

    def subscribe(self, spark: SparkSession, topic: str, consumer: str) -> DataFrame:
        """Stream a topic's messages, starting from the earliest offset."""
        # A topic may have few or skewed partitions; split them into offset ranges to use all cores.
        reader = spark.readStream.option(
            "minPartitions", spark.sparkContext.defaultParallelism
        )
        reader = reader.format(self.connector).options(
            **self.reader_options(topic, consumer)
        )
        return from_kafka_records(reader.load())

    def publisher(self, records: DataFrame, topic: str) -> DataStreamWriter:
        """Return a stream writer that publishes one unkeyed message per row."""
        writer = to_kafka_records(records).writeStream.format(self.connector)
        return writer.options(**self.writer_options(topic))

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        """Read all messages that the broker still retains for a topic."""
        reader = spark.read.format(self.connector).options(
            **self.reader_options(topic, "batch")
        )
        return from_kafka_records(reader.load())

    def read_progress(
        self, spark: SparkSession, topic: str, checkpoint: str
    ) -> DataFrame:
        """Read retained messages, flagging those below the last committed offsets as `consumed`."""
        folder = Folder(spark, checkpoint)
        end_offsets = {}
        if (batch_id := _get_last_committed_batch_id(folder)) is not None:
            end_offsets = json.loads(
                folder.read(f"offsets/{batch_id}").splitlines()[-1]
            )[topic]
        offsets_by_partition = from_json(
            lit(json.dumps(end_offsets)), "map<string, long>"
        )
        end_offset = zeroifnull(
            offsets_by_partition[col("topic_partition").cast("string")]
        )
        return self.read(spark, topic).withColumn(
            "consumed", col("topic_offset") < end_offset
        )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka connector rows to messages, replacing invalid UTF-8 bytes with U+FFFD."""
    return records.select(
        col("offset").alias("topic_offset"),
        col("partition").cast("long").alias("topic_partition"),
        col("timestamp").alias("arrived_at"),
        make_valid_utf8(col("value").cast("string")).alias("payload"),
    )


def to_kafka_records(records: DataFrame) -> DataFrame:
    """Serialize each row to a JSON `value` column for the Kafka sink."""
    return records.select(_row_to_json().alias("value"))
