"""Helpers to start streaming queries, write their micro-batches and await termination."""

import logging
import threading
from collections.abc import Callable, Sequence
from contextlib import suppress
from typing import NamedTuple

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from questlens.session import is_local, session_defaults, session_settings

logger = logging.getLogger(__name__)

# Applied to every stream unless already set on the session.
_STREAM_DEFAULTS = {
    # Keep state on disk so that its size isn't limited by the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Pre-aggregate a high-volume player's events into sessions before shuffling them to one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# A stream copies the session config on startup, so streams must start one at a time.
_START_LOCK = threading.Lock()

_MIN_CLUSTER_PARTITIONS = 64
_POLL_SECONDS = 1

# Writes a batch under a label. Returns True if written, or False if the label already exists.
BatchSink = Callable[[DataFrame, str], bool]


class StreamStatus(NamedTuple):
    """A stream's state ('running', 'finished' or 'failed') and metrics from its recent batches.

    `late_rows` counts rows dropped by the watermark. It is measured after pre-aggregation, so it
    shows that events are being lost but not exactly how many.
    """

    name: str
    state: str
    input_rows: int
    late_rows: int
    error: str | None


def get_stream_status(query: StreamingQuery) -> StreamStatus:
    """Return the current status of a streaming query."""
    error = query.exception()
    batches = query.recentProgress
    state = "failed" if error else "running" if query.isActive else "finished"
    return StreamStatus(
        query.name.partition("@")[0],
        state,
        sum(batch.numInputRows for batch in batches),
        sum(
            op.numRowsDroppedByWatermark
            for batch in batches
            for op in batch.stateOperators
        ),
        str(error).partition("\n")[0] if error else None,
    )


def create_batch_writer(
    df: DataFrame, sink: BatchSink, mode: str = "append"
) -> DataStreamWriter:
    """Build a writer that passes each batch to `sink` with a label that is stable on retry."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        # Stateful streams disable adaptive query execution, but the write is a regular batch job.
        with session_settings(spark, {"spark.sql.adaptive.enabled": "true"}):
            if not sink(batch, f"{query_id}.{batch_id}"):
                # Force evaluation, since streaming state only advances if the batch is computed.
                batch.write.format("noop").mode("append").save()

    return df.writeStream.outputMode(mode).foreachBatch(process_batch)


def _get_num_state_partitions(spark: SparkSession) -> int:
    """Return the number of state store partitions.

    Local mode uses one per core, since each costs a commit per batch. A cluster gets more because
    it may scale up later.
    """
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark.sparkContext.master)
        else max(2 * cores, _MIN_CLUSTER_PARTITIONS)
    )


class Runner:
    """Starts streaming queries, each with its own checkpoint under a common directory.

    A query restarted with the same name resumes from its checkpoint. Without `interval`, it
    processes the available input and terminates. With one, such as '60 seconds', it runs and
    checkpoints a batch at that interval until stopped.
    """

    def __init__(
        self, spark: SparkSession, checkpoints: str, interval: str | None = None
    ):
        self.spark = spark
        self.checkpoints = checkpoints
        self.interval = interval

    def start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        """Start a streaming query without blocking."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(_get_num_state_partitions(self.spark))
        }
        with _START_LOCK, session_defaults(self.spark, _STREAM_DEFAULTS | shuffle_conf):
            return writer.trigger(**trigger).start(
                queryName=f"{name}@{self.checkpoints}",
                checkpointLocation=f"{self.checkpoints}/{name}",
            )

    def run(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        """Start a streaming query and block until it terminates."""
        query = self.start(name, writer)
        await_all([query])
        return query


def await_all(queries: Sequence[StreamingQuery]) -> list[StreamStatus]:
    """Wait for queries to terminate and log their status. If one fails, stop the rest and raise."""
    try:
        while active_queries := [query for query in queries if query.isActive]:
            if any(query.exception() for query in queries):
                break
            with suppress(StreamingQueryException):
                active_queries[0].awaitTermination(_POLL_SECONDS)
    finally:
        for query in queries:
            query.stop()
    statuses = [get_stream_status(query) for query in queries]
    for status in statuses:
        logger.log(logging.ERROR if status.error else logging.INFO, "%s", status)
    for query in queries:
        if error := query.exception():
            raise error
    return statuses
