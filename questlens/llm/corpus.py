"""Corpus table readers and helpers shared across operators."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit, make_valid_utf8

from questlens.session import session_settings
from questlens.workspace import materialize

# About 150 MB as a hash table.
MAX_BROADCAST_IDS = 2_000_000

_SMALL_TABLE_BYTES = 128 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, repartitioning if it is small and has fewer files than cores."""
    documents = read_table(spark, data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    size_bytes = documents._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if size_bytes <= _SMALL_TABLE_BYTES and len(documents.inputFiles()) < cores:
        return documents.repartition(cores, "doc_id")
    return documents


def null_to_empty(name: str) -> Column:
    """Replace nulls in a string column with empty strings."""
    return coalesce(col(name), lit("")).alias(name)


def broadcast_if_small(table: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to a materialized table if it has at most `max_rows` rows."""
    return broadcast(table) if table.count() <= max_rows else table


def keep_by_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep documents whose `doc_id` is in `ids`, using a null-safe semi join."""
    return _filter_by_id(documents, ids, "semi")


def drop_by_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop documents whose `doc_id` is in `ids`, using a null-safe anti join."""
    return _filter_by_id(documents, ids, "anti")


def _filter_by_id(documents: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    lookup = broadcast_if_small(
        materialize(ids.select("doc_id"), "ids"), MAX_BROADCAST_IDS
    )
    return documents.join(lookup, documents["doc_id"].eqNullSafe(lookup["doc_id"]), how)


def use_small_arrow_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size from 64 MB to 4 MB, unless explicitly configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which Spark deletes a job's shuffle files once its result is stored."""
    return session_settings(spark, {_SHUFFLE_CLEANUP_CONF: "true"})


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` as a long and `text` as valid UTF-8, replacing null text with ''."""
    text = make_valid_utf8(null_to_empty("text"))
    return documents.select(col("doc_id").cast("long"), text.alias("text"))
