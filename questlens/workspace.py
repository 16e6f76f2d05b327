"""Working directories on storage shared by all executors."""

import tempfile
import uuid
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from questlens.session import is_local


@cache
def _get_local_root() -> str:
    return tempfile.mkdtemp(prefix="questlens-")


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if is_local(spark.sparkContext.master):
        return _get_local_root()
    raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share.")


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique working directory path."""
    return f"{get_shared_root(spark)}/questlens/{prefix}-{uuid.uuid4().hex}"


class OutputFolders(NamedTuple):
    """The subdirectories of a job's output location."""

    tables: str
    topics: str
    checkpoints: str
    models: str
    inbox: str


def resolve_output_folders(
    spark: SparkSession, output: str | None = None
) -> OutputFolders:
    """Return the output paths under `output`, defaulting to a new working directory."""
    root = output or new_work_path(spark, "output")
    return OutputFolders(*(f"{root}/{name}" for name in OutputFolders._fields))


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to a working directory as Parquet and read it back.

    The result has no lineage, survives executor loss, and has size statistics that Spark uses to
    decide whether it can be broadcast.
    """
    spark = df.sparkSession
    path = new_work_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
