"""Partitioned Parquet tables with atomic writes for streams, backfills and compactions.

Each write is one *load*: a regular partitioned Parquet write followed by a small commit record
(a `Receipt`):

    <table>/<partition column>=<value>/load=<load ID>/part-*.parquet
    <table>/_loads/<page>/<commit record>
    <table>/_schema

Readers only see committed loads, so an interrupted write has no effect, and a batch that is
already committed is not written again. An overwrite supersedes the previous folders instead of
deleting them. Keyed tables are merge-on-read: a load contains only the changed keys, so write
cost scales with the batch size rather than the table size.

A table supports one streaming writer at a time, plus one other concurrent job.
"""

import re
import secrets
from collections import defaultdict
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import DataType, StructType

from questlens.functions.times import utc_date
from questlens.schemas import DATE, TEXT, extend
from questlens.session import session_defaults
from questlens.sources.folders import Folder
from questlens.sources.receipts import (
    Contents,
    Effect,
    Loads,
    Receipt,
    Receipts,
    appended_to,
)

# Fallback partition for values that don't match the code pattern.
OTHER_PARTITION = "other"

_SCHEMA_FILE = "_schema"

# Streaming writes compact this many loads of one tier into a single load of the next tier.
_LOADS_PER_FOLD = 16

_TIMESTAMP_STATS_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}
_MIN_TASK_BYTES = 2 << 20
_MAX_TASK_BYTES = 128 << 20


@dataclass(frozen=True)
class Partitioning:
    """A table's partition column, computed by `derive` if it isn't part of the table schema.

    Partition pruning works in one of two ways. If `shown` is set, the derived column is exposed
    for readers to filter on. Alternatively, `relate` tells Spark how a scan's data columns map to
    the partition column, without changing any rows. Its second argument indicates whether the
    scan reads `OTHER_PARTITION`.
    """

    column: str
    derive: Callable[[], Column] | None = None
    kind: DataType = DATE
    shown: bool = False
    relate: Callable[[DataFrame, bool], DataFrame] = lambda scan, is_other: scan


def partition_by_date(time: str, column: str) -> Partitioning:
    """Partition by the UTC date of the `time` column, exposed to readers as `column`.

    Filters on `column` prune partitions. Filters on `time` skip data using file statistics.
    """
    return Partitioning(column, lambda: utc_date(time), shown=True)


def partition_by_code(text: str, column: str, pattern: str) -> Partitioning:
    """Partition by the string column `text`, usually a short code. Filters on it prune partitions.

    Values are client-supplied, so they may be empty or invalid in a path. All values that don't
    match `pattern` go to `OTHER_PARTITION`, which also bounds the number of partitions.
    """

    def derive_partition() -> Column:
        return when(col(text).rlike(rf"\A{pattern}\z"), col(text)).otherwise(
            OTHER_PARTITION
        )

    def enable_pruning(scan: DataFrame, is_other: bool) -> DataFrame:
        partition_col = col(column)
        return (
            scan.filter(partition_col == derive_partition())
            if is_other
            else scan.withColumn(text, partition_col)
        )

    return Partitioning(column, derive_partition, TEXT, relate=enable_pruning)


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and storage layout.

    Setting `merge` makes the table keyed. It reduces rows to one per key, and must give the same
    result regardless of how the rows are split across repeated merges. An exposed (`shown`)
    partition column is passed to it as an additional key. `present` converts stored rows to the
    reader-facing schema when they carry extra data needed only for merging.
    """

    name: str
    schema: StructType
    partitioning: Partitioning
    sort_by: tuple[str, ...]
    merge: Callable[..., DataFrame] | None = None
    present: Callable[[DataFrame], DataFrame] | None = None


class Table:
    """A table defined by `spec` and stored at `<root>/<spec.name>`."""

    def __init__(self, spark: SparkSession, spec: TableSpec, root: str):
        self.spark = spark
        self.spec = spec
        self.root = root
        self.path = f"{root}/{spec.name}"
        self._folder = Folder(spark, self.path)
        self._receipts = Receipts(self._folder)

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._folder.holds(_SCHEMA_FILE)

    def has_been_written(self) -> bool:
        """Return whether any write to the table has been committed."""
        return self._receipts.contents().next_number > 0

    def create(self) -> None:
        """Create an empty table if it doesn't exist. Raises if the existing schema differs."""
        schema = self.spec.schema.simpleString()
        if not self.exists():
            self._folder.write(_SCHEMA_FILE, schema)
        elif (
            stored_schema := self._folder.read(_SCHEMA_FILE)
        ) and stored_schema != schema:
            raise ValueError(
                f"{self.path} was created as {stored_schema}, not as {schema}"
            )

    def read(self, partitions: Collection[object] | None = None) -> DataFrame:
        """Read the current rows (one per key if keyed), optionally limited to `partitions`."""
        rows = self.read_stored(partitions)
        return self.spec.present(rows) if self.spec.present else rows

    def records(self) -> DataFrame:
        """Read all current rows, excluding any derived partition column."""
        partitioning = self.spec.partitioning
        return (
            self.read().drop(partitioning.column) if partitioning.shown else self.read()
        )

    def read_stored(self, partitions: Collection[object] | None = None) -> DataFrame:
        """Like `read`, but keep internal data such as versions and full-precision totals."""
        if not self.exists():
            raise FileNotFoundError(f"There is no table at {self.path}")
        return self._read_loads(
            _select_partitions(self._receipts.contents().live, partitions)
        )

    def partitions(self) -> list[str]:
        """Return the values of the non-empty partitions in lexicographic order."""
        return sorted(self._receipts.contents().live)

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values of `rows`."""
        values = (
            self._with_partition(rows).select(self.spec.partitioning.column).distinct()
        )
        return [str(value) for (value,) in values.collect()]

    def holds(self, label: str) -> bool:
        """Return whether a load has been committed with this label.

        For labels of the form 'series.member', only the latest in each series is tracked.
        """
        return self._receipts.contents().holds(label)

    def append(self, rows: DataFrame, label: str = "") -> bool:
        """Append rows, or upsert them into a keyed table, unless `label` is already committed.

        Returns whether the rows were written. Unlabeled writes are never skipped.
        """
        if not re.fullmatch(r"[\w.-]*", label, re.ASCII):
            raise ValueError(
                f"A label may only hold letters, digits, _, . and -: {label!r}"
            )
        if label and self.holds(label):
            return False
        load, written_partitions = self._write(self._merged(rows))
        self._file(
            Effect.APPEND,
            load,
            {partition: [] for partition in written_partitions},
            label,
        )
        return True

    def append_batch(self, rows: DataFrame, label: str) -> bool:
        """Write a micro-batch with `append`, then compact small loads if enough have accumulated.

        Only loads in the same tier are compacted together, so both the loads per partition and
        the write amplification grow logarithmically with the number of batches.
        """
        was_written, tier = self.append(rows, label), 0
        while loads_to_compact := self._due_for_folding(tier):
            self._fold(loads_to_compact)
            tier += 1
        return was_written

    def replace_partitions(self, rows: DataFrame, label: str = "") -> None:
        """Overwrite the partitions present in `rows`. Keyed tables require one row per key."""
        self._replace(self._receipts.contents(), rows, (), label)

    def replace_all(self, rows: DataFrame) -> None:
        """Overwrite the whole table. Keyed tables require one row per key."""
        snapshot = self._receipts.contents()
        self._replace(snapshot, rows, snapshot.live)

    def rewrite(self, partitions: Collection[object], transform: Callable) -> None:
        """Rewrite `partitions` by applying `transform` to stored rows. The result may be empty."""
        snapshot = self._receipts.contents()
        if selected_loads := _select_partitions(snapshot.live, partitions):
            self._replace(
                snapshot, transform(self._read_loads(selected_loads)), selected_loads
            )

    def compact(self, min_loads: int = 2) -> None:
        """Rewrite each partition that has at least `min_loads` loads as one sorted load."""
        active_loads = self._receipts.contents().live
        if loads_to_compact := {
            value: loads
            for value, loads in active_loads.items()
            if len(loads) >= min_loads
        }:
            self._fold(loads_to_compact)

    def superseded_folders(self) -> list[str]:
        """List the folders superseded by later loads, for a retention job to expire.

        Unlike reads and writes, this scans the table's entire commit log.
        """
        committed_loads = {commit.load for commit in self._receipts.since(Contents())}
        active_loads = self._receipts.contents().live
        return [
            f"{self.path}/{self._folder_of(partition, load)}"
            for partition, load in self._find_folders("*")
            if load in committed_loads and load not in active_loads.get(partition, ())
        ]

    def _merged(self, rows: DataFrame) -> DataFrame:
        return self.spec.merge(rows) if self.spec.merge else rows

    def _with_partition(self, rows: DataFrame) -> DataFrame:
        column = self.spec.partitioning.column
        derive = self.spec.partitioning.derive
        return rows.withColumn(column, derive()) if derive else rows

    def _folder_of(self, partition: str, load: str) -> str:
        return f"{self.spec.partitioning.column}={partition}/load={load}"

    def _find_folders(self, load: str) -> list[list[str]]:
        """Return the partition value and load ID of each folder matching the `load` glob."""
        folders = self._folder.find(self._folder_of("*", load))
        return [
            [segment.partition("=")[2] for segment in folder.split("/")]
            for folder in folders
        ]

    def _read_loads(self, active_loads: Loads) -> DataFrame:
        """Read the given loads, merging only the partitions that have more than one."""
        scan_paths = defaultdict(list)
        for partition, loads in active_loads.items():
            needs_merge = bool(self.spec.merge) and len(loads) > 1
            paths = [
                f"{self.path}/{self._folder_of(partition, load)}" for load in loads
            ]
            scan_paths[needs_merge, partition == OTHER_PARTITION] += paths
        partitioning = self.spec.partitioning
        schema = extend(
            self.spec.schema, **{partitioning.column: partitioning.kind}, load=TEXT
        )
        exposed_columns = [partitioning.column] * partitioning.shown
        columns = self.spec.schema.names + exposed_columns
        if not scan_paths:
            return self.spark.read.schema(schema).parquet().select(columns)

        dfs = []
        for (needs_merge, is_other), paths in scan_paths.items():
            scan = (
                self.spark.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*paths)
            )
            rows = partitioning.relate(scan, is_other)
            dfs.append(
                (
                    self.spec.merge(rows, *exposed_columns) if needs_merge else rows
                ).select(columns)
            )
        return reduce(DataFrame.union, dfs)

    def _due_for_folding(self, tier: int) -> Loads:
        tier_loads = {
            partition: [load for load in loads if _parse_tier(load) == tier]
            for partition, loads in self._receipts.contents().live.items()
        }
        return {
            value: loads
            for value, loads in tier_loads.items()
            if len(loads) >= _LOADS_PER_FOLD
        }

    def _fold(self, source_loads: Loads) -> None:
        tier = 1 + max(
            _parse_tier(load) for loads in source_loads.values() for load in loads
        )
        load, _ = self._write(self._read_loads(source_loads), tier)
        self._file(Effect.FOLD, load, source_loads)

    def _replace(
        self,
        earlier: Contents,
        rows: DataFrame,
        extra_partitions: Collection[str],
        label: str = "",
    ) -> None:
        """Overwrite partitions as of the `earlier` snapshot, preserving concurrent appends."""
        load, written_partitions = self._write(rows, tier=1)
        new_commits = self._receipts.since(earlier)
        active_loads = {
            partition: [load] * (partition in written_partitions)
            + appended_to(partition, new_commits)
            for partition in (*written_partitions, *extra_partitions)
        }
        commit_number = max(
            [earlier.next_number, *(commit.number + 1 for commit in new_commits)]
        )
        self._receipts.file(
            Receipt(commit_number, Effect.REPLACE, load, label, active_loads)
        )

    def _file(
        self, operation: Effect, load: str, loads: Loads, label: str = ""
    ) -> None:
        commit_number = self._receipts.contents().next_number
        self._receipts.file(Receipt(commit_number, operation, load, label, loads))

    def _write(self, rows: DataFrame, tier: int = 0) -> tuple[str, list[str]]:
        """Write an uncommitted load and return its ID and partition values."""
        self.create()
        load = f"{tier}-{secrets.token_hex(8)}"
        partition_col = self.spec.partitioning.column
        cast_exprs = [
            f"{f.name}::{f.dataType.simpleString()} AS {f.name}"
            for f in self.spec.schema
        ]
        rows = self._with_partition(rows.selectExpr(*cast_exprs))
        # Rebalancing gives a small partition one file and spreads a large one over many tasks.
        writer = (
            rows.hint("rebalance", partition_col)
            .withColumn("load", lit(load))
            .sortWithinPartitions(partition_col, "load", *self.spec.sort_by)
            .write.partitionBy(partition_col, "load")
            .option("partitionOverwriteMode", "dynamic")
        )
        # The load ID is unique, so nothing is overwritten. Dynamic overwrite gives each write its
        # own staging folder, whereas appends would share one temporary folder.
        with session_defaults(
            rows.sparkSession, _TIMESTAMP_STATS_SETTINGS | _get_task_size_settings(rows)
        ):
            writer.parquet(self.path, mode="overwrite")
        return load, [value for value, _ in self._find_folders(load)]


class SelfCleaningTable(Table):
    """A table that tracks the folders it writes so it can delete them once superseded."""

    def __init__(self, spark: SparkSession, spec: TableSpec, root: str):
        super().__init__(spark, spec, root)
        self._own: set[tuple[str, str]] = set()

    def free_own_superseded(self) -> None:
        """Delete inactive folders, but only those written by this instance."""
        active_loads = self._receipts.contents().live
        for partition, load in sorted(self._own):
            if load not in active_loads.get(partition, ()):
                self._folder.remove(self._folder_of(partition, load))
                self._own.remove((partition, load))

    def _write(self, rows: DataFrame, tier: int = 0) -> tuple[str, list[str]]:
        load, written_partitions = super()._write(rows, tier)
        self._own.update((partition, load) for partition in written_partitions)
        return load, written_partitions


def _select_partitions(
    active_loads: Loads, partitions: Collection[object] | None
) -> Loads:
    if partitions is None:
        return active_loads
    return {
        value: active_loads[value]
        for value in map(str, partitions)
        if value in active_loads
    }


def _parse_tier(load: str) -> int:
    return int(load.partition("-")[0])


def _get_task_size_settings(rows: DataFrame) -> dict[str, str]:
    """Return AQE settings so small writes use every core and large writes produce large files."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    bytes_per_core = (
        estimated_bytes // rows.sparkSession.sparkContext.defaultParallelism
    )
    task_bytes = min(max(bytes_per_core, _MIN_TASK_BYTES), _MAX_TASK_BYTES)
    return {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(task_bytes),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
