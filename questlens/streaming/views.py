"""Live views: tables that are each kept up to date by one streaming query."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from questlens.operators.events import (
    decode_messages,
    prefilter_by_event_name,
    drop_future_events,
)
from questlens.sources.tables import Table, TableSpec
from questlens.streaming.routes import EVENT_TOPIC, Transform
from questlens.streaming.runner import create_batch_writer

# How long update-mode views wait for late events before evicting their state.
ALLOWED_LATENESS = "1 hour"


@dataclass(frozen=True)
class LiveView:
    """Transforms the `reads` fields of a topic's records into rows of `table`.

    In 'append' mode, the transform emits each row once. In 'update' mode, it emits updates within
    its `allowed_lateness`, and the table's merge function applies them.

    Set `only_named` when the view uses a single event name, to avoid parsing other events.
    `trusts_clocks` marks a view whose watermark is based on client-supplied timestamps.

    Two optional hooks receive the table, the batch and its label, and must be idempotent:
    `before_batch` returns the rows to write instead, and `after_batch` runs after the write.
    """

    table: TableSpec
    reads: StructType
    transform: Transform
    mode: str = "append"
    topic: str = EVENT_TOPIC
    only_named: str | None = None
    trusts_clocks: bool = False
    max_clock_lead: int | None = None
    before_batch: Callable[[Table, DataFrame, str], DataFrame] | None = None
    after_batch: Callable[[Table, DataFrame, str], None] | None = None

    @property
    def name(self) -> str:
        """The name of the view's table, checkpoint and consumer group."""
        return self.table.name

    def with_lateness(self, allowed_lateness: str) -> "LiveView":
        """Return this view with the given allowed lateness. Only affects update-mode views."""
        if self.mode != "update":
            return self
        return replace(
            self, transform=partial(self.transform, allowed_lateness=allowed_lateness)
        )

    def with_clock_guard(self, max_clock_lead: int | None) -> "LiveView":
        """Return a view that drops events timestamped over `max_clock_lead` seconds after arrival.

        Only affects views with `trusts_clocks`, where such events could advance the watermark and
        cause on-time events to be dropped as late.
        """
        return (
            replace(self, max_clock_lead=max_clock_lead) if self.trusts_clocks else self
        )

    def decode(self, messages: DataFrame) -> DataFrame:
        """Decode messages into the view's input records. Malformed ones have all-null fields."""
        return decode_messages(
            prefilter_by_event_name(messages, self.only_named), self.reads
        )

    def writer(self, records: DataFrame, tables_root: str) -> DataStreamWriter:
        """Create the view's table under `tables_root` and build the writer that maintains it."""
        table = Table(records.sparkSession, self.table, tables_root)
        table.create()

        def write_with_hooks(batch: DataFrame, label: str) -> bool:
            batch.persist()
            try:
                changes = (
                    self.before_batch(table, batch, label)
                    if self.before_batch
                    else batch
                )
                was_written = table.append_batch(changes, label)
                if self.after_batch:
                    self.after_batch(table, batch, label)
                return was_written
            finally:
                batch.unpersist()

        if self.max_clock_lead is not None:
            records = drop_future_events(records, self.max_clock_lead)
        has_hooks = self.before_batch or self.after_batch
        output_df = self.transform(records)
        return create_batch_writer(
            output_df, write_with_hooks if has_hooks else table.append_batch, self.mode
        )
