"""The four routes from the event topic to the warehouse tables.

Each route has a *job*, which reads events and publishes records to the route's own topic, and a
*loader*, which loads that topic into a table. Routes are independent, so one event can reach
several tables or none.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from questlens import schemas
from questlens.functions import rules
from questlens.operators import events, metrics, revenue
from questlens.sources import warehouse
from questlens.sources.tables import Table, TableSpec
from questlens.sources.topics import Broker
from questlens.streaming.runner import create_batch_writer

EVENT_TOPIC = "game_events"

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Route:
    """A job, its output topic and the loader that consumes that topic.

    Set `only_named` when the job uses a single event name, to avoid parsing other events.
    """

    name: str
    event_fields: tuple[str, ...]
    to_records: Transform
    topic: str
    record_schema: StructType
    to_rows: Transform
    table: TableSpec
    only_named: str | None = None

    @property
    def job_name(self) -> str:
        """The name of the job's checkpoint and consumer group."""
        return f"{self.name}_job"

    @property
    def loader_name(self) -> str:
        """The name of the loader's checkpoint and consumer group."""
        return f"{self.name}_loader"

    def records(self, event_messages: DataFrame) -> DataFrame:
        """Transform event messages into the records that the job publishes."""
        filtered = events.prefilter_by_event_name(event_messages, self.only_named)
        return self.to_records(events.decode_events(filtered, self.event_fields))

    def rows(self, messages: DataFrame) -> DataFrame:
        """Transform messages from the route's topic into the rows that the loader writes."""
        return self.to_rows(events.decode_objects(messages, self.record_schema))

    def job(self, event_messages: DataFrame, broker: Broker) -> DataStreamWriter:
        """Build the job's stream writer without starting it."""
        return broker.publisher(self.records(event_messages), self.topic)

    def loader(self, messages: DataFrame, table: Table) -> DataStreamWriter:
        """Create the table and build the loader's stream writer. Batch writes are idempotent."""
        table.create()
        return create_batch_writer(self.rows(messages), table.append_batch)


RAW_EVENTS = Route(
    name="raw_events",
    event_fields=events.RAW_FIELDS,
    to_records=events.raw_event_records,
    topic="processed_raw_events",
    record_schema=schemas.EVENT,
    to_rows=events.raw_event_rows,
    table=warehouse.RAW_EVENTS,
)

SESSION_METRICS = Route(
    name="session_metrics",
    event_fields=("session_id", "country"),
    to_records=metrics.metric_records,
    topic="processed_session_metrics",
    record_schema=schemas.MINUTE_METRICS,
    to_rows=metrics.metric_rows,
    table=warehouse.SESSION_METRICS,
)

PLAYER_REVENUE = Route(
    name="player_revenue",
    event_fields=("username", "country", "event_params"),
    to_records=revenue.purchase_records,
    topic="processed_player_revenue",
    record_schema=schemas.PURCHASE,
    to_rows=revenue.revenue_rows,
    table=warehouse.PLAYER_REVENUE,
    only_named=rules.PURCHASE,
)

DEAD_LETTER = Route(
    name="dead_letter",
    event_fields=(),
    to_records=events.dead_letter_records,
    topic="processed_dead_letter",
    record_schema=schemas.DEAD_LETTER,
    to_rows=events.dead_letter_rows,
    table=warehouse.DEAD_LETTER_EVENTS,
)

ROUTES = (RAW_EVENTS, SESSION_METRICS, PLAYER_REVENUE, DEAD_LETTER)


def build_raw_events_route(keep_identity: bool = False) -> Route:
    """Build the raw events route. `keep_identity` retains the username and device in its table."""
    return replace(
        RAW_EVENTS,
        event_fields=events.RAW_FIELDS
        + (events.IDENTITY_FIELDS if keep_identity else ()),
        to_records=partial(events.raw_event_records, keep_identity=keep_identity),
    )


def build_session_metrics_route(max_clock_lead: int | None = None) -> Route:
    """Build the session metrics route, optionally dropping future-dated events.

    Events timestamped more than `max_clock_lead` seconds after arrival are dropped. Without that
    limit, one client whose clock runs far ahead advances the watermark and closes every window up
    to its timestamp.
    """
    if max_clock_lead is None:
        return SESSION_METRICS

    def to_records(decoded: DataFrame) -> DataFrame:
        return metrics.metric_records(
            events.drop_future_events(decoded, max_clock_lead)
        )

    return replace(SESSION_METRICS, to_records=to_records)


def build_dead_letter_route(strict: bool = False, keep_message: bool = False) -> Route:
    """Build the dead-letter route, passing the options to `dead_letter_records`."""
    to_records = partial(
        events.dead_letter_records, strict=strict, keep_message=keep_message
    )
    return replace(DEAD_LETTER, to_records=to_records)
