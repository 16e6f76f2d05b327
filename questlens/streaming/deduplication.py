"""Streaming deduplication of resent events, which have no unique ID."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from questlens import schemas
from questlens.functions.fingerprint import event_fingerprint
from questlens.operators.events import filter_valid_events
from questlens.sources.tables import TableSpec, partition_by_date
from questlens.streaming.views import LiveView

# How long after an event first arrives its duplicates are still detected.
DEDUPLICATION_WINDOW = "7 days"


def _deduplicate_within_batches(events: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch before the shuffle.

    Streaming deduplication has no map-side step, so a client that keeps resending one event would
    otherwise send all those rows to a single task.
    """

    def drop_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = batch["fingerprint"]
            yield batch.take(pc.index_in(pc.unique(fingerprints), fingerprints))

    return events.mapInArrow(drop_duplicates, events.schema)


def distinct_events(
    events: DataFrame, horizon: str = DEDUPLICATION_WINDOW
) -> DataFrame:
    """Deduplicate valid events on all eleven fields.

    The state holds a 32-byte fingerprint per event. It expires by arrival time rather than event
    time, so the first occurrence is always emitted, even if it is late or has a wrong timestamp.
    """
    fingerprinted = filter_valid_events(events).select(
        *schemas.EVENT_HISTORY.names, event_fingerprint().alias("fingerprint")
    )
    return (
        _deduplicate_within_batches(fingerprinted)
        .withWatermark("arrived_at", horizon)
        .dropDuplicatesWithinWatermark(["fingerprint"])
        .select(*schemas.EVENT.names)
    )


DISTINCT_EVENTS = LiveView(
    table=TableSpec(
        name="distinct_events",
        schema=schemas.EVENT,
        partitioning=partition_by_date("event_timestamp", "event_date"),
        sort_by=("user_id", "event_timestamp"),
    ),
    reads=schemas.EVENT,
    transform=distinct_events,
)
