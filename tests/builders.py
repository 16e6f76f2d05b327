"""Helpers for building test inputs and collecting results. All players and values are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from questlens import schemas
from questlens.sources.datasets import DATASETS

NOON = datetime(2026, 3, 16, 12, tzinfo=UTC)


def at(seconds=0.0, **timedelta_kwargs):
    """Return a timestamp offset from noon UTC on a fixed Monday."""
    return NOON + timedelta(seconds=seconds, **timedelta_kwargs)


def make_event(name="level_start", time=NOON, **fields):
    """Build a valid event with no arrival delay. `fields` overrides the defaults."""
    return {
        "event_timestamp": time,
        "user_id": "u1",
        "username": "ann",
        "session_id": "s1",
        "platform": "ios",
        "country": "US",
        "game_version": "1.0.0",
        "level": 1,
        "event_name": name,
        "device_model": "phone",
        "event_params": "{}",
        "arrived_at": time or NOON,
    } | fields


def purchase(value=4.99, time=NOON, item="gem", **fields):
    """Build a valid purchase event."""
    params = json.dumps({"item_id": item, "value": value, "currency": "USD"})
    return make_event("purchase", time, **{"event_params": params} | fields)


def wire_time(moment):
    """Format a timestamp as it appears in message payloads."""
    precision = "milliseconds" if moment.microsecond else "seconds"
    return moment.replace(tzinfo=None).isoformat(" ", precision)


def messages(records, partitions=1, first_offset=0):
    """Convert records to topic messages. Strings and None are used as raw payloads."""

    def to_message(index, record):
        payload, arrived_at = record, NOON
        if isinstance(record, dict):
            fields = dict(record)
            arrived_at = fields.pop("arrived_at", NOON)
            payload = json.dumps(fields, default=wire_time)
        return {
            "topic_offset": first_offset + index // partitions,
            "topic_partition": index % partitions,
            "arrived_at": arrived_at,
            "payload": payload,
        }

    return [to_message(index, record) for index, record in enumerate(records)]


def make_arrow_table(records, schema):
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def make_df(spark, records, schema=schemas.EVENT_HISTORY) -> DataFrame:
    """Create a DataFrame from records, using the event history schema by default."""
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def write_tables(data_dir: Path, **tables) -> str:
    """Write every dataset as Parquet and return the directory. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in DATASETS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_dicts(result: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC."""
    return result.toArrow().to_pylist()


def tuples(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = [
        tuple(row.values()) for row in collect_dicts(result.select(*columns or "*"))
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


class Inbox:
    """A streaming file source that tests feed one Parquet file at a time."""

    def __init__(self, spark, source_dir: Path, schema=schemas.MESSAGE):
        source_dir.mkdir(parents=True)
        self.folder, self.schema = source_dir, schema
        self.stream = spark.readStream.schema(schema).parquet(str(source_dir))

    def deliver(self, records):
        name = f"{len(list(self.folder.iterdir()))}.parquet"
        staging_path = self.folder / f".{name}"
        pq.write_table(make_arrow_table(records, self.schema), staging_path)
        staging_path.rename(self.folder / name)
