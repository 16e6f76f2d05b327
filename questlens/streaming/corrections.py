"""Per-minute metrics that stay exact for arbitrarily late events, without streaming state.

Each minute's players and sessions are stored in a table partitioned by date and sorted by minute.
Every micro-batch appends its members, then recomputes the affected minutes from that table.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, timestamp_seconds

from questlens import schemas
from questlens.functions.times import MINUTE, period_index, utc_date
from questlens.operators.events import counted_events, event_schema
from questlens.operators.merges import sum_by_key, max_by_key
from questlens.operators.metrics import (
    COUNT_COLUMNS,
    DIMENSIONS,
    METRIC_KEY,
    member_count_aggregates,
    members,
)
from questlens.schemas import BIGINT, BOOLEAN, TEXT
from questlens.sources.tables import Partitioning, Table, TableSpec
from questlens.sources.warehouse import BY_WINDOW_DATE
from questlens.streaming.views import LiveView

# Up to this many affected minutes are pushed down as an IN filter, so the scan can skip the rest.
_MAX_NAMED_MINUTES = 2000

MINUTE_MEMBERS = TableSpec(
    name="minute_members",
    schema=schemas.build_schema(
        minute=BIGINT,
        **dict.fromkeys(DIMENSIONS, TEXT),
        is_player=BOOLEAN,
        member=TEXT,
        events=BIGINT,
    ),
    partitioning=Partitioning(
        "window_date", lambda: utc_date(timestamp_seconds(col("minute") * MINUTE))
    ),
    sort_by=("minute",),
    merge=sum_by_key(
        key=["minute", *DIMENSIONS, "is_player", "member"], measures=["events"]
    ),
)


def minute_members(events: DataFrame) -> DataFrame:
    """Return the player and session of each counted event, with its minute index."""
    minute = period_index("event_timestamp", MINUTE)
    members_df = members(counted_events(events)).withColumns(
        {"minute": minute, "events": lit(1)}
    )
    return members_df.select(MINUTE_MEMBERS.schema.names)


def recount_minutes(metrics: Table, new_members: DataFrame, label: str) -> DataFrame:
    """Append a batch's members and return recomputed metrics for the affected minutes."""
    members_table = Table(metrics.spark, MINUTE_MEMBERS, metrics.root)
    members_table.append_batch(new_members, label)
    affected_minutes = new_members.select("minute").distinct()
    members_df = members_table.read(members_table.partitions_of(affected_minutes))
    minute_literals = [
        str(minute) for (minute,) in affected_minutes.take(_MAX_NAMED_MINUTES + 1)
    ]
    if 0 < len(minute_literals) <= _MAX_NAMED_MINUTES:
        members_df = members_df.filter(f"minute IN ({', '.join(minute_literals)})")
    else:
        members_df = members_df.join(affected_minutes, "minute", "semi")
    start = col("minute") * MINUTE
    bounds = {"window_start": start, "window_end": start + MINUTE}
    counts = members_df.groupBy("minute", *DIMENSIONS).agg(*member_count_aggregates())
    return counts.withColumns(
        {name: timestamp_seconds(time) for name, time in bounds.items()}
    )


CORRECTED_METRICS = LiveView(
    table=TableSpec(
        name="corrected_metrics",
        schema=schemas.MINUTE_METRICS,
        partitioning=BY_WINDOW_DATE,
        sort_by=METRIC_KEY,
        # Counts never decrease, so the maximum is the latest value.
        merge=max_by_key(key=["window_end", *METRIC_KEY], by=COUNT_COLUMNS),
    ),
    reads=event_schema("session_id", "country"),
    transform=minute_members,
    before_batch=recount_minutes,
)
