"""The four warehouse tables written by streaming jobs and read by reports, plus event history."""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from questlens import schemas
from questlens.operators.merges import total_as_money
from questlens.operators.metrics import METRIC_KEY, VERSION_SCHEMA, latest_metrics
from questlens.operators.revenue import sum_revenue
from questlens.schemas import BIGINT, DATE, INT, MONEY_TOTAL, TEXT, TIMESTAMP
from questlens.sources.tables import (
    Partitioning,
    Table,
    TableSpec,
    partition_by_code,
    partition_by_date,
)

BY_WINDOW_DATE = partition_by_date("window_start", "window_date")

RAW_EVENTS = TableSpec(
    name="raw_events",
    schema=schemas.build_schema(
        event_timestamp=TIMESTAMP,
        event_date=DATE,
        event_name=TEXT,
        user_id=TEXT,
        username=TEXT,
        session_id=TEXT,
        platform=TEXT,
        country=TEXT,
        game_version=TEXT,
        level=INT,
        device_model=TEXT,
        event_params=TEXT,
    ),
    partitioning=Partitioning("event_date"),
    sort_by=("event_name", "user_id", "event_timestamp"),
)

SESSION_METRICS = TableSpec(
    name="session_metrics",
    schema=schemas.extend(schemas.MINUTE_METRICS, version=VERSION_SCHEMA),
    partitioning=BY_WINDOW_DATE,
    sort_by=METRIC_KEY,
    merge=latest_metrics,
    present=lambda df: df.drop("version"),
)

PLAYER_REVENUE = TableSpec(
    name="player_revenue",
    schema=schemas.extend(schemas.REVENUE_TOTALS, total_revenue_usd=MONEY_TOTAL),
    partitioning=partition_by_code("country", "country_code", "[A-Z]{2}"),
    sort_by=("user_id", "platform"),
    merge=sum_revenue,
    present=total_as_money("total_revenue_usd"),
)

DEAD_LETTER_EVENTS = TableSpec(
    name="dead_letter_events",
    schema=schemas.build_schema(
        received_at=TIMESTAMP,
        received_date=DATE,
        raw_payload=TEXT,
        error_reason=TEXT,
        kafka_offset=BIGINT,
        kafka_partition=INT,
    ),
    partitioning=Partitioning("received_date"),
    sort_by=("received_at",),
)

EVENT_HISTORY = TableSpec(
    name="event_history",
    schema=schemas.EVENT_HISTORY,
    partitioning=partition_by_date("arrived_at", "arrival_date"),
    sort_by=("event_name", "user_id", "event_timestamp"),
)


class Warehouse:
    """The four warehouse tables under a common root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.raw_events = Table(spark, RAW_EVENTS, root)
        self.session_metrics = Table(spark, SESSION_METRICS, root)
        self.player_revenue = Table(spark, PLAYER_REVENUE, root)
        self.dead_letter_events = Table(spark, DEAD_LETTER_EVENTS, root)

    def __iter__(self) -> Iterator[Table]:
        return iter(
            (
                self.raw_events,
                self.session_metrics,
                self.player_revenue,
                self.dead_letter_events,
            )
        )

    def create(self) -> "Warehouse":
        """Create any tables that don't exist yet."""
        for table in self:
            table.create()
        return self

    def event_counts(self) -> DataFrame:
        """Count the source messages represented in each table."""
        weights = {
            self.raw_events: lit(1),
            self.session_metrics: col("event_count"),
            self.player_revenue: col("purchase_count"),
            self.dead_letter_events: lit(1),
        }
        counts = [
            table.read().agg(
                lit(table.spec.name).alias("table_name"),
                coalesce(F.sum(weight), lit(0)).alias("events"),
            )
            for table, weight in weights.items()
        ]
        return reduce(DataFrame.unionByName, counts)
