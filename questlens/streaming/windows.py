"""Windowed streaming aggregations: approximate metrics, revenue and reject rates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_estimate,
    lit,
    window,
)

from questlens import schemas
from questlens.functions import rules
from questlens.functions.money import safe_divide
from questlens.functions.sketches import distinct_sketch
from questlens.operators.events import counted_events, event_schema
from questlens.operators.merges import sum_by_key, max_by_key, total_as_money
from questlens.operators.metrics import WATERMARK_DELAY, DIMENSIONS, METRIC_KEY
from questlens.operators.revenue import purchases
from questlens.schemas import BIGINT, BOOLEAN, DOUBLE, MONEY_TOTAL, TEXT, TIMESTAMP
from questlens.sources.tables import TableSpec
from questlens.sources.warehouse import BY_WINDOW_DATE
from questlens.streaming.increments import compute_window_increments
from questlens.streaming.views import ALLOWED_LATENESS, LiveView

# About 5% of messages are invalid in normal operation; alert above twice that rate.
ALERT_THRESHOLD_PERCENT = 10


def estimated_metrics(events: DataFrame) -> DataFrame:
    """Aggregate closed minutes with approximate distinct counts, using one small state row per group."""
    return (
        counted_events(events)
        .withWatermark("event_timestamp", WATERMARK_DELAY)
        .groupBy(window("event_timestamp", "1 minute"), *DIMENSIONS)
        .agg(
            count("*").alias("event_count"),
            hll_sketch_estimate(distinct_sketch("user_id")).alias("approx_users"),
            hll_sketch_estimate(distinct_sketch("session_id")).alias("approx_sessions"),
        )
        .withColumn("window_start", col("window.start"))
    )


def sliding_revenue(
    events: DataFrame, allowed_lateness: str = ALLOWED_LATENESS
) -> DataFrame:
    """Return each batch's revenue increments for 15-minute windows that slide every 5 minutes."""
    return compute_window_increments(
        purchases(events).withWatermark("event_timestamp", allowed_lateness),
        window("event_timestamp", "15 minutes", "5 minutes"),
        ["platform"],
        sums={"purchases": lit(1), "revenue": col("amount")},
        distinct={"payers": "user_id"},
    )


def reject_rates(
    events: DataFrame, allowed_lateness: str = ALLOWED_LATENESS
) -> DataFrame:
    """Compute the running fraction of invalid messages per 5-minute arrival-time window."""
    is_invalid = ~coalesce(rules.is_valid(), lit(False))
    return (
        events.withWatermark("arrived_at", allowed_lateness)
        .groupBy(window("arrived_at", "5 minutes"))
        .agg(count("*").alias("messages"), count_if(is_invalid).alias("bad_messages"))
        .withColumns(
            {
                "window_start": col("window.start"),
                "bad_share": safe_divide("bad_messages", "messages"),
                "alert": col("bad_messages") * 100
                > col("messages") * ALERT_THRESHOLD_PERCENT,
            }
        )
    )


ESTIMATED_METRICS = LiveView(
    table=TableSpec(
        name="estimated_metrics",
        schema=schemas.extend(
            schemas.select_fields(schemas.MINUTE_METRICS, [*METRIC_KEY, "event_count"]),
            approx_users=BIGINT,
            approx_sessions=BIGINT,
        ),
        partitioning=BY_WINDOW_DATE,
        sort_by=METRIC_KEY,
    ),
    reads=event_schema("session_id", "country"),
    transform=estimated_metrics,
    trusts_clocks=True,
)

SLIDING_REVENUE = LiveView(
    table=TableSpec(
        name="sliding_revenue",
        schema=schemas.build_schema(
            window_start=TIMESTAMP,
            window_end=TIMESTAMP,
            platform=TEXT,
            purchases=BIGINT,
            revenue=MONEY_TOTAL,
            payers=BIGINT,
        ),
        partitioning=BY_WINDOW_DATE,
        sort_by=("window_start", "platform"),
        merge=sum_by_key(
            key=["window_start", "window_end", "platform"],
            measures=["purchases", "revenue", "payers"],
        ),
        present=total_as_money("revenue"),
    ),
    reads=event_schema("event_params"),
    only_named=rules.PURCHASE,
    transform=sliding_revenue,
    trusts_clocks=True,
    mode="update",
)

REJECT_RATES = LiveView(
    table=TableSpec(
        name="reject_rates",
        schema=schemas.build_schema(
            window_start=TIMESTAMP,
            messages=BIGINT,
            bad_messages=BIGINT,
            bad_share=DOUBLE,
            alert=BOOLEAN,
        ),
        partitioning=BY_WINDOW_DATE,
        sort_by=("window_start",),
        merge=max_by_key(
            key=["window_start"], by=["messages", "bad_messages", "bad_share", "alert"]
        ),
    ),
    reads=event_schema(),
    transform=reject_rates,
    mode="update",
)
