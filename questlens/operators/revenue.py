"""Aggregate purchase events into revenue totals per player, country and platform."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from questlens import schemas
from questlens.functions import rules
from questlens.functions.binding import once
from questlens.functions.money import parse_amount_or_zero
from questlens.functions.params import param, params
from questlens.functions.times import format_time
from questlens.operators.events import filter_valid_events

REVENUE_KEY = ("country", "user_id", "platform")


def purchase_events(events: DataFrame) -> DataFrame:
    """Return valid 'purchase' events, regardless of their parameters."""
    return filter_valid_events(events).filter(rules.has_event_name(rules.PURCHASE))


def purchases(events: DataFrame) -> DataFrame:
    """Return purchase events that have a `value` parameter.

    Adds `revenue_usd` (the raw value), `amount` (the parsed monetary amount, 0 if unparseable) and
    `item_id`.
    """
    raw_value = col("_params.value")
    return (
        purchase_events(events)
        .withColumn("_params", once(params("value", "item_id")))
        .filter(raw_value.isNotNull())
        .select(
            *events.columns,
            raw_value.alias("revenue_usd"),
            parse_amount_or_zero(raw_value).alias("amount"),
            "_params.item_id",
        )
    )


def filter_item_purchases(events: DataFrame) -> DataFrame:
    """Return purchase events that have an `item_id`, regardless of their value."""
    purchases_df = purchase_events(events).withColumn("item_id", once(param("item_id")))
    return purchases_df.filter(col("item_id").isNotNull())


def purchase_records(events: DataFrame) -> DataFrame:
    """Format purchases for publishing."""
    return (
        purchases(events)
        .withColumn("event_timestamp", format_time("event_timestamp"))
        .select(*schemas.PURCHASE.names)
    )


def revenue_rows(records: DataFrame) -> DataFrame:
    """Convert each purchase record that has a `user_id` to a partial revenue total."""
    return (
        records.filter(rules.present("user_id"))
        .withColumns(
            {
                "total_revenue_usd": parse_amount_or_zero(col("revenue_usd")),
                "purchase_count": lit(1).cast("long"),
            }
        )
        .select(*schemas.REVENUE_TOTALS.names)
        .fillna("")
    )


def sum_revenue(rows: DataFrame) -> DataFrame:
    """Sum partial totals into one row per key.

    Uses the minimum non-empty username per key, so the result doesn't depend on row order.
    """
    username = F.min(when(rules.present("username"), col("username")))
    return (
        rows.groupBy(*REVENUE_KEY)
        .agg(
            coalesce(username, lit("")).alias("username"),
            F.sum("total_revenue_usd").alias("total_revenue_usd"),
            F.sum("purchase_count").alias("purchase_count"),
        )
        .select(*schemas.REVENUE_TOTALS.names)
    )
