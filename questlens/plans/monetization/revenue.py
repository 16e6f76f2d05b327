"""Revenue by day, segment and cohort, and the purchase funnel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    grouping_id,
    inline,
    lit,
    struct,
    when,
)

from questlens.functions import rules
from questlens.functions.money import (
    as_money,
    safe_divide,
    sum_money,
    sum_as_wide_decimal,
)
from questlens.functions.params import purchase_amount
from questlens.functions.times import utc_date, week_start
from questlens.operators.calendar import global_max_date, first_active_date
from questlens.operators.events import valid_events_with_date
from questlens.operators.revenue import purchases
from questlens.operators.sequences import compute_funnel_progress
from questlens.sources.datasets import read_events

LTV_HORIZON_DAYS = (1, 7, 14, 28)

# Maps each funnel step's output column to the event that completes the step.
FUNNEL_STEPS = {
    "sessions": rules.SESSION_START,
    "started_level": rules.LEVEL_START,
    "completed_level": rules.LEVEL_COMPLETE,
    "purchased": rules.PURCHASE,
}


def _aggregate_daily_player_spend(events: DataFrame, *extra_keys: str) -> DataFrame:
    return (
        valid_events_with_date(events)
        .withColumn("amount", purchase_amount())
        .groupBy("user_id", "event_date", *extra_keys)
        .agg(
            count("amount").alias("purchases"),
            sum_as_wide_decimal("amount").alias("revenue"),
        )
    )


def revenue_per_day(events: DataFrame) -> DataFrame:
    """Compute revenue, payer share, ARPDAU and ARPPU by date and platform."""
    return (
        _aggregate_daily_player_spend(events, "platform")
        .groupBy("event_date", "platform")
        .agg(
            count("*").alias("active_players"),
            count_if(col("purchases") > 0).alias("payers"),
            F.sum("purchases").alias("purchases"),
            sum_as_wide_decimal("revenue").alias("revenue"),
        )
        .withColumns(
            {
                "payer_share": safe_divide("payers", "active_players"),
                "revenue_per_player": safe_divide("revenue", "active_players"),
                "revenue_per_payer": safe_divide("revenue", "payers"),
                "revenue": as_money(col("revenue")),
            }
        )
    )


def build_revenue_cube(
    events: DataFrame,
    dimensions: Sequence[str] = ("country", "platform", "game_version"),
) -> DataFrame:
    """Aggregate purchases, revenue and exact payer counts for every subset of `dimensions`.

    `rolled_up` is a bitmask of the rolled-up dimensions, with the last dimension in the lowest bit.
    Purchases are pre-aggregated per player so the cube expands fewer rows.
    """
    return (
        purchases(events)
        .fillna("", list(dimensions))
        .groupBy(*dimensions, "user_id")
        .agg(count("*").alias("purchases"), F.sum("amount").alias("revenue"))
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("purchases").alias("purchases"),
            sum_money("revenue").alias("revenue"),
            count_distinct("user_id").alias("payers"),
        )
        .select("rolled_up", *dimensions, "purchases", "revenue", "payers")
    )


def compute_cohort_ltv(
    events: DataFrame, horizons: Sequence[int] = LTV_HORIZON_DAYS
) -> DataFrame:
    """Compute cumulative payers and revenue for each weekly cohort at each horizon, in days.

    A player is included in a horizon only if the event history covers it in full for that player.
    """
    age = datediff("event_date", "first_date")
    players = (
        _aggregate_daily_player_spend(events)
        .withColumn("first_date", first_active_date())
        .groupBy("user_id", "first_date")
        .agg(
            F.max("event_date").alias("last_date"),
            F.min(when(col("purchases") > 0, age)).alias("first_purchase_age"),
            *[
                F.sum(when(age < days, col("revenue"))).alias(f"in_{days}")
                for days in horizons
            ],
        )
    )

    def aggregate_horizon(days: int) -> Column:
        return struct(
            lit(days).alias("horizon_days"),
            count("*").alias("players"),
            count_if(col("first_purchase_age") < days).alias("payers"),
            sum_as_wide_decimal(f"in_{days}").alias("revenue"),
        )

    horizon_metrics = array(*map(aggregate_horizon, horizons))
    return (
        players.groupBy("first_date")
        .agg(F.max("last_date").alias("last_date"), horizon_metrics.alias("periods"))
        .withColumn("last_date", global_max_date("last_date"))
        .select("*", inline("periods"))
        .filter(datediff("last_date", "first_date") + 1 >= col("horizon_days"))
        .groupBy(week_start("first_date").alias("cohort_week"), "horizon_days")
        .agg(
            F.sum("players").alias("players"),
            F.sum("payers").alias("payers"),
            sum_as_wide_decimal("revenue").alias("revenue"),
        )
        .withColumn("value_per_player", safe_divide("revenue", "players"))
        .withColumn("revenue", as_money(col("revenue")))
    )


def compute_daily_funnel(events: DataFrame) -> DataFrame:
    """Count the sessions that reach each purchase funnel step, by session start date."""
    step_counts = [
        count_if(col("steps_taken") > step_index).alias(name)
        for step_index, name in enumerate(FUNNEL_STEPS)
    ]
    return (
        compute_funnel_progress(events, list(FUNNEL_STEPS.values()))
        .groupBy(utc_date("entered_at").alias("event_date"))
        .agg(*step_counts)
        .withColumn("conversion", safe_divide("purchased", "sessions"))
    )


def daily_monetization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily revenue and payer metrics for each platform."""
    return revenue_per_day(read_events(spark, data_dir))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue by country, platform and game version, with all subtotals."""
    return build_revenue_cube(read_events(spark, data_dir))


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each weekly cohort's lifetime value after 1, 7, 14 and 28 days."""
    return compute_cohort_ltv(read_events(spark, data_dir))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily funnel: session start, level start, level completion and purchase."""
    return compute_daily_funnel(read_events(spark, data_dir))
