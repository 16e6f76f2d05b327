"""Revenue concentration, top spender activity and repeat purchase intervals."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    call_function,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    row_number,
    sequence,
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
from questlens.functions.times import utc_date
from questlens.operators.events import valid_events_with_date
from questlens.operators.ordered import with_preceding_sum
from questlens.operators.revenue import purchases
from questlens.sources.datasets import read_events
from questlens.workspace import materialize

# Totals have four decimal places, so a $10 bucket holds at most 100,000 distinct values.
_BUCKET_WIDTH_USD = 10


def _sum_spend_by_player(events: DataFrame) -> DataFrame:
    return (
        purchases(events)
        .groupBy("user_id")
        .agg(sum_as_wide_decimal("amount").alias("total"))
    )


def revenue_by_percentile(events: DataFrame) -> DataFrame:
    """Compute revenue per payer percentile, numbered from the highest spenders down.

    Players with equal totals are interchangeable, so they are not ranked individually. Each
    distinct total covers a range of ranks, which is split across the percentiles it overlaps.
    """
    total, num_ahead, num_tied, num_payers = map(
        col, ("total", "ahead", "tied", "everyone")
    )
    totals = materialize(
        _sum_spend_by_player(events).groupBy(total).agg(count("*").alias("tied")),
        "spending-totals",
    )
    ranked = with_preceding_sum(
        totals,
        [],
        -total,
        floor(-total / _BUCKET_WIDTH_USD),
        value="tied",
        name="ahead",
    ).withColumn("everyone", totals.select(F.sum(num_tied)).scalar())

    def rank_to_percentile(rank: Column) -> Column:
        return call_function("div", 100 * rank + num_payers - 1, num_payers).cast("int")

    def percentile_to_max_rank(percentile: Column) -> Column:
        return call_function("div", percentile * num_payers, lit(100))

    percentile = col("top_percent")
    percentile_range = sequence(
        rank_to_percentile(num_ahead + 1), rank_to_percentile(num_ahead + num_tied)
    )
    overlap = least(
        num_ahead + num_tied, percentile_to_max_rank(percentile)
    ) - greatest(num_ahead, percentile_to_max_rank(percentile - 1))
    percentiles = (
        ranked.withColumn("top_percent", explode(percentile_range))
        .withColumn("players", overlap)
        .filter(col("players") > 0)
        .groupBy(percentile)
        .agg(
            F.sum("players").alias("players"),
            sum_as_wide_decimal(total * col("players")).alias("revenue"),
            F.min(total).alias("min_revenue"),
        )
    )
    # These two unpartitioned windows are safe because they run over at most 100 rows.
    running_revenue = F.sum("revenue").over(Window.orderBy(percentile))
    total_revenue = F.sum("revenue").over(Window.partitionBy())
    money_columns = {name: as_money(col(name)) for name in ("revenue", "min_revenue")}
    return percentiles.withColumn(
        "cumulative_share", safe_divide(running_revenue, total_revenue)
    ).withColumns(money_columns)


def build_top_spender_timelines(events: DataFrame, size: int = 10) -> DataFrame:
    """Return daily activity and cumulative spend for the top `size` spenders."""
    rank_order = [desc("total"), asc("user_id")]
    top_spenders = (
        _sum_spend_by_player(events)
        .orderBy(*rank_order)
        .limit(size)
        .withColumn("spender_rank", row_number().over(Window.orderBy(*rank_order)))
    )
    session_id = when(rules.present("session_id"), col("session_id"))
    running_revenue = F.sum("revenue").over(
        Window.partitionBy("user_id").orderBy("event_date")
    )
    daily_activity = (
        valid_events_with_date(events)
        .join(broadcast(top_spenders), "user_id")
        .groupBy("spender_rank", "user_id", "event_date")
        .agg(
            count("*").alias("events"),
            count_distinct(session_id).alias("sessions"),
            sum_as_wide_decimal(purchase_amount()).alias("revenue"),
        )
    )
    timelines = daily_activity.withColumn("running_revenue", as_money(running_revenue))
    return timelines.withColumn("revenue", as_money(col("revenue")))


def days_between_purchases(events: DataFrame) -> DataFrame:
    """Compute the distribution of gaps between a player's successive purchase dates.

    `gap_days` is null for a first purchase date. `revenue` is the spend on the later date.
    """
    previous_date = lag("event_date").over(
        Window.partitionBy("user_id").orderBy("event_date")
    )
    return (
        purchases(events)
        .groupBy("user_id", utc_date("event_timestamp").alias("event_date"))
        .agg(F.sum("amount").alias("revenue"))
        .withColumn("gap_days", datediff("event_date", previous_date))
        .groupBy("gap_days")
        .agg(
            count("*").alias("buying_days"),
            count_distinct("user_id").alias("payers"),
            sum_money("revenue").alias("revenue"),
        )
    )


def spender_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each payer percentile's contribution to total revenue."""
    return revenue_by_percentile(read_events(spark, data_dir))


def top_spender_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily activity for the top ten spenders on the leaderboard."""
    return build_top_spender_timelines(read_events(spark, data_dir))


def repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the days between repeat purchases, to help time offers."""
    return days_between_purchases(read_events(spark, data_dir))
