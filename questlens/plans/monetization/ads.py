"""Ad-to-purchase attribution and an audit of ads shown to ad-free players."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    sequence,
    unix_micros,
    when,
)

from questlens.functions import rules
from questlens.functions.binding import once
from questlens.functions.json_text import may_contain
from questlens.functions.params import purchase_amount
from questlens.functions.times import MICROS_PER_SECOND, MINUTE, period_index
from questlens.operators.events import filter_valid_events
from questlens.operators.revenue import filter_item_purchases
from questlens.operators.skew import find_hot_keys, lookup_join, repeat_rows
from questlens.sources.datasets import read_events

AD_FREE_ITEM = "quiet_skies_pass"


def attribute_purchases(
    events: DataFrame, lookback_seconds: int = 30 * MINUTE
) -> DataFrame:
    """Return each purchase with the player's ad count and last ad time in the lookback window.

    To avoid a range join, time is bucketed into periods the length of the lookback. Each ad emits
    two rows: one in its own period when it enters the window, and one in the next when it expires.
    Running sums per player and period then give the number of ads in the window at any instant.
    """
    event_time = col("event_timestamp")
    is_ad = col("amount").isNull()
    carried = col("carried")
    timeline = (
        filter_valid_events(events)
        .filter(rules.has_event_name(rules.PURCHASE, rules.AD_IMPRESSION))
        .withColumn("amount", once(purchase_amount()))
        .filter(rules.has_event_name(rules.AD_IMPRESSION) | col("amount").isNotNull())
        .groupBy("user_id", event_time, "amount")
        .agg(count("*").alias("copies"))
        .withColumn("carried", explode(sequence(lit(0), is_ad.cast("long"))))
        .withColumns(
            {
                "period": period_index(event_time, lookback_seconds) + carried,
                "at": unix_micros(event_time)
                + carried * (lookback_seconds * MICROS_PER_SECOND + 1),
                "ads": when(is_ad, col("copies")).otherwise(0),
            }
        )
    )
    running_window = Window.partitionBy("user_id", "period").orderBy("at")
    period_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    initial_ads = F.sum(col("ads") * carried).over(period_window)
    delta = F.sum(when(carried == 1, -col("ads")).otherwise(col("ads"))).over(
        running_window
    )
    last_ad_at = greatest(
        F.max(when(is_ad, event_time)).over(running_window),
        F.max(when(carried == 1, event_time)).over(period_window),
    )
    attributed = (
        timeline.withColumns(
            {"ads_seen": initial_ads + delta, "last_ad_at": last_ad_at}
        )
        .filter(~is_ad)
        .select(
            "user_id",
            event_time.alias("purchased_at"),
            "amount",
            "ads_seen",
            when(col("ads_seen") > 0, col("last_ad_at")).alias("last_ad_at"),
            "copies",
        )
    )
    return repeat_rows(attributed, "copies")


def count_ads_shown_while_ad_free(
    events: DataFrame, item_id: str = AD_FREE_ITEM
) -> DataFrame:
    """Count players active and ads shown after buying `item_id`, per platform and version.

    Only the latest non-ad event matters, so non-ad events are aggregated before the join.
    """
    is_ad = rules.has_event_name(rules.AD_IMPRESSION)
    buyers = (
        filter_item_purchases(events.filter(may_contain("event_params", item_id)))
        .filter(col("item_id") == item_id)
        .groupBy("user_id")
        .agg(F.min("event_timestamp").alias("bought_at"))
    )
    activity = (
        filter_valid_events(events)
        .fillna("", ["game_version"])
        .withColumn("ad_at", when(is_ad, col("event_timestamp")))
        .groupBy("user_id", "platform", "game_version", "ad_at")
        .agg(F.max("event_timestamp").alias("latest_at"), count("ad_at").alias("ads"))
    )
    hot_keys = find_hot_keys(events.filter(is_ad), "user_id")
    return (
        lookup_join(activity, buyers, "user_id", hot=hot_keys)
        .filter(col("latest_at") > col("bought_at"))
        .groupBy("platform", "game_version", "user_id")
        .agg(F.sum("ads").alias("ads"))
        .groupBy("platform", "game_version")
        .agg(
            count("*").alias("ad_free_players"),
            count_if(col("ads") > 0).alias("affected_players"),
            F.sum("ads").alias("ads_shown"),
        )
    )


def ad_purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the last ad in the preceding 30 minutes."""
    return attribute_purchases(read_events(spark, data_dir))


def ads_after_ad_free_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the game versions that still show ads to players who paid to remove them."""
    return count_ads_shown_while_ad_free(read_events(spark, data_dir))
