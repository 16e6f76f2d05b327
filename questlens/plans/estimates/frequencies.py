"""Single-pass estimates of event arrival lag and heavy-hitter accounts."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
)

from questlens.functions.times import millis_between, utc_date
from questlens.operators.events import filter_valid_events
from questlens.sources.datasets import read_events

_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 2000

# The count error is at most 3.5 / _MAX_TRACKED_PLAYERS of all events, which is under 0.06%.
_MAX_TRACKED_PLAYERS = 6144

# Per-task sketches are first merged into this many groups, so no single task receives them all.
_MERGE_GROUPS = 256


def estimate_lag_quantiles(events: DataFrame) -> DataFrame:
    """Estimate quantiles and the maximum of lag (arrival - event time) per date and platform."""
    lag = millis_between("event_timestamp", "arrived_at")
    quantiles = percentile_approx(lag, list(_QUANTILES.values()), _QUANTILE_ACCURACY)
    return (
        filter_valid_events(events)
        .groupBy(utc_date("arrived_at").alias("arrival_date"), "platform")
        .agg(
            count("*").alias("events"),
            *[quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)],
            F.max(lag).alias("max_lag_ms"),
        )
    )


def find_heavy_hitters(events: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find accounts with at least `min_share` of the valid events, without shuffling by player.

    A frequent-items sketch never underestimates a tracked account, so there are no false negatives.
    Accounts below the threshold by less than the sketch's error may appear as false positives.
    """
    max_tracked = lit(_MAX_TRACKED_PLAYERS)
    top_k = lit(min(_MAX_TRACKED_PLAYERS, math.ceil(2 / min_share)))
    return (
        filter_valid_events(events)
        .select(
            "user_id", pmod(spark_partition_id(), _MERGE_GROUPS).alias("merge_group")
        )
        .groupBy("merge_group")
        .agg(
            call_function("approx_top_k_accumulate", "user_id", max_tracked).alias(
                "sketch"
            ),
            count("*").alias("events"),
        )
        # Group by a constant: unlike a global aggregate, it is not evaluated on empty input.
        .groupBy(lit("everything"))
        .agg(
            call_function("approx_top_k_combine", "sketch", max_tracked).alias(
                "sketch"
            ),
            F.sum("events").alias("total_events"),
        )
        .select(
            inline(call_function("approx_top_k_estimate", "sketch", top_k)),
            "total_events",
        )
        .toDF("user_id", "approx_events", "total_events")
        .filter(col("approx_events") / col("total_events") >= min_share)
    )


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long events take to arrive."""
    return estimate_lag_quantiles(read_events(spark, data_dir))


def approx_heavy_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts with an outsized share of events, such as guest accounts and test rigs."""
    return find_heavy_hitters(read_events(spark, data_dir))
