"""Approximate distinct player counts across periods and platforms, using mergeable sketches."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    unix_date,
)

from questlens import schemas
from questlens.functions.sketches import distinct_sketch
from questlens.functions.times import week_start
from questlens.operators.events import valid_events_with_date
from questlens.sources.datasets import read_events
from questlens.sources.tables import Partitioning, Table, TableSpec
from questlens.workspace import resolve_output_folders

AUDIENCE_SKETCHES = TableSpec(
    name="audience_sketches",
    schema=schemas.build_schema(
        event_date=schemas.DATE, country=schemas.TEXT, players=schemas.BINARY
    ),
    partitioning=Partitioning("event_date"),
    sort_by=("country",),
    merge=lambda df: df.groupBy("event_date", "country").agg(
        hll_union_agg("players").alias("players")
    ),
)

# A theta sketch of 2^14 entries is exact below that size and has a standard error of 0.8% above.
_THETA_LG_NOM_ENTRIES = 14


def build_daily_sketches(events: DataFrame) -> DataFrame:
    """Build an HLL sketch of `players` per date and country; a null country becomes ''."""
    return (
        valid_events_with_date(events)
        .fillna("", ["country"])
        .groupBy("event_date", "country")
        .agg(distinct_sketch("user_id").alias("players"))
    )


def estimate_rolling_audience(sketches: DataFrame) -> DataFrame:
    """Estimate rolling 1-, 7- and 28-day active players per country from the daily sketches."""
    country_window = Window.partitionBy("country").orderBy(unix_date("event_date"))

    def estimate_players(days: int) -> Column:
        rolling_window = country_window.rangeBetween(1 - days, Window.currentRow)
        return hll_sketch_estimate(hll_union_agg("players").over(rolling_window))

    return sketches.select(
        "event_date",
        "country",
        estimate_players(1).alias("approx_dau"),
        estimate_players(7).alias("approx_wau"),
        estimate_players(28).alias("approx_mau"),
    )


def estimate_weekly_platform_overlap(events: DataFrame) -> DataFrame:
    """Estimate the weekly union and intersection of players for each pair of active platforms.

    The self-join uses one sketch per week and platform instead of player-level rows.
    """
    weekly_sketches = (
        valid_events_with_date(events)
        .groupBy(week_start("event_date").alias("week_start"), "platform")
        .agg(theta_sketch_agg("user_id", _THETA_LG_NOM_ENTRIES))
    )
    union_size = theta_sketch_estimate(
        theta_union("players_a", "players_b", _THETA_LG_NOM_ENTRIES)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("players_a", "players_b")
    )
    return (
        weekly_sketches.toDF("week_start", "platform_a", "players_a")
        .join(
            weekly_sketches.toDF("week_start", "platform_b", "players_b"), "week_start"
        )
        .filter(col("platform_a") < col("platform_b"))
        .select(
            "week_start",
            "platform_a",
            "platform_b",
            union_size.alias("approx_either"),
            least(intersection_size, union_size).alias("approx_both"),
        )
    )


def approx_rolling_active_players(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store daily audience sketches and estimate 1-, 7- and 28-day active players from them.

    Rerunning with the same `output` merges into the stored sketches, including those of existing
    dates. Adding the same players again is idempotent.
    """
    table = Table(
        spark, AUDIENCE_SKETCHES, resolve_output_folders(spark, output).tables
    )
    table.append(build_daily_sketches(read_events(spark, data_dir)))
    return estimate_rolling_audience(table.read())


def approx_platform_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the weekly player overlap for each pair of platforms."""
    return estimate_weekly_platform_overlap(read_events(spark, data_dir))
