"""Live leaderboard of each day's top ten spenders.

Daily totals are stored for all players, because a refund can drop a leader from the top ten and
promote any other player. To avoid reading those totals on most batches, the stored leaderboard
also tracks candidates below the top ten, plus a row with a null `user_id` that holds an upper
bound on any untracked player's revenue. Each batch updates the candidates incrementally, and a
date is fully re-ranked only when that bound reaches the top ten.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    desc,
    greatest,
    lit,
    row_number,
    when,
)

from questlens import schemas
from questlens.functions import rules
from questlens.functions.money import parse_amount_or_zero, as_money
from questlens.functions.times import utc_date
from questlens.operators.merges import sum_by_key, total_as_money
from questlens.schemas import BIGINT, DATE, INT, MONEY_TOTAL, TEXT
from questlens.sources.tables import Partitioning, Table, TableSpec
from questlens.streaming import routes
from questlens.streaming.views import LiveView

LEADERBOARD_SIZE = 10

# Affects how often a date is re-ranked, never the result. Spark's top-k pushdown limit is 1,000.
_CONTENDERS = 999


def _select_top_spenders(contenders: DataFrame) -> DataFrame:
    top_spenders = contenders.filter(col("place") <= LEADERBOARD_SIZE)
    return top_spenders.withColumn("revenue", as_money(col("revenue")))


DAILY_LEADERBOARD = TableSpec(
    name="daily_board",
    schema=schemas.build_schema(
        event_date=DATE, place=INT, user_id=TEXT, revenue=MONEY_TOTAL, purchases=BIGINT
    ),
    partitioning=Partitioning("event_date"),
    sort_by=("place",),
    present=_select_top_spenders,
)


def daily_spending(records: DataFrame) -> DataFrame:
    """Map each purchase with a user ID and timestamp to an increment of the user's daily total."""
    return records.filter(
        rules.present("user_id") & col("event_timestamp").isNotNull()
    ).select(
        utc_date("event_timestamp").alias("event_date"),
        "user_id",
        parse_amount_or_zero(col("revenue_usd")).alias("revenue"),
        lit(1).alias("purchases"),
    )


def refresh_board(totals: Table, spending: DataFrame, label: str) -> None:
    """Update the leaderboard with a batch of `spending` already written to `totals`."""
    leaderboard = Table(totals.spark, DAILY_LEADERBOARD, totals.root)
    leaderboard.create()
    if leaderboard.holds(label) or not (dates := leaderboard.partitions_of(spending)):
        return
    updated = _rank_candidates(_add_spending(leaderboard.read_stored(dates), spending))
    filled_ranks = count_if(col("place") <= LEADERBOARD_SIZE)
    has_untracked = bool_or(col("user_id").isNull())
    rerank_flags = updated.groupBy("event_date").agg(
        (has_untracked & (filled_ranks < LEADERBOARD_SIZE)).alias("open")
    )
    if rerank_dates := leaderboard.partitions_of(rerank_flags.filter("open")):
        reranked = _rank_candidates(
            totals.read_stored(rerank_dates).withColumn("exact", lit(True))
        )
        updated = updated.filter(~col("event_date").isin(rerank_dates)).unionByName(
            reranked
        )
    leaderboard.replace_partitions(updated, label)


def _add_spending(contenders: DataFrame, spending: DataFrame) -> DataFrame:
    """Return updated `revenue` for players in either input. It is an upper bound unless `exact`."""
    is_player = col("user_id").isNotNull()
    upper_bounds = contenders.filter(~is_player).select(
        "event_date", col("revenue").alias("bound")
    )
    is_exact = col("listed") | col("bound").isNull()
    max_prior_revenue = when(
        ~is_exact & is_player, greatest("bound", lit(0))
    ).otherwise(0)
    return (
        contenders.withColumn("listed", is_player)
        .unionByName(
            spending.withColumn("listed", lit(False)), allowMissingColumns=True
        )
        .groupBy("event_date", "user_id")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("purchases").alias("purchases"),
            bool_or("listed").alias("listed"),
        )
        .join(upper_bounds, "event_date", "left")
        .withColumns({"exact": is_exact, "revenue": col("revenue") + max_prior_revenue})
    )


def _rank_candidates(totals: DataFrame) -> DataFrame:
    """Rank each date's candidates and compute an upper bound on any other player's revenue.

    A rank held by an upper bound rather than an exact total is left empty.
    """
    order = (desc("revenue"), "exact", "user_id")
    rank = row_number().over(Window.partitionBy("event_date").orderBy(*order))
    is_tracked = col("exact") & (col("place") <= _CONTENDERS)
    entry_cols = [
        when(is_tracked, col(name)).alias(name)
        for name in ("place", "user_id", "purchases")
    ]
    # Spark applies this top-k limit within each task before shuffling by date.
    top_ranked = totals.withColumn("place", rank).filter(
        col("place") <= _CONTENDERS + 1
    )
    return top_ranked.groupBy("event_date", *entry_cols).agg(
        F.max("revenue").alias("revenue")
    )


DAILY_SPENDING = LiveView(
    table=TableSpec(
        name="daily_spending",
        schema=schemas.build_schema(
            event_date=DATE, user_id=TEXT, revenue=MONEY_TOTAL, purchases=BIGINT
        ),
        partitioning=Partitioning("event_date"),
        sort_by=("user_id",),
        merge=sum_by_key(
            key=["event_date", "user_id"], measures=["revenue", "purchases"]
        ),
        present=total_as_money("revenue"),
    ),
    reads=schemas.select_fields(
        schemas.PURCHASE, ["event_timestamp", "user_id", "revenue_usd"]
    ),
    transform=daily_spending,
    topic=routes.PLAYER_REVENUE.topic,
    after_batch=refresh_board,
)
