"""Purge banned accounts and their contribution to metrics from the stored tables.

Only affected partitions are rewritten, and each table is updated atomically. The purge is
idempotent: an interrupted run can be retried, and a run with nothing to remove writes nothing.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, max_by, struct

from questlens.functions.times import MINUTE, floor_time, utc_date
from questlens.operators.events import counted_events
from questlens.operators.metrics import (
    COUNT_COLUMNS,
    DIMENSIONS,
    compute_window_metrics,
)
from questlens.plans.maintenance import backfill
from questlens.sources.datasets import read_dataset, read_events
from questlens.sources.tables import Table
from questlens.sources.warehouse import Warehouse
from questlens.workspace import materialize, resolve_output_folders


def get_banned_accounts(reviews: DataFrame) -> DataFrame:
    """Return the `user_id` of each account whose latest conclusive verdict is 'bot'."""
    return (
        reviews.filter(col("verdict").isin("bot", "human"))
        .groupBy("user_id")
        .agg(max_by("verdict", "review_id").alias("verdict"))
        .filter(col("verdict") == "bot")
        .select("user_id")
    )


def purge_accounts(tables: Warehouse, events: DataFrame, accounts: DataFrame) -> None:
    """Remove `accounts` from the raw and revenue tables, and restate their minute metrics.

    Metrics are recomputed from the history in `events`, because the raw table excludes unnamed
    events and doesn't distinguish a null country or session from an empty one.
    """
    accounts = materialize(accounts.select("user_id"), "accounts")
    for table in (tables.raw_events, tables.player_revenue):
        affected_partitions = table.partitions_of(
            table.read_stored().join(accounts, "user_id", "semi")
        )
        table.rewrite(
            affected_partitions, lambda df: df.join(accounts, "user_id", "anti")
        )
    _restate_metrics(tables.session_metrics, events, accounts)


def _restate_metrics(table: Table, events: DataFrame, accounts: DataFrame) -> None:
    def with_join_key(df: DataFrame, time_col: str = "window_start") -> DataFrame:
        """Add a struct join key, which is null-safe because null fields compare as equal."""
        return df.withColumn(
            "key", struct(floor_time(time_col, MINUTE).alias("at"), *DIMENSIONS)
        )

    keyed_events = with_join_key(counted_events(events), "event_timestamp")
    affected_keys = (
        keyed_events.join(accounts, "user_id", "semi").select("key").distinct()
    )
    affected_keys = materialize(affected_keys, "touched-metrics")
    retained_events = keyed_events.join(affected_keys, "key", "semi").join(
        accounts, "user_id", "anti"
    )
    recomputed = with_join_key(compute_window_metrics(retained_events)).select(
        "key", array(*COUNT_COLUMNS).alias("restated")
    )
    changes = (
        with_join_key(table.read_stored())
        .join(affected_keys.join(recomputed, "key", "left"), "key")
        .filter(~col("restated").eqNullSafe(array(*COUNT_COLUMNS)))
    )
    changes = materialize(
        changes.select("key", "window_start", "restated"), "restated-metrics"
    )

    def apply_changes(df: DataFrame) -> DataFrame:
        flagged_changes = changes.select(
            "key", "restated", col("restated").isNull().alias("emptied")
        )
        counts = {
            name: coalesce(col("restated")[i], name)
            for i, name in enumerate(COUNT_COLUMNS)
        }
        joined = with_join_key(df).join(flagged_changes, "key", "left")
        return joined.filter(~col("emptied").eqNullSafe(True)).withColumns(counts)

    table.rewrite(table.partitions_of(changes), apply_changes)


def _compute_table_counts(tables: Warehouse) -> DataFrame:
    """Return each table's current row, event and summed user counts, by date or country."""

    def count_by_label(
        table: Table, label: Column, event_count: Column, user_count: Column
    ) -> DataFrame:
        group_cols = (
            lit(table.spec.name).alias("table_name"),
            label.cast("string").alias("label"),
        )
        return (
            table.read()
            .groupBy(*group_cols)
            .agg(count("*"), F.sum(event_count), F.sum(user_count))
        )

    one = lit(1)
    metrics_table = tables.session_metrics
    counts = [
        count_by_label(tables.raw_events, col("event_date"), one, one),
        count_by_label(
            metrics_table,
            utc_date("window_start"),
            col("event_count"),
            col("unique_users"),
        ),
        count_by_label(
            tables.player_revenue, col("country"), col("purchase_count"), one
        ),
    ]
    return reduce(DataFrame.union, counts)


def purge_banned_accounts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Purge accounts that moderators marked as bots, and return table counts before and after.

    Tables that don't exist under `output` are first backfilled from the event history.
    """
    tables = Warehouse(spark, resolve_output_folders(spark, output).tables)
    events = read_events(spark, data_dir)
    for table, rebuild in (
        (tables.raw_events, backfill.rebuild_raw_events),
        (tables.session_metrics, backfill.rebuild_session_metrics),
        (tables.player_revenue, backfill.rebuild_player_revenue),
    ):
        if not table.has_been_written():
            rebuild(events, table)

    join_keys = ["table_name", "label"]
    counts_before = _compute_table_counts(tables).toDF(
        *join_keys, "rows_before", "events_before", "users_before"
    )
    counts_before = materialize(counts_before, "inventory")
    reviews = read_dataset(spark, data_dir, "account_reviews")
    purge_accounts(tables, events, get_banned_accounts(reviews))
    counts_after = _compute_table_counts(tables).toDF(
        *join_keys, "rows_after", "events_after", "summed_users_after"
    )
    count_cols = (
        "rows_before",
        "rows_after",
        "events_before",
        "events_after",
        "summed_users_after",
    )
    return (
        counts_before.join(counts_after, join_keys, "left")
        .select(*join_keys, *count_cols)
        .fillna(0)
    )
