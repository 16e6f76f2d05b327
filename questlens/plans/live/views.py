"""Each query streams an input table through one live view and returns the view's table."""

from pyspark.sql import DataFrame, SparkSession

from questlens.sources.datasets import CAPTURED_TOPICS, read_dataset, stream_dataset
from questlens.sources.replay import compute_delivery_cutoffs, replay
from questlens.sources.tables import Table
from questlens.streaming import (
    archive,
    corrections,
    deduplication,
    leaderboard,
    lookback,
    players,
    windows,
)
from questlens.streaming.runner import Runner
from questlens.streaming.views import LiveView
from questlens.workspace import resolve_output_folders

NUM_DELIVERIES = 3


def run_view(
    spark: SparkSession,
    data_dir: str,
    dataset: str,
    view: LiveView,
    output: str | None = None,
) -> DataFrame:
    """Stream all unprocessed rows of an input table through a view in a single run."""
    folders = resolve_output_folders(spark, output)
    stream_df = stream_dataset(spark, data_dir, dataset)
    records = view.decode(stream_df) if dataset in CAPTURED_TOPICS else stream_df
    Runner(spark, folders.checkpoints).run(
        view.name, view.writer(records, folders.tables)
    )
    return Table(spark, view.table, folders.tables).records()


def replay_view(
    spark: SparkSession,
    data_dir: str,
    dataset: str,
    view: LiveView,
    num_deliveries: int,
) -> Table:
    """Stream an input table through a view in arrival order, restarting for each delivery."""
    folders = resolve_output_folders(spark)
    capture = read_dataset(spark, data_dir, dataset)
    if dataset not in CAPTURED_TOPICS:
        capture = capture.select("arrived_at", *view.reads.names)
    for stream_df in replay(
        capture, compute_delivery_cutoffs(capture, num_deliveries), folders.inbox
    ):
        records = view.decode(stream_df) if dataset in CAPTURED_TOPICS else stream_df
        Runner(spark, folders.checkpoints).run(
            view.name, view.writer(records, folders.tables)
        )
    return Table(spark, view.table, folders.tables)


def archive_event_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive every event in the topic as a typed row with its arrival time, for the batch jobs."""
    return run_view(spark, data_dir, "event_messages", archive.EVENT_HISTORY, output)


def stream_deduplicate_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate events so that retries don't inflate counts and revenue."""
    return run_view(
        spark, data_dir, "game_events", deduplication.DISTINCT_EVENTS, output
    )


def stream_sliding_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute revenue and exact payers per platform in 15-minute windows with a 5-minute slide."""
    return run_view(spark, data_dir, "event_messages", windows.SLIDING_REVENUE, output)


def stream_reject_rate_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert for each 5-minute window in which over 10% of messages are rejected."""
    return run_view(spark, data_dir, "event_messages", windows.REJECT_RATES, output)


def approx_session_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit finalized per-minute metrics, using approximate distinct counts to limit state size."""
    return run_view(
        spark, data_dir, "event_messages", windows.ESTIMATED_METRICS, output
    )


def stream_play_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each player's events by inactivity gap, since session ids are unreliable."""
    return run_view(spark, data_dir, "game_events", players.PLAY_SESSIONS, output)


def stream_level_attempts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match level completions to their start events to measure completion time."""
    return run_view(spark, data_dir, "game_events", lookback.LEVEL_ATTEMPTS, output)


def stream_purchase_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag four or more purchases within a minute, which may indicate fraud or a billing error."""
    return run_view(spark, data_dir, "game_events", lookback.PURCHASE_BURSTS, output)


def stream_corrected_metrics(
    spark: SparkSession, data_dir: str, num_deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Maintain per-minute metrics, applying late events as corrections instead of dropping them."""
    view = corrections.CORRECTED_METRICS
    return replay_view(
        spark, data_dir, "event_messages", view, num_deliveries
    ).records()


def stream_player_profiles(
    spark: SparkSession, data_dir: str, num_deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Maintain each player's current profile; late events never overwrite newer values."""
    view = players.PLAYER_PROFILES
    return replay_view(spark, data_dir, "game_events", view, num_deliveries).records()


def stream_daily_leaderboard(
    spark: SparkSession, data_dir: str, num_deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Maintain each day's top ten spenders, accounting for late purchases and refunds."""
    totals_table = replay_view(
        spark, data_dir, "purchase_feed", leaderboard.DAILY_SPENDING, num_deliveries
    )
    leaderboard_table = Table(spark, leaderboard.DAILY_LEADERBOARD, totals_table.root)
    leaderboard_table.create()
    return leaderboard_table.read()
