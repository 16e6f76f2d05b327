"""Standard reports run end to end from raw messages: job, topic, loader, table, report."""

from pyspark.sql import DataFrame, SparkSession

from questlens.plans.ingest.service import create_capture_service
from questlens.plans.reports.standing import (
    count_by_reason,
    get_latest_activity,
    top_players,
)
from questlens.sources.tables import Table
from questlens.streaming import routes


def _populate_table(
    spark: SparkSession, data_dir: str, route: routes.Route, output_dir: str | None
) -> Table:
    service = create_capture_service(spark, data_dir, output_dir, [route])
    service.catch_up()
    return Table(spark, route.table, service.tables)


def revenue_leaderboard_end_to_end(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream purchases into the revenue table and return the top ten players."""
    return top_players(
        _populate_table(
            spark, data_dir, routes.PLAYER_REVENUE, output_dir
        ).read_stored()
    )


def platform_activity_end_to_end(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream closed one-minute windows into the metrics table and return the latest activity."""
    return get_latest_activity(
        _populate_table(spark, data_dir, routes.SESSION_METRICS, output_dir)
    )


def dead_letter_breakdown_end_to_end(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream rejected messages into the dead-letter table and count them by error reason."""
    return count_by_reason(
        _populate_table(spark, data_dir, routes.DEAD_LETTER, output_dir).read()
    )
