"""Event reject rates by client release."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from questlens.functions import rules
from questlens.functions.money import safe_divide
from questlens.sources.datasets import read_events

_RELEASE_KEY = ("platform", "game_version")


def count_rejects_by_release(events: DataFrame) -> DataFrame:
    """Count total and rejected events per platform and game version.

    Invalid events usually lack a version, so each session is attributed to the release of its
    latest event that has one. Events without a session use their own release. Events that can't
    be attributed are counted in a row with a null platform and version.
    """
    has_session = rules.present("session_id")
    has_release = rules.present(*_RELEASE_KEY)
    release = when(has_release, struct(*_RELEASE_KEY))
    timestamped_release = when(
        has_release, struct("event_timestamp", release.alias("release"))
    )
    return (
        events.groupBy(
            when(has_session, col("session_id")).alias("session"),
            when(~has_session, release),
        )
        .agg(
            F.max(timestamped_release)["release"].alias("release"),
            count("*").alias("events"),
            count(rules.error_reason()).alias("rejected"),
        )
        .groupBy("release.platform", "release.game_version")
        .agg(
            count("session").alias("sessions"),
            count(when(col("rejected") > 0, col("session"))).alias("affected_sessions"),
            F.sum("events").alias("events"),
            F.sum("rejected").alias("rejected_events"),
        )
        .withColumn("reject_rate", safe_divide("rejected_events", "events"))
    )


def release_reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace rejected events back to the platform and version that sent them."""
    return count_rejects_by_release(read_events(spark, data_dir))
