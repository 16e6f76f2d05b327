"""Aggregate level events by *stage*: a (level number, difficulty) pair from `event_params`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from questlens.functions import rules
from questlens.functions.params import stage
from questlens.operators.events import filter_valid_events
from questlens.operators.memo import with_memoized

STAGE_KEY = ("level_number", "difficulty")


def count_plays_per_stage(events: DataFrame) -> DataFrame:
    """Count level `starts` and `completes` per player and stage."""
    level_events = filter_valid_events(events).filter(
        rules.has_event_name(rules.LEVEL_START, rules.LEVEL_COMPLETE)
    )
    # Memoize parsing: most events are level events, and nearly all share a few hundred param strings.
    return (
        with_memoized(level_events, "event_params", "stage", stage())
        .filter(col("stage").isNotNull())
        .select("user_id", "event_name", "stage.*")
        .groupBy("user_id", *STAGE_KEY)
        .agg(
            count_if(rules.has_event_name(rules.LEVEL_START)).alias("starts"),
            count_if(rules.has_event_name(rules.LEVEL_COMPLETE)).alias("completes"),
        )
    )
