"""Player activity by calendar day.

Events are deduplicated to one row per player and day before any window function is applied. This
limits skew: even the most active player has at most one row per date.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from questlens.operators.events import valid_events_with_date


def distinct_player_days(events: DataFrame) -> DataFrame:
    """Return the distinct (`user_id`, `event_date`) pairs that have a valid event."""
    return valid_events_with_date(events).select("user_id", "event_date").distinct()


def first_active_date() -> Column:
    """Return each player's earliest `event_date`. Expects one row per player and day."""
    return F.min("event_date").over(Window.partitionBy("user_id"))


def global_max_date(date_col: str) -> Column:
    """Return the latest `date_col` across all rows.

    The window is unpartitioned, so only use this on tables with at most one row per day.
    """
    return F.max(date_col).over(Window.partitionBy())
