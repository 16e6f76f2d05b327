"""Event validation rules shared by all streaming and batch jobs.

Values are not trimmed or case-folded: a single space is non-empty, and 'Purchase' != 'purchase'.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

# Clients whose clocks were reset report timestamps at or before this cutoff.
MIN_EVENT_TIMESTAMP = "2020-01-01 00:00:00Z"

# Event names sent by clients.
SESSION_START = "session_start"
LEVEL_START = "level_start"
LEVEL_COMPLETE = "level_complete"
PURCHASE = "purchase"
AD_IMPRESSION = "ad_impression"

# Fields checked by the validation rules.
VALIDATION_FIELDS = ("event_timestamp", "user_id", "event_name", "platform")


def present(*col_names: str) -> Column:
    """Check that all given string columns are non-null and non-empty. Never returns null."""
    return expr(
        " AND ".join(f"{name} IS NOT NULL AND {name} <> ''" for name in col_names)
    )


def has_event_name(*event_names: str) -> Column:
    """Check whether `event_name` exactly matches one of the given names."""
    return col("event_name").isin(*event_names)


def has_valid_timestamp() -> Column:
    """Check whether the event timestamp is after `MIN_EVENT_TIMESTAMP`; null if it is missing."""
    return expr(f"event_timestamp > TIMESTAMP '{MIN_EVENT_TIMESTAMP}'")


def is_valid_for_metrics() -> Column:
    """Check whether the event is valid for per-minute metrics, which don't require `event_name`."""
    return present("user_id", "platform") & has_valid_timestamp()


def is_valid() -> Column:
    """Check whether the event passes validation for the raw table."""
    return present("user_id", "event_name", "platform") & has_valid_timestamp()


def error_reason(strict: bool = False) -> Column:
    """Return the reason code of the first rule that the event fails, or null if none fails.

    An event missing only its timestamp is neither valid nor rejected, unless `strict` is set.
    """
    has_invalid_timestamp = ~has_valid_timestamp()
    if strict:
        has_invalid_timestamp |= col("event_timestamp").isNull()
    return (
        when(~present("user_id"), "missing_user_id")
        .when(~present("event_name"), "missing_event_name")
        .when(~present("platform"), "missing_platform")
        .when(has_invalid_timestamp, "invalid_timestamp")
    )
