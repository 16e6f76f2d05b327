"""UTC date and timestamp arithmetic that is independent of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    expr,
    floor,
    lit,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

# The only wire format for timestamps: yyyy-MM-dd HH:mm:ss, optionally with .SSS.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{3})?\z"


def parse_utc_datetime(text: str) -> datetime:
    """Parse an ISO date or timestamp into a UTC datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def parse_time(col_name: str) -> Column:
    """Parse wire-format timestamps as UTC. Other formats and invalid dates return null."""
    return expr(
        f"if({col_name} RLIKE r'{_TIMESTAMP_PATTERN}', try_cast({col_name} || 'Z' AS TIMESTAMP), NULL)"
    )


def format_time(ts: Column | str) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss in UTC, dropping fractional seconds."""
    epoch_ntz = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("SECOND", unix_seconds(ts), epoch_ntz).cast("string")


def period_index(ts: Column | str, seconds: int) -> Column:
    """Return the index of the half-open, epoch-aligned `seconds`-long window containing `ts`."""
    return floor(unix_seconds(ts) / seconds)


def floor_time(ts: Column | str, seconds: int = 1) -> Column:
    """Round `ts` down to the start of its epoch-aligned window of length `seconds`."""
    return timestamp_seconds(period_index(ts, seconds) * seconds)


def add_seconds(ts: Column | str, seconds: Column | int) -> Column:
    """Add `seconds` to a timestamp, preserving its fractional seconds."""
    return timestamp_micros(
        unix_micros(ts) + lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def utc_date(ts: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(period_index(ts, DAY).cast("int"))


def is_before_date(ts_col: str, cutoff_date: date) -> Column:
    """Check whether `ts_col` is before `cutoff_date` (UTC); supports Parquet predicate pushdown."""
    return col(ts_col) < parse_utc_datetime(cutoff_date.isoformat())


def week_start(day: Column | str) -> Column:
    """Return the Monday of the week containing `day`."""
    return trunc(day, "week")


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds from `start` to `end`, truncated toward zero."""
    return call_function("div", unix_micros(end) - unix_micros(start), lit(1000))
