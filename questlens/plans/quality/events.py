"""Event data quality: field profiling, duplicate detection and recovery of rejected events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, when

from questlens import schemas
from questlens.functions import rules
from questlens.functions.fingerprint import event_fingerprint, field_as_text
from questlens.functions.money import sum_money
from questlens.functions.params import purchase_amount
from questlens.functions.times import utc_date
from questlens.operators.events import valid_events_with_date, filter_session_events
from questlens.operators.skew import lookup_join
from questlens.sources.datasets import read_events


def profile_fields(events: DataFrame) -> DataFrame:
    """Compute null, empty, padded and distinct counts and max length per arrival date and field."""
    value_counts = (
        events.select(
            utc_date("arrived_at").alias("arrival_date"),
            *[field_as_text(field).alias(field.name) for field in schemas.EVENT],
        )
        .unpivot("arrival_date", schemas.EVENT.names, "field_name", "value")
        .groupBy("arrival_date", "field_name", "value")
        .agg(count("*").alias("rows"))
    )
    value = col("value")
    text_fields = [
        field.name for field in schemas.EVENT if field.dataType == schemas.TEXT
    ]
    is_text = col("field_name").isin(text_fields)

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    return value_counts.groupBy("arrival_date", "field_name").agg(
        F.sum("rows").alias("row_count"),
        count_rows_where(value.isNull()).alias("null_count"),
        count_rows_where(value == "").alias("empty_count"),
        count_rows_where(value.startswith(" ") | value.endswith(" ")).alias(
            "padded_count"
        ),
        count(value).alias("distinct_count"),
        F.max(when(is_text, length(value))).alias("max_length"),
    )


def count_daily_duplicates(events: DataFrame) -> DataFrame:
    """Count duplicate events and purchases and sum their revenue, per date and platform."""
    distinct_events = (
        valid_events_with_date(events)
        .withColumns({"fingerprint": event_fingerprint(), "amount": purchase_amount()})
        .groupBy("event_date", "platform", "fingerprint", "amount")
        .agg(count("*").alias("copies"))
    )
    num_duplicates = col("copies") - 1
    return distinct_events.groupBy("event_date", "platform").agg(
        F.sum("copies").alias("events"),
        F.sum(num_duplicates).alias("surplus_events"),
        F.sum(when(col("amount").isNotNull(), num_duplicates).otherwise(0)).alias(
            "surplus_purchases"
        ),
        sum_money(col("amount") * num_duplicates).alias("surplus_revenue"),
    )


def impute_from_session(events: DataFrame) -> DataFrame:
    """Impute a missing `user_id` or `platform` when the session's valid events agree on it.

    Only the recovered events are returned.
    """

    def get_unique_value(name: str) -> Column:
        return when(F.min(name) == F.max(name), F.min(name)).alias(f"session_{name}")

    def impute(name: str) -> Column:
        return when(rules.present(name), col(name)).otherwise(col(f"session_{name}"))

    is_user_missing = ~rules.present("user_id")
    is_platform_missing = ~rules.present("platform")
    passthrough_columns = ["event_timestamp", "arrived_at", "session_id", "event_name"]
    candidates = events.filter(
        (is_user_missing | is_platform_missing)
        & rules.present("event_name", "session_id")
        & rules.has_valid_timestamp()
    ).select(*passthrough_columns, "user_id", "platform")
    sessions = (
        filter_session_events(events)
        .groupBy("session_id")
        .agg(get_unique_value("user_id"), get_unique_value("platform"))
    )
    return (
        lookup_join(candidates, sessions, "session_id")
        .select(
            *passthrough_columns,
            impute("user_id").alias("user_id"),
            impute("platform").alias("platform"),
            is_user_missing.alias("filled_user"),
            is_platform_missing.alias("filled_platform"),
        )
        .dropna(subset=["user_id", "platform"])
    )


def field_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every event field by arrival date, including both valid and invalid rows."""
    return profile_fields(read_events(spark, data_dir))


def duplicate_event_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate events inflate daily counts and revenue."""
    return count_daily_duplicates(read_events(spark, data_dir))


def recover_rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover rejected events by imputing `user_id` or `platform` from their session."""
    return impute_from_session(read_events(spark, data_dir))
