"""Forecast a week of hourly traffic for capacity planning."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    percentile,
    pmod,
    timestamp_seconds,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from questlens.functions.times import HOUR, is_before_date, period_index
from questlens.operators.events import filter_valid_events
from questlens.plans.models.reporting import new_model_path, report_evaluation_metrics
from questlens.sources.datasets import read_events
from questlens.workspace import materialize

FORECAST_DATE = date(2026, 3, 9)
PLATFORMS = ("android", "ios", "web")
HALF_LIFE_DAYS = 14

_HOURS_PER_WEEK = 168
_SPIKE_FACTOR = 4
_DAY_FACTOR = 1.1
_WEIGHT_SCALE = 1_000_000


def _to_epoch_hour(start_date: date) -> Column:
    return unix_date(lit(start_date)).cast("long") * 24


def count_hourly_events(
    events: DataFrame, start_date: date, platforms: Sequence[str]
) -> DataFrame:
    """Count valid events per platform and `hour`, the offset from the beginning of `start_date`.

    Covers all earlier history and the forecast week.
    """
    hour_offset = period_index("event_timestamp", HOUR) - _to_epoch_hour(start_date)
    return (
        filter_valid_events(events)
        .filter(is_before_date("event_timestamp", start_date + timedelta(weeks=1)))
        .filter(col("platform").isin(*platforms))
        .groupBy("platform", hour_offset.alias("hour"))
        .agg(count("*").alias("events"))
    )


def forecast_week(
    hourly_counts: DataFrame,
    platforms: Sequence[str],
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Forecast `predicted_events` per platform and `hour` from 0 to 167, using all earlier hours.

    Each prediction is the weekday's mean total multiplied by the platform and hour's share of daily
    events. Weights decay exponentially with a half-life of `half_life_days`. To keep one-off
    outages and spikes out of the forecast, daily totals are clipped to a narrow band around their
    weekday's median, and hourly counts above `_SPIKE_FACTOR` times the median for their platform
    and hour of day are replaced with that median.
    """
    hour = col("hour")
    events = col("events")
    weight = col("weight")
    calendar_cols = {"day": floor(hour / 24), "hour_of_day": pmod(hour, 24)}
    weighted_median = percentile(events, 0.5, ceil(weight * _WEIGHT_SCALE))
    hourly_median = weighted_median.over(Window.partitionBy("platform", "hour_of_day"))
    history = (
        hourly_counts.filter(hour < 0)
        .withColumns(calendar_cols)
        .withColumn("weight", F.pow(2.0, col("day") / half_life_days))
        .withColumn(
            "events",
            when(events > _SPIKE_FACTOR * hourly_median, hourly_median).otherwise(
                events
            ),
        )
    )
    daily_totals = history.groupBy("day", "weight").agg(F.sum(events).alias("events"))
    weekday_median = weighted_median.over(Window.partitionBy("day"))
    clipped_events = greatest(
        weekday_median / _DAY_FACTOR, least(events, weekday_median * _DAY_FACTOR)
    )
    weekday_means = (
        daily_totals.withColumn("day", pmod("day", 7))
        .withColumn("events", clipped_events)
        .groupBy("day")
        .agg(try_divide(F.sum(weight * events), F.sum(weight)).alias("total"))
    )
    fallback_total = daily_totals.select(weighted_median).scalar()
    hourly_shares = (
        history.groupBy("platform", "hour_of_day")
        .agg(F.sum(weight * events).alias("events"))
        .withColumn(
            "share", try_divide(events, F.sum(events).over(Window.partitionBy()))
        )
    )
    prediction = zeroifnull(coalesce("total", fallback_total) * col("share"))
    return (
        hourly_counts.sparkSession.range(0, _HOURS_PER_WEEK, numPartitions=1)
        .select(
            explode(lit(list(platforms))).alias("platform"), col("id").alias("hour")
        )
        .withColumns(calendar_cols)
        .join(weekday_means, "day", "left")
        .join(hourly_shares, ["platform", "hour_of_day"], "left")
        .select("platform", "hour", prediction.alias("predicted_events"))
    )


def hourly_traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = FORECAST_DATE,
) -> DataFrame:
    """Return predicted and actual event counts per platform for the 168 hours from `as_of`.

    Saves the total absolute error of the forecast and of a seasonal naive baseline that repeats
    the previous week.
    """
    hourly_counts = materialize(
        count_hourly_events(read_events(spark, data_dir), as_of, PLATFORMS), "hourly"
    )
    baseline = hourly_counts.withColumn("hour", col("hour") + _HOURS_PER_WEEK)
    join_keys = ["platform", "hour"]
    forecast = materialize(
        forecast_week(hourly_counts, PLATFORMS)
        .join(
            hourly_counts.withColumnRenamed("events", "actual_events"),
            join_keys,
            "left",
        )
        .join(baseline.withColumnRenamed("events", "week_before"), join_keys, "left")
        .fillna(0),
        "forecast",
    )

    def sum_absolute_error(prediction_col: str) -> Column:
        return F.sum(F.abs(col(prediction_col) - col("actual_events")))

    errors = forecast.agg(
        sum_absolute_error("predicted_events").alias("absolute_error"),
        sum_absolute_error("week_before").alias("week_before_absolute_error"),
    ).first()
    report_evaluation_metrics(
        spark, new_model_path(spark, output, "hourly_traffic"), errors.asDict()
    )
    hour_start = timestamp_seconds((_to_epoch_hour(as_of) + col("hour")) * HOUR)
    return forecast.select(
        "platform", hour_start.alias("hour_start"), "predicted_events", "actual_events"
    )
