"""Detection of outages and spikes in incoming event traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    lit,
    sequence,
    sort_array,
    timestamp_seconds,
    when,
)

from questlens.functions.times import HOUR, period_index
from questlens.operators.events import filter_valid_events
from questlens.sources.datasets import read_events
from questlens.workspace import materialize

_BASELINE_DAYS = 7


def compare_traffic_to_baseline(
    events: DataFrame, factor: int = 3, margin: int = 10
) -> DataFrame:
    """Compare each platform's hourly arrivals with the same hour's median over the prior week.

    An hour is a 'spike' if it exceeds `factor` times that baseline plus `margin`, and a 'drop'
    in the reverse case. Each count is exploded to the later hours that use it in their baseline,
    which also creates rows for hours with no events.
    """
    hour = col("hour")
    hourly = materialize(
        filter_valid_events(events)
        .groupBy("platform", period_index("arrived_at", HOUR).alias("hour"))
        .agg(count("*").alias("arrivals")),
        "hourly-arrivals",
    )
    start_hour = hourly.select(F.min(hour) + 24 * _BASELINE_DAYS).scalar()
    end_hour = hourly.select(F.max(hour)).scalar()
    current_count, *prior_counts = (
        F.sum(when(col("days_ago") == days, col("arrivals")).otherwise(0))
        for days in range(_BASELINE_DAYS + 1)
    )
    median = sort_array(array(*prior_counts))[_BASELINE_DAYS // 2]
    status = (
        when(col("events") > factor * col("baseline") + margin, "spike")
        .when(col("baseline") > factor * col("events") + margin, "drop")
        .otherwise("normal")
    )
    return (
        hourly.withColumn("days_ago", explode(sequence(lit(0), lit(_BASELINE_DAYS))))
        .withColumn("hour", hour + 24 * col("days_ago"))
        .filter(hour.between(start_hour, end_hour))
        .groupBy("platform", timestamp_seconds(hour * HOUR).alias("arrival_hour"))
        .agg(current_count.alias("events"), median.alias("baseline"))
        .filter(greatest("events", "baseline") > 0)
        .withColumn("status", status)
    )


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify hourly traffic per platform, starting from the second week of history."""
    return compare_traffic_to_baseline(read_events(spark, data_dir))
