"""Daily activity, peak load and revenue per country, read directly from the live tables."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, zeroifnull

from questlens.functions.money import as_money
from questlens.functions.times import utc_date
from questlens.plans.ingest.service import create_capture_service
from questlens.sources.warehouse import Warehouse
from questlens.streaming import routes


def build_country_report(
    warehouse: Warehouse,
    dates: Collection[date] | None = None,
    countries: Collection[str] | None = None,
) -> DataFrame:
    """Aggregate events, players and peak events per minute by date and country.

    Peaks cover closed windows only, and each row includes the country's total revenue. Reads are
    pruned to the partitions for `dates` and the revenue for `countries`. A null country is
    treated as ''. Safe to run while the streaming jobs are writing to the tables.
    """

    def filter_countries(df: DataFrame) -> DataFrame:
        return (
            df if countries is None else df.filter(col("country").isin(list(countries)))
        )

    daily_activity = (
        filter_countries(warehouse.raw_events.read(dates))
        .groupBy("event_date", "country")
        .agg(count("*").alias("events"), count_distinct("user_id").alias("players"))
    )
    daily_peaks = (
        filter_countries(warehouse.session_metrics.read(dates).fillna("", ["country"]))
        .groupBy("window_start", "country")
        .agg(F.sum("event_count").alias("events"))
        .groupBy(utc_date("window_start").alias("event_date"), "country")
        .agg(F.max("events").alias("peak"))
    )
    revenue = (
        filter_countries(warehouse.player_revenue.read_stored())
        .groupBy("country")
        .agg(F.sum("total_revenue_usd").alias("revenue"))
    )
    return (
        daily_activity.join(daily_peaks, ["event_date", "country"], "left")
        .join(revenue, "country", "left")
        .select(
            *daily_activity.columns,
            zeroifnull("peak").alias("peak_minute_events"),
            as_money(zeroifnull("revenue")).alias("country_revenue"),
        )
    )


def live_country_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Collection[date] | None = None,
    countries: Collection[str] | None = None,
) -> DataFrame:
    """Stream the topic into the raw, metrics and revenue tables and report by date and country."""
    required_routes = [routes.RAW_EVENTS, routes.SESSION_METRICS, routes.PLAYER_REVENUE]
    service = create_capture_service(spark, data_dir, output_dir, required_routes)
    service.catch_up()
    return build_country_report(Warehouse(spark, service.tables), dates, countries)
