"""Validation of purchase amounts against shop catalog prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from questlens.functions.binding import once
from questlens.functions.money import parse_amount, sum_money
from questlens.functions.params import params
from questlens.functions.times import utc_date
from questlens.operators.revenue import purchase_events
from questlens.sources.datasets import read_dataset, read_events


def audit_prices(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count daily purchase events by the first check they fail, or as 'ok' if all pass.

    Identical purchases are aggregated before joining the catalog, so a best-selling item doesn't
    skew the join.
    """
    sales = (
        purchase_events(events)
        .withColumn("params", once(params("value", "currency", "item_id")))
        .select(utc_date("event_timestamp").alias("event_date"), "params.*")
        .groupBy("event_date", "value", "currency", "item_id")
        .agg(count("*").alias("events"))
        .withColumn("amount", parse_amount(col("value")))
    )
    amount = col("amount")
    price = col("price_usd")
    verdict = (
        when(col("value").isNull(), "no_value")
        .when(amount.isNull(), "not_numeric")
        .when(~col("currency").eqNullSafe("USD"), "other_currency")
        .when(price.isNull(), "unknown_item")
        .when(amount < price, "below_price")
        .when(amount > price, "above_price")
        .otherwise("ok")
    )
    return (
        sales.join(catalog, "item_id", "left")
        .groupBy("event_date", verdict.alias("verdict"))
        .agg(
            F.sum("events").alias("events"),
            sum_money(amount * col("events")).alias("booked_usd"),
            sum_money(price * col("events")).alias("list_usd"),
        )
    )


def purchase_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue that is dropped, zeroed, in a non-USD currency or mispriced."""
    return audit_prices(
        read_events(spark, data_dir), read_dataset(spark, data_dir, "shop_catalog")
    )
