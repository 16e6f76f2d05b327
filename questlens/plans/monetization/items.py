"""Shop item revenue rankings and co-purchase affinity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, count_distinct, desc, row_number

from questlens.functions.money import as_money, safe_divide, sum_as_wide_decimal
from questlens.operators.baskets import count_item_owners, count_item_pair_owners
from questlens.operators.revenue import filter_item_purchases, purchases
from questlens.sources.datasets import read_events
from questlens.workspace import materialize


def get_top_items_by_revenue(events: DataFrame, size: int = 3) -> DataFrame:
    """Return the top `size` items by revenue per country, treating a null country as ''."""
    rank_window = Window.partitionBy("country").orderBy(desc("revenue"), "item_id")
    return (
        purchases(events)
        .filter(col("item_id").isNotNull())
        .fillna("", ["country"])
        .groupBy("country", "item_id")
        .agg(
            sum_as_wide_decimal("amount").alias("revenue"),
            count("*").alias("purchases"),
            count_distinct("user_id").alias("buyers"),
        )
        .withColumn("item_rank", row_number().over(rank_window))
        .filter(col("item_rank") <= size)
        .withColumn("revenue", as_money(col("revenue")))
        .select("country", "item_rank", "item_id", "revenue", "purchases", "buyers")
    )


def compute_item_lift(events: DataFrame) -> DataFrame:
    """Compute lift (observed over expected co-ownership) for item pairs with a common owner."""
    ownership = materialize(
        filter_item_purchases(events).select("user_id", "item_id").distinct(),
        "ownership",
    )
    owner_counts = count_item_owners(ownership)
    total_owners = ownership.select(count_distinct("user_id")).scalar()
    return (
        count_item_pair_owners(ownership)
        .join(owner_counts.toDF("item_a", "owners_a"), "item_a")
        .join(owner_counts.toDF("item_b", "owners_b"), "item_b")
        .select("item_a", "item_b", "owners_a", "owners_b", "owners_both")
        .withColumn(
            "lift",
            safe_divide("owners_both", "owners_a")
            * safe_divide(total_owners, "owners_b"),
        )
    )


def top_items_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three shop items by revenue in each country."""
    return get_top_items_by_revenue(read_events(spark, data_dir))


def item_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items bought by the same players, to inform bundles and offers."""
    return compute_item_lift(read_events(spark, data_dir))
