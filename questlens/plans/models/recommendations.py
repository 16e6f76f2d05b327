"""Recommend shop items using item-based collaborative filtering."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    row_number,
    sequence,
    sqrt,
    struct,
)

from questlens.functions.times import utc_date
from questlens.operators.baskets import count_item_owners, count_item_pair_owners
from questlens.operators.revenue import filter_item_purchases
from questlens.plans.models.reporting import new_model_path, report_evaluation_metrics
from questlens.sources.datasets import read_dataset, read_events
from questlens.workspace import materialize

SPLIT_DATE = date(2026, 3, 2)

# Popularity only breaks ties between items with the same similarity score.
_POPULARITY_WEIGHT = 1e-6


def get_first_purchases(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the first purchase date per player and catalog item, as `owned_since`."""
    return (
        filter_item_purchases(events)
        .groupBy("user_id", "item_id")
        .agg(utc_date(F.min("event_timestamp")).alias("owned_since"))
        .join(catalog, "item_id", "left_semi")
    )


def rank_items_by_popularity(ownership: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return every catalog item with its owner count (`owners`) and popularity rank (`place`)."""
    # An unpartitioned window is safe here: the catalog doesn't grow with event volume.
    popularity_window = Window.orderBy(desc("owners"), "item_id")
    return (
        catalog.select("item_id")
        .join(count_item_owners(ownership), "item_id", "left")
        .fillna(0)
        .withColumn("place", row_number().over(popularity_window))
    )


def compute_item_similarity(ownership: DataFrame, popularity: DataFrame) -> DataFrame:
    """Compute the cosine similarity (`score`) of owner sets for each (`owned`, `item_id`) pair."""
    owner_counts = popularity.select("item_id", "owners")
    symmetric_pairs = array(
        struct(col("item_a").alias("owned"), col("item_b").alias("item_id")),
        struct(col("item_b").alias("owned"), col("item_a").alias("item_id")),
    )
    cosine = col("owners_both") / sqrt("owners_a") / sqrt("owners_b")
    return (
        count_item_pair_owners(ownership)
        .join(owner_counts.toDF("item_a", "owners_a"), "item_a")
        .join(owner_counts.toDF("item_b", "owners_b"), "item_b")
        .select(inline(symmetric_pairs), cosine.alias("score"))
    )


def recommend(
    ownership: DataFrame,
    popularity: DataFrame,
    similarity: DataFrame | None,
    top_k: int = 3,
) -> DataFrame:
    """Return each player's `top_k` unowned items, ranked by total similarity to their owned items.

    Falls back to the most popular items for unfilled slots, or all slots if `similarity` is None.
    """
    # Taking the owned count plus `top_k` ranks leaves enough candidates after removing owned items.
    candidate_ranks = sequence(lit(1), col("count") + top_k)
    candidates = (
        ownership.groupBy("user_id")
        .count()
        .select("user_id", explode(candidate_ranks).alias("place"))
        .join(popularity, "place")
        .select(
            "user_id", "item_id", (_POPULARITY_WEIGHT / col("place")).alias("score")
        )
    )
    owned_items = ownership.select("user_id", col("item_id").alias("owned"))
    if similarity is not None:
        candidates = candidates.unionByName(
            owned_items.join(similarity, "owned").drop("owned")
        )
    rank_window = Window.partitionBy("user_id").orderBy(desc("score"), "item_id")
    # Sum as decimals so that ties don't depend on row order.
    total_score = F.sum(col("score").cast("decimal(16, 14)")).cast("double")
    exclusions = owned_items.withColumn("item_id", col("owned"))
    return (
        candidates.unionByName(exclusions, allowMissingColumns=True)
        .groupBy("user_id", "item_id")
        .agg(total_score.alias("score"), count("owned").alias("owned"))
        .filter(col("owned") == 0)
        .select(
            "user_id",
            row_number().over(rank_window).alias("item_rank"),
            "item_id",
            "score",
        )
        .filter(col("item_rank") <= top_k)
    )


def count_hits(recommendations: DataFrame, holdout_purchases: DataFrame) -> int:
    """Count the players who later bought at least one of their recommended items."""
    hits = recommendations.join(holdout_purchases, ["user_id", "item_id"], "left_semi")
    return hits.select("user_id").distinct().count()


def item_recommendations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = SPLIT_DATE,
) -> DataFrame:
    """Recommend three items to each buyer, training only on purchases before `as_of`.

    Saves the item similarities, and the holdout hit counts of the model and a popularity baseline.
    """
    model_path = new_model_path(spark, output, "item_recommendations")
    catalog = read_dataset(spark, data_dir, "shop_catalog")
    ownership = materialize(
        get_first_purchases(read_events(spark, data_dir), catalog), "ownership"
    )
    holdout = ownership.filter(col("owned_since") >= as_of)
    train = ownership.filter(col("owned_since") < as_of)

    popularity = materialize(rank_items_by_popularity(train, catalog), "popularity")
    compute_item_similarity(train, popularity).write.parquet(f"{model_path}/similarity")
    similarity = spark.read.parquet(f"{model_path}/similarity")

    recommendations = materialize(
        recommend(train, popularity, similarity), "recommendations"
    )
    metrics = {
        "hits": count_hits(recommendations, holdout),
        "most_owned_hits": count_hits(recommend(train, popularity, None), holdout),
    }
    report_evaluation_metrics(spark, model_path, metrics)
    return recommendations
