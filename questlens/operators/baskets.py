"""Item co-ownership counts, computed from distinct (`user_id`, `item_id`) pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    xxhash64,
)

from questlens.operators.skew import repartition_for_explode, lookup_join


def count_item_owners(ownership: DataFrame) -> DataFrame:
    """Count the `owners` of each `item_id`."""
    return ownership.groupBy("item_id").agg(count("*").alias("owners"))


def build_basket_blocks(ownership: DataFrame, block_size: int) -> DataFrame:
    """Hash-partition each player's `items` into sorted blocks of roughly `block_size` items."""
    block_counts = ownership.groupBy("user_id").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    return (
        lookup_join(
            ownership, block_counts.filter(col("blocks") > 1), "user_id", "left"
        )
        .fillna(1, ["blocks"])
        .groupBy(
            "user_id", "blocks", pmod(xxhash64("item_id"), col("blocks")).alias("block")
        )
        .agg(sort_array(collect_list("item_id")).alias("items"))
    )


def count_item_pair_owners(ownership: DataFrame, block_size: int = 128) -> DataFrame:
    """Count `owners_both` for each co-owned item pair, with `item_a` < `item_b`.

    Each player's blocks are paired with themselves and each other. Identical block pairs are
    counted and exploded once, in the task that aggregates their item pairs. This avoids shuffling
    a row per player and item pair.
    """
    blocks = build_basket_blocks(ownership, block_size)
    self_pairs = blocks.select(col("items").alias("left"), col("items").alias("right"))
    split_baskets = blocks.filter(col("blocks") > 1)
    earlier_block = explode(sequence(lit(0), col("block") - 1)).alias("block")
    cross_pairs = (
        split_baskets.filter(col("block") > 0)
        .select("user_id", earlier_block, col("items").alias("left"))
        .join(
            split_baskets.select("user_id", "block", col("items").alias("right")),
            ["user_id", "block"],
        )
    )
    block_pairs = (
        self_pairs.union(cross_pairs.select("left", "right"))
        .groupBy("left", "right")
        .count()
    )
    left_item = col("one")
    right_item = col("other")
    return (
        repartition_for_explode(block_pairs, "right", "left")
        .withColumn("is_within", col("left") == col("right"))
        .withColumn("one", explode("left"))
        .withColumn("other", explode("right"))
        .filter(~col("is_within") | (left_item < right_item))
        .groupBy(
            least(left_item, right_item).alias("item_a"),
            greatest(left_item, right_item).alias("item_b"),
        )
        .agg(F.sum("count").alias("owners_both"))
    )
