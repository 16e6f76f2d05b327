"""Mitigate data skew with hot key detection, salted joins and repartitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import ArrayType

ROWS_PER_TASK = 100_000

# A key outside the top 1,000 has under 0.1% of the rows, and gets no special handling.
_MAX_HOT_KEYS = 1000
_MAX_SALT_BUCKETS = 100_000
_SAMPLED_ROWS_PER_TASK = 200

# Maps each key with too many rows for one task to its number of salt buckets.
HotKeys = dict[object, int]


def find_hot_keys(
    df: DataFrame, key: Column | str, rows_per_task: int = ROWS_PER_TASK
) -> HotKeys:
    """Estimate hot keys from a sample, largest first. Accuracy affects performance, never results."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / rows_per_task)
    top_keys = (
        df.select(key)
        .toDF("key")
        .sample(fraction, seed=0)
        .groupBy("key")
        .agg(ceil(count("*") / (fraction * rows_per_task)).alias("tasks"))
        .filter("key IS NOT NULL AND tasks > 1")
        .orderBy(desc("tasks"))
        .take(_MAX_HOT_KEYS)
    )
    return {row.key: min(row.tasks, _MAX_SALT_BUCKETS) for row in top_keys}


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Inner or left join `df` to a lookup table that has one row per join key.

    Hot keys are salted across several tasks, and their lookup rows are replicated for each salt.
    If `hot` is not provided, hot keys are detected from `df`.
    """
    if hot is None:
        hot = find_hot_keys(df, join_key)
    if not hot:
        return df.join(lookup_df, join_key, how)
    hot_key_array = lit(list(hot)).cast(ArrayType(df.schema[join_key].dataType))
    buckets_by_key = map_from_arrays(hot_key_array, lit(list(hot.values())))
    num_buckets = when(
        col(join_key).isin(list(hot)), buckets_by_key[col(join_key)]
    ).otherwise(1)
    # Hashing the partition id separates duplicate rows and, unlike a random salt, is deterministic
    # across task retries.
    salt = pmod(F.hash(spark_partition_id(), *df.columns), num_buckets)
    all_salts = explode(sequence(lit(0), num_buckets - 1))
    return (
        df.withColumn("_salt", salt)
        .join(lookup_df.withColumn("_salt", all_salts), [join_key, "_salt"], how)
        .drop("_salt")
    )


def repartition_for_explode(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
    """Repartition before an explode, with an explicit partition count so AQE won't coalesce."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *partition_cols)


def repeat_rows(df: DataFrame, count_col: str, chunk_size: int = 10_000) -> DataFrame:
    """Repeat each row `count_col` times in parallel chunks; the inverse of a grouped `count`."""
    total = col(count_col)
    chunks = df.withColumn(
        "_done", explode(sequence(lit(0), total - 1, lit(chunk_size)))
    )
    rows_in_chunk = least(total - col("_done"), lit(chunk_size)).cast("int")
    return (
        repartition_for_explode(chunks, *chunks.columns)
        .withColumn("_done", explode(array_repeat(lit(True), rows_in_chunk)))
        .drop("_done", count_col)
    )
