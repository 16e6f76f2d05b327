"""Merge functions that reduce a table to one row per key, independent of row order."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from questlens.functions.money import as_money

# Takes a DataFrame, followed by the names of any additional grouping columns.
Merge = Callable[..., DataFrame]


def sum_by_key(key: Sequence[str], measures: Sequence[str]) -> Merge:
    """Return a merge function that sums the `measures` per key."""

    def merge(df: DataFrame, *extra_keys: str) -> DataFrame:
        return df.groupBy(*key, *extra_keys).agg(
            *[F.sum(name).alias(name) for name in measures]
        )

    return merge


def max_by_key(key: Sequence[str], by: Sequence[str]) -> Merge:
    """Return a merge function that keeps the maximum row per key, ordered by the `by` columns."""

    def merge(df: DataFrame, *extra_keys: str) -> DataFrame:
        max_rows = df.groupBy(*key, *extra_keys).agg(F.max(struct(*by)).alias("_kept"))
        return max_rows.select(*key, *extra_keys, "_kept.*")

    return merge


def total_as_money(col_name: str) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that converts a stored running total to a monetary amount."""
    return lambda df: df.withColumn(col_name, as_money(col(col_name)))
