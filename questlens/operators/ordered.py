"""Ordered window functions for skewed groups that are too large for one task.

A standard window sorts each group in a single task, and one account or topic partition can hold a
large share of all rows. These functions split a group into contiguous ranges (*slices*), sort each
slice independently, and compare only one row per slice across the group. Results are exact.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    first,
    greatest,
    lead,
    shiftright,
    struct,
    zeroifnull,
)

from questlens.functions.times import MINUTE, period_index

_SLICE_SECONDS = 10 * MINUTE
_SLICE_OFFSET_BITS = 14


def time_slice(timestamp: Column | str = "event_timestamp") -> Column:
    """Return a ten-minute slice index for rows ordered by time. No slice crosses midnight."""
    return period_index(timestamp, _SLICE_SECONDS)


def offset_slice() -> Column:
    """Return an offset-based slice index, with at most 16,384 messages per topic partition slice."""
    return shiftright("topic_offset", _SLICE_OFFSET_BITS)


def with_next_row(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *slices: Column
) -> DataFrame:
    """Add `next`: a struct of the `order` columns of the group's next row, or null for the last row.

    `slices` must be nested from coarse to fine and be non-decreasing in `order`. `lead` is applied
    within the finest slices first. Only the last row of each slice is passed to the next coarser
    level, where it represents the slice using the slice's first sort key.
    """
    slice_cols = [f"_slice_{depth}" for depth in range(len(slices))]
    pending = df.withColumns({**dict(zip(slice_cols, slices)), "_head": struct(*order)})
    resolved_dfs = []
    for depth in range(len(slice_cols), -1, -1):
        window = Window.partitionBy(*keys, *slice_cols[:depth]).orderBy(*order)
        first_key = first("_head").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        with_lead = pending.withColumns(
            {"next": lead("_head").over(window), "_head": first_key}
        )
        resolved_dfs.append(
            with_lead.filter(col("next").isNotNull()) if depth else with_lead
        )
        pending = with_lead.filter(col("next").isNull())
    return reduce(DataFrame.unionByName, resolved_dfs).drop(*slice_cols, "_head")


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Column,
    slice_of: Column,
    value: str,
    name: str,
) -> DataFrame:
    """Add the running maximum of `value` over the group's preceding rows; null for the first row.

    `slice_of` must be non-decreasing in `order`. `df` is scanned twice.
    """
    return _with_preceding_aggregate(
        df, keys, order, slice_of, value, name, F.max, greatest
    )


def with_preceding_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Column,
    slice_of: Column,
    value: str,
    name: str,
) -> DataFrame:
    """Add the running sum of `value` over the group's preceding rows; 0 for the first row.

    `slice_of` must be non-decreasing in `order`. `df` is scanned twice.
    """

    def add_null_safe(left: Column, right: Column) -> Column:
        return zeroifnull(left) + zeroifnull(right)

    return _with_preceding_aggregate(
        df, keys, order, slice_of, value, name, F.sum, add_null_safe
    )


def _with_preceding_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Column,
    slice_of: Column,
    value: str,
    name: str,
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    frame = (Window.unboundedPreceding, -1)
    cross_slice_window = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(*frame)
    within_slice_window = (
        Window.partitionBy(*keys, "_slice").orderBy(order).rowsBetween(*frame)
    )
    sliced = df.withColumn("_slice", slice_of)
    prefix_aggregates = (
        sliced.groupBy(*keys, "_slice")
        .agg(aggregate(value).alias(value))
        .select(
            *keys, "_slice", aggregate(value).over(cross_slice_window).alias("_carried")
        )
    )
    return (
        sliced.withColumn("_local", aggregate(value).over(within_slice_window))
        .join(prefix_aggregates, [*keys, "_slice"])
        .select(*df.columns, combine(col("_carried"), col("_local")).alias(name))
    )
