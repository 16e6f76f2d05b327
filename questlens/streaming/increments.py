"""Exact incremental sums and distinct counts for open windows.

Spark doesn't support exact distinct counts on a stream, and collecting a set of IDs per window
would put a hot window in a single task and state row. Instead, each ID gets its own small state
row and adds 1 to its window in the batch where it first appears. All output is additive, so a
table that sums the rows holds the current totals, and a batch's cost depends only on its own size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)

from questlens.operators.metrics import window_bounds

_TOTALS = "totals"


def compute_window_increments(
    df: DataFrame,
    window: Column,
    dimensions: Sequence[str],
    sums: Mapping[str, Column],
    distinct: Mapping[str, str],
) -> DataFrame:
    """Return each batch's increments to the `sums` and `distinct` counts per window and group.

    Must run in update mode. If `df` has a watermark, state for windows behind it is evicted.
    """
    batch_time = col("_batch")
    metric = col("_tally")
    # Sums are keyed by batch timestamp, so they are always new and cover only that batch's rows.
    members = {_TOTALS: batch_time.cast("string")} | {
        name: col(id_col) for name, id_col in distinct.items()
    }
    metric_structs = [
        struct(lit(name).alias("_tally"), member.alias("_member"))
        for name, member in members.items()
    ]
    return (
        df.withColumn("_batch", unix_micros(current_timestamp()))
        .select("*", inline(array(*metric_structs)))
        .filter(col("_member").isNotNull())
        .groupBy(window, *dimensions, metric, "_member")
        .agg(
            (F.min(batch_time) == F.max(batch_time)).alias("_is_new"),
            *[
                F.sum(when(metric == _TOTALS, value)).alias(name)
                for name, value in sums.items()
            ],
        )
        .filter("_is_new")
        .select(
            *window_bounds(),
            *dimensions,
            *sums,
            *[(metric == name).cast("long").alias(name) for name in distinct],
        )
    )
