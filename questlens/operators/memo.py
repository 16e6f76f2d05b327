"""Memoize an expensive expression: evaluate it once per frequent string instead of once per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, desc, octet_length

from questlens.functions.binding import once

# Limits on the broadcast lookup table: number of strings and bytes per string.
_MAX_TEXTS = 20_000
_MAX_TEXT_BYTES = 256

_SAMPLE_FRACTION = 0.01


def with_memoized(
    df: DataFrame, input_col: str, output_col: str, expr: Column
) -> DataFrame:
    """Add `expr` as `output_col`. The expression must depend only on `input_col`.

    Results come from a broadcast lookup table for the most frequent inputs in a sample, and are
    computed per row for all others, so sampling affects performance but never results.
    """
    lookup_df = (
        df.select(input_col)
        .filter(octet_length(input_col) <= _MAX_TEXT_BYTES)
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(input_col)
        .count()
        .orderBy(desc("count"))
        .limit(_MAX_TEXTS)
        .select(input_col, expr.alias("_known"))
    )
    return df.join(broadcast(lookup_df), input_col, "left").select(
        *df.columns, once(coalesce("_known", expr)).alias(output_col)
    )
