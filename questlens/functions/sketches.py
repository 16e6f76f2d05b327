"""Mergeable, bounded-size sketches for approximate distinct counts of ids."""

from pyspark.sql import Column
from pyspark.sql.functions import col, hll_sketch_agg, when, xxhash64

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_PRECISION_BITS = 14


def distinct_sketch(id_col: str) -> Column:
    """Aggregate a group's non-null ids into a HyperLogLog sketch.

    The ids are hashed first because the sketch ignores empty strings, which are valid ids.
    """
    return hll_sketch_agg(
        when(col(id_col).isNotNull(), xxhash64(id_col)), _PRECISION_BITS
    )
