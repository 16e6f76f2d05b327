"""Single-pass search of one sorted array for all values of another."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    concat,
    lit,
    sort_array,
    struct,
    transform,
    when,
)


def counts_at_or_before(values: Column, probes: Column) -> Column:
    """Count the `values` less than or equal to each of `probes`, which must be sorted ascending.

    Each count is the probe's index in the merged, sorted array minus its index in `probes`.
    """

    def tag_elements(array: Column, is_probe: bool) -> Column:
        tag = lit(is_probe).alias("probe")
        return transform(array, lambda x: struct(x.alias("at"), tag))

    merged = sort_array(concat(tag_elements(values, False), tag_elements(probes, True)))
    positions = array_compact(
        transform(merged, lambda entry, i: when(entry["probe"], i))
    )
    return transform(positions, lambda position, probe_idx: position - probe_idx)
