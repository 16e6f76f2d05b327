"""Helpers that prevent expensive expressions from being evaluated more than once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def once(value: Column) -> Column:
    """Wrap `value` in a generator so that downstream filters reuse it instead of recomputing it.

    Predicate pushdown inlines a projected expression into every filter condition, which would
    parse a payload once per condition. Spark cannot push down filters on a generator's output.
    Use the result directly in `select` or `withColumn`.
    """
    return explode(array(value))
