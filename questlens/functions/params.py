"""Expressions that extract values from the `event_params` JSON column."""

from pyspark.sql import Column
from pyspark.sql.functions import schema_of_variant, struct, when
from pyspark.sql.types import VariantType

from questlens.functions.binding import let
from questlens.functions.json_text import parse_object, extract_scalars
from questlens.functions.money import parse_amount_or_zero
from questlens.functions.rules import PURCHASE, has_event_name
from questlens.schemas import INT, build_schema


def params(*keys: str) -> Column:
    """Extract the given top-level scalars into a struct of strings."""
    return extract_scalars("event_params", keys)


def param(key: str) -> Column:
    """Extract one top-level scalar as a string; null if the key has no scalar value."""
    return params(key)[key]


def purchase_amount() -> Column:
    """Return the purchase amount, or null for other events and for purchases without a value.

    A non-numeric value still counts as a purchase, with amount 0. Currency is ignored.
    """
    amount = let(
        param("value"),
        lambda value: when(value.isNotNull(), parse_amount_or_zero(value)),
    )
    return when(has_event_name(PURCHASE), amount)


def stage() -> Column:
    """The (level_number, difficulty) of a level event; null unless an integer and a string."""

    def validate(parsed: Column) -> Column:
        level_number = parsed["level_number"]
        difficulty = parsed["difficulty"]
        return when(
            level_number.isNotNull() & (schema_of_variant(difficulty) == "STRING"),
            struct(
                level_number.alias("level_number"),
                difficulty.cast("string").alias("difficulty"),
            ),
        )

    schema = build_schema(level_number=INT, difficulty=VariantType())
    return let(parse_object("event_params", schema), validate)
