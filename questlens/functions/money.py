"""Exact decimal parsing and aggregation of monetary amounts, plus ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when, zeroifnull

from questlens.schemas import MONEY

# A decimal number with optional sign and exponent. A longer exponent would make the cast compute
# an enormous power of ten; such a number either overflows or rounds to 0.
_NUMERIC_PATTERN = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?0*\d{1,4})?\z"
_ZERO_OR_UNDERFLOW_PATTERN = (
    r"\A[+-]?((\d++\.?\d*+|\.\d++)[eE]-|(0++\.?0*+|\.0++)[eE]\+?)\d++\z"
)


def parse_amount(text: Column) -> Column:
    """Parse a string as `MONEY`, rounding half away from zero; null if non-numeric or too large."""
    return when(text.rlike(_NUMERIC_PATTERN), text.try_cast(MONEY)).when(
        text.rlike(_ZERO_OR_UNDERFLOW_PATTERN), lit(0).cast(MONEY)
    )


def parse_amount_or_zero(text: Column) -> Column:
    """Parse like `parse_amount`, but default to 0 if the amount cannot be parsed."""
    return coalesce(parse_amount(text), lit(0).cast(MONEY))


def as_money(total: Column) -> Column:
    """Cast a total to `MONEY`; null if it has more than 14 digits before the decimal point."""
    return total.try_cast(MONEY)


def sum_as_wide_decimal(amount: Column | str) -> Column:
    """Sum amounts as a wider decimal for further aggregation or ranking; 0 if there are none."""
    return zeroifnull(F.sum(amount))


def sum_money(amount: Column | str) -> Column:
    """Sum amounts as `MONEY`. Use only in the final aggregation, since overflow returns null."""
    return as_money(sum_as_wide_decimal(amount))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is 0."""
    numerator, denominator = (
        col(arg) if isinstance(arg, str) else arg for arg in (numerator, denominator)
    )
    return try_divide(numerator.cast("double"), denominator.cast("double"))
