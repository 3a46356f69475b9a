"""Numeric helpers for quantities and money. Amounts remain exact decimals until final output."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_TYPE = "decimal(12,2)"

_MANTISSA_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_PLAIN_NUMBER_PATTERN = rf"\A *{_MANTISSA_PATTERN} *\z"
_SCIENTIFIC_PATTERN = rf"\A *{_MANTISSA_PATTERN}[eE][+-]?\d++ *\z"


def parse_number(text: Column) -> Column:
    """Parse text as a decimal with two places, rounding half away from zero.

    Return null for non-numeric text, currency symbols, thousands separators and magnitudes of 10^10 or more.
    """
    as_decimal = text.try_cast(NUMBER_TYPE)
    # The decimal cast rejects `0e50` and would expand every digit of `1e-999999999`.
    is_near_zero = F.abs(text.try_cast("double")) < 0.001
    scientific = F.when(is_near_zero, F.lit(0).cast(NUMBER_TYPE)).otherwise(as_decimal)
    return F.when(text.rlike(_PLAIN_NUMBER_PATTERN), as_decimal).when(
        text.rlike(_SCIENTIFIC_PATTERN), scientific
    )


def zero_if_null(number: Column | str) -> Column:
    """Replace null with 0 in a parsed number column."""
    return F.coalesce(number, F.lit(0).cast(NUMBER_TYPE))


def number_or_zero(text: Column) -> Column:
    """Parse text as a number, defaulting null and invalid input to 0 so the row can still be loaded."""
    return zero_if_null(parse_number(text))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` as an unrounded double, or null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` as an unrounded double, or 0 if the denominator is 0."""
    return F.coalesce(ratio(numerator, denominator), F.lit(0.0))


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum `amount` over the rows matching `where`, returning 0 if there are none."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(
        F.sum(amount if where is None else F.when(where, amount)), F.lit(0)
    )
