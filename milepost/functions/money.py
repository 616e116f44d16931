"""Parse order values stored as ``amount*CURRENCY`` and convert them to euros."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.functions.numbers import parse_amount

HOME_CURRENCY = "EUR"


def order_amount(value: str) -> Column:
    return parse_amount(f"substring_index({value}, '*', 1)")


def order_currency(value: str) -> Column:
    """Extract the currency (the second ``*``-delimited field) without normalizing it, or null if it is missing."""
    return F.get(F.split(value, r"\*", 3), 1)


def to_euros(
    amount: str, factor: str, quantity: str, digits: int, places: int
) -> Column:
    """Compute ``amount * factor / quantity`` as ``decimal(digits, places)``, rounded once, half away from zero.

    Returns null if an input is null, the quantity is 0 or the result overflows. Decimal division
    rounds implicitly, and double rounding can turn x.4999996 into x + 1. To avoid this, the product
    is first truncated so that the quotient is exact at a scale of ``places + 1``.
    """
    product = f"(try_cast({amount} AS DECIMAL(25, 2)) * {factor})"
    step = f"({quantity} * 0.{'0' * places}1BD)"
    quotient = f"try_divide({product} - try_mod({product}, {step}), {quantity})"
    return F.expr(f"try_cast({quotient} AS DECIMAL({digits}, {places}))")
