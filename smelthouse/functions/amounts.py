"""Expressions for repairing and aggregating order line amounts, quantities and prices.

Call `repair_amount` and `repair_price` in the same `select` so that both read the same raw values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

PRICE_TYPE = "decimal(18,4)"


def expected_amount(quantity: Column, price: Column) -> Column:
    """Multiply quantity by the absolute price using 64-bit arithmetic."""
    return quantity * F.abs(price.cast("bigint"))


def repair_amount(
    amount: Column, quantity: Column, price: Column, *, positive_only: bool = True
) -> Column:
    """Recompute the amount from quantity and price, falling back to the source amount if either is null.

    With `positive_only`, the source amount is used only if it is positive.
    """
    fallback_amount = when(amount > 0, amount) if positive_only else amount
    return coalesce(expected_amount(quantity, price), fallback_amount)


def repair_price(amount: Column, quantity: Column, price: Column) -> Column:
    """Return the source price if positive, otherwise amount / quantity (null if quantity is zero or null)."""
    unit_price = try_divide(amount.cast(PRICE_TYPE), quantity)
    return when(price > 0, price.cast(PRICE_TYPE)).otherwise(
        unit_price.cast(PRICE_TYPE)
    )


def total(measure: Column | str) -> Column:
    """Sum `measure`, returning 0 for empty or all-null input."""
    return coalesce(F.sum(measure), lit(0))
