"""Money arithmetic in integer cents.

Amounts are stored as doubles, whose sum depends on row order. Calculating in 64-bit
cents makes every total exact and deterministic, and is cheaper than high-precision decimals.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    lit,
    rint,
    shiftright,
    try_multiply,
    when,
)

# Sale value bands as (label, exclusive upper bound). All remaining amounts fall into TOP_BAND.
VALUE_BANDS = (("baixo", 100), ("medio", 1000))
TOP_BAND = "alto"


def to_cents(amount: Column) -> Column:
    """Convert an amount to integer cents; null if it is not finite or overflows 64 bits."""
    return rint(amount * 100).try_cast("bigint")


def to_amount(cents: Column) -> Column:
    """Convert cents to the nearest double amount."""
    return cents / 100


def line_total_cents(quantity: Column, unit_price: Column) -> Column:
    """Return quantity times price in cents; null if either is null or the product overflows.

    Prices in whole cents are multiplied exactly. For fractional cents, only the product is rounded.
    """
    cents = to_cents(unit_price)
    exact_total = when(to_amount(cents) == unit_price, try_multiply(cents, quantity))
    return exact_total.otherwise(to_cents(unit_price * quantity))


def apply_discount(price: Column, factor: float) -> Column:
    """Multiply a price by ``factor`` with a built-in expression, avoiding Python UDF overhead."""
    return price * lit(factor)


def mean_amount(total_cents: Column, count: Column) -> Column:
    """Return the exact mean rounded to cents, half away from zero; null when ``count`` is 0."""
    half_count = shiftright(count, 1)
    adjusted_total = when(total_cents < 0, total_cents - half_count).otherwise(
        total_cents + half_count
    )
    return to_amount(call_function("div", adjusted_total, when(count != 0, count)))


def value_band(amount: Column, null_band: str | None = None) -> Column:
    """Classify an amount as low, medium or high; a null amount gets ``null_band``."""
    band = when(amount.isNull(), lit(null_band))
    for label, upper_bound in VALUE_BANDS:
        band = band.when(amount < upper_bound, label)
    return band.otherwise(TOP_BAND)
