"""Money arithmetic of the pricing and conversion stages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_amount(price: Column, quantity: Column) -> Column:
    """Unit price times quantity, as a double (NULL when either is NULL)."""
    return price.cast("double") * quantity


def usd_amount(amount: Column, rate: Column) -> Column:
    """Amount in currency units divided by units per USD, rounded to cents.

    Rounding is half away from zero. A NULL or zero rate gives NULL and the
    row stays, so unusable rates are visible downstream rather than fatal.
    """
    return F.round(F.try_divide(amount, F.when(rate != 0, rate)), 2)
