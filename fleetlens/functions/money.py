"""Exact money arithmetic: amounts are summed and subtracted as decimals, doubles only on output."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Wide enough to hold any double amount's shortest decimal form exactly for money-sized values.
MONEY = T.DecimalType(24, 8)


def to_money(amount: Column) -> Column:
    """Double amount to an exact decimal; NaN, infinities and out-of-range values become null."""
    return amount.try_cast(MONEY)


def money_to_double(amount: Column) -> Column:
    return amount.cast("double")


def currency(amount: Column) -> Column:
    """US-dollar text with a thousands comma and two decimals; null is $0.00.

    1234.5 gives ``$1,234.50`` and -10 gives ``-$10.00``.
    """
    value = F.coalesce(amount.try_cast(T.DecimalType(30, 2)), F.lit(0).cast(T.DecimalType(30, 2)))
    text = F.format_number(F.abs(value), 2)
    return F.when(value < 0, F.concat(F.lit("-$"), text)).otherwise(F.concat(F.lit("$"), text))
