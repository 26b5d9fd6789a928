"""Display formats for amounts and flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import col

# Currency symbol printed before amounts of rupee companies; other currencies
# print their ISO code.
RUPEE_SYMBOL = "₹"


def currency_symbol(currency: str | Column) -> Column:
    return F.when(col(currency) == "INR", F.lit(RUPEE_SYMBOL)).otherwise(col(currency))


def display_amount(amount: str | Column, symbol: str | Column) -> Column:
    """Report format of an amount.

    Exactly zero prints ``-``. Anything else prints the symbol, a space and the
    value rounded half-to-even to whole units with thousands separators, so a
    small negative value prints ``-0``.
    """
    a = col(amount)
    return F.when(a == 0, F.lit("-")).otherwise(
        F.concat(col(symbol), F.lit(" "), F.format_number(a, 0))
    )


def plain_decimal(amount: str | Column) -> Column:
    """Plain decimal text with the column's scale, e.g. ``-1234.50``."""
    return col(amount).cast("string")


def yes_no(flag: str | Column) -> Column:
    return F.when(col(flag), F.lit("YES")).otherwise(F.lit("NO"))
