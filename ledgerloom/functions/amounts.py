"""Column expressions for debit/credit amounts in exact decimal arithmetic.

Journal amounts are unsigned with an indicator ``dc``: ``S`` is a debit, ``H`` a
credit. A signed amount is positive for debits. Any other indicator (or a null)
contributes to neither side.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.sources.schemas import TOTAL

DEBIT = "S"
CREDIT = "H"


def zero():
    return F.lit(Decimal("0.00"))


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def debit_part(amount: str | Column = "amount", dc: str | Column = "dc") -> Column:
    """The amount when the line is a debit, else 0."""
    return F.when(col(dc) == DEBIT, col(amount)).otherwise(zero())


def credit_part(amount: str | Column = "amount", dc: str | Column = "dc") -> Column:
    """The amount when the line is a credit, else 0."""
    return F.when(col(dc) == CREDIT, col(amount)).otherwise(zero())


def signed(amount: str | Column = "amount", dc: str | Column = "dc") -> Column:
    """Debits positive, credits negative, any other indicator 0."""
    return (
        F.when(col(dc) == DEBIT, col(amount))
        .when(col(dc) == CREDIT, -col(amount))
        .otherwise(zero())
    )


def valid_dc(dc: str | Column = "dc") -> Column:
    return col(dc).isin(DEBIT, CREDIT)


def total(c: Column) -> Column:
    """Cast a sum to the ledger's total type ``decimal(28,2)``."""
    return c.cast(TOTAL)


def sum_total(c: Column) -> Column:
    """``sum`` widened to ``decimal(28,2)``; 0 for an empty or all-null group."""
    return F.coalesce(F.sum(c), zero()).cast(TOTAL)


def debit_of_net(net: str | Column) -> Column:
    """The debit column of a balance: the net when positive, else 0."""
    return F.when(col(net) > 0, col(net)).otherwise(zero()).cast(TOTAL)


def credit_of_net(net: str | Column) -> Column:
    """The credit column of a balance: minus the net when negative, else 0."""
    return F.when(col(net) < 0, -col(net)).otherwise(zero()).cast(TOTAL)


def percent_change(change: str | Column, base: str | Column) -> Column:
    """``100 * change / abs(base)`` as a double; null on a zero base."""
    return F.when(
        col(base) != 0, F.lit(100.0) * col(change).cast("double") / F.abs(col(base)).cast("double")
    )
