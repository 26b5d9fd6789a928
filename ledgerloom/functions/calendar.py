"""Fiscal calendar expressions.

A fiscal year is labelled by the calendar year in which it starts. With start
month ``s``, a date in year ``y`` and month ``m`` belongs to fiscal year ``y`` when
``m >= s``, else ``y - 1``, and to period ``((m - s + 12) mod 12) + 1``. Periods 13..16
are special year-end periods; they are always supplied, never derived.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import col


def fiscal_year_of(date: str | Column, start_month: str | Column | int) -> Column:
    s = F.lit(start_month) if isinstance(start_month, int) else col(start_month)
    d = col(date)
    return F.when(F.month(d) >= s, F.year(d)).otherwise(F.year(d) - 1)


def fiscal_period_of(date: str | Column, start_month: str | Column | int) -> Column:
    s = F.lit(start_month) if isinstance(start_month, int) else col(start_month)
    return F.pmod(F.month(col(date)) - s, F.lit(12)) + 1


def fiscal_year_end(fiscal_year: str | Column, start_month: str | Column | int) -> Column:
    """Last calendar day of a fiscal year."""
    s = F.lit(start_month) if isinstance(start_month, int) else col(start_month)
    start = F.make_date(col(fiscal_year), s, F.lit(1))
    return F.date_sub(F.add_months(start, 12), 1)


def month_index(date: str | Column) -> Column:
    """Months counted as ``year * 12 + month``, so differences count months."""
    d = col(date)
    return F.year(d) * 12 + F.month(d)


def month_index_of(day: dt.date) -> int:
    return day.year * 12 + day.month


def period_key(year: str | Column, period: str | Column) -> Column:
    """Year and period in one sortable integer, ``year * 100 + period``."""
    return col(year) * 100 + col(period)
