"""Posting windows: the ranges of fiscal periods in which a company may post."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import period_key
from ledgerloom.sources.schemas import POSTING_WINDOW


def start_fiscal_year(companies: DataFrame, fiscal_year: int) -> DataFrame:
    """The company table with all periods before ``fiscal_year`` closed and its period 1 open.

    Windows that reach into the new year start at its period 1 at the earliest; the
    others are dropped, and so are windows without a bound. Later periods that were
    open stay open. A second run changes nothing.
    """
    first = period_key(F.lit(fiscal_year), F.lit(1))
    windows = f"array<{POSTING_WINDOW.simpleString()}>"
    new_year = F.struct(
        F.lit(fiscal_year).alias("from_year"), F.lit(1).alias("from_period"),
        F.lit(fiscal_year).alias("to_year"), F.lit(1).alias("to_period"),
    )

    def start(w):
        return period_key(w["from_year"], w["from_period"])

    def end(w):
        return period_key(w["to_year"], w["to_period"])

    def cut(w):
        early = start(w) < first
        return F.struct(
            F.when(early, F.lit(fiscal_year)).otherwise(w["from_year"]).alias("from_year"),
            F.when(early, F.lit(1)).otherwise(w["from_period"]).alias("from_period"),
            w["to_year"].alias("to_year"), w["to_period"].alias("to_period"),
        )

    bounded = F.filter(F.coalesce("posting_windows", F.array().cast(windows)), lambda w: start(w).isNotNull() & end(w).isNotNull())
    left = F.array_distinct(F.filter(F.transform(bounded, cut), lambda w: start(w) <= end(w)))
    opened = F.when(F.exists(left, lambda w: start(w) == first), left).otherwise(F.concat(left, F.array(new_year)))
    return companies.withColumn("posting_windows", opened.cast(windows))
