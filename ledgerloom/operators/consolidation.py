"""Consolidation of all companies in one group currency.

Each posting is translated at the latest rate on or before its own day. Rates are
spread over the days they hold, one row per currency and day, so that this as-of
lookup is a join on equal keys: its size depends on currencies and days alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import signed, sum_total, total, valid_dc
from ledgerloom.operators import dimensions as dims
from ledgerloom.operators.close import PROFIT_AND_LOSS

DIFFERENCE = "DIFFERENCE"


def daily_rates(exchange_rates: DataFrame, to_currency: str, until: dt.date) -> DataFrame:
    """``currency, day, rate`` for every day from a currency's first rate to ``until``: the latest rate by then."""
    following = Window.partitionBy("from_currency").orderBy("valid_from")
    held = (
        exchange_rates.where((F.col("to_currency") == to_currency) & (F.col("from_currency") != to_currency))
        .where(F.col("valid_from") <= F.lit(until))
        .select("from_currency", "valid_from", "rate").distinct()
        .withColumn("last", F.coalesce(F.date_sub(F.lead("valid_from").over(following), 1), F.lit(until)))
    )
    return held.select(
        F.col("from_currency").alias("currency"), F.explode(F.sequence("valid_from", "last")).alias("day"), "rate"
    )


def translated_balances(
    journal: DataFrame,
    companies: DataFrame,
    accounts: DataFrame,
    exchange_rates: DataFrame,
    group_currency: str,
    year_start: dt.date,
    key_date: dt.date,
    retained_earnings: str,
) -> DataFrame:
    """Group balances ``fs_group, account, total, eliminated`` and the lines that could not be translated.

    ``journal`` has ``posting_date`` and ``trading_partner``. Revenue and expenses take the
    rate of their posting date, balance-sheet accounts that of the key date; each line is
    rounded to cents. Profit and loss from before ``year_start`` belongs to retained
    earnings. ``eliminated`` is the part posted with other companies of the group. Rows
    with a ``missing_currency`` count in ``lines`` what had no rate on ``missing_day``.
    """
    own = dims.company_settings(companies, "chart", "currency")
    groups = dims.account_master(accounts).where(F.col("fs_group").isNotNull()).select("chart", "account", "fs_group")
    partners = companies.select(F.col("company").alias("trading_partner"), F.lit(True).alias("in_group")).distinct()
    result = F.col("fs_group").isin(*PROFIT_AND_LOSS)
    closed = result & (F.col("posting_date") < F.lit(year_start))
    lines = (
        journal.where((F.col("posting_date") <= F.lit(key_date)) & valid_dc())
        .join(own, "company").join(groups, ["chart", "account"])
        .join(partners, "trading_partner", "left")
        .withColumn("day", F.when(result, F.col("posting_date")).otherwise(F.lit(key_date)))
        .join(daily_rates(exchange_rates, group_currency, key_date), ["currency", "day"], "left")
    )
    own_currency = F.col("currency") == group_currency
    missing = F.col("rate").isNull() & ~own_currency
    amount = F.when(own_currency, signed().cast("decimal(28,2)")).otherwise(F.round(signed() * F.col("rate"), 2).cast("decimal(28,2)"))
    inside = F.col("in_group") & (F.col("trading_partner") != F.col("company"))
    return (
        lines.select(
            F.when(closed, "Equity").otherwise(F.col("fs_group")).alias("fs_group"),
            F.when(closed, retained_earnings).otherwise(F.col("account")).alias("account"),
            F.when(missing, F.col("currency")).alias("missing_currency"),
            F.when(missing, F.col("day")).alias("missing_day"),
            amount.alias("amount"), inside.alias("inside"),
        )
        .groupBy("fs_group", "account", "missing_currency", "missing_day")
        .agg(
            sum_total(F.col("amount")).alias("total"),
            sum_total(F.when(F.col("inside"), F.col("amount"))).alias("eliminated"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def missing_rates(balances: DataFrame) -> DataFrame:
    """Currencies and days for which ``translated_balances`` found no rate, with the number of lines left out."""
    return (
        balances.where(F.col("missing_currency").isNotNull())
        .groupBy(F.col("missing_currency").alias("currency"), F.col("missing_day").alias("day"))
        .agg(F.sum("lines").alias("lines"))
    )


def consolidated(balances: DataFrame) -> DataFrame:
    """Group statement per account, with a last row that makes every column sum to zero.

    Lines without a rate are left out. The last row is there even if nothing is missing.
    """
    rows = balances.where(F.col("missing_currency").isNull()).select("fs_group", "account", "total", "eliminated")
    difference = rows.agg(*[(-sum_total(F.col(c))).alias(c) for c in ("total", "eliminated")]).select(
        F.lit(DIFFERENCE).alias("fs_group"), F.lit(DIFFERENCE).alias("account"), "total", "eliminated"
    )
    return rows.unionByName(difference).select(
        "fs_group", "account", total(F.col("total")).alias("total"), total(F.col("eliminated")).alias("eliminated"),
        total(F.col("total") - F.col("eliminated")).alias("consolidated"),
    )
