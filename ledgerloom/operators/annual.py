"""Reports of the annual accounts: where cash came from, and how fixed assets developed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import credit_part, debit_part, sum_total, total, valid_dc, zero
from ledgerloom.functions.calendar import month_index_of
from ledgerloom.operators import dimensions as dims
from ledgerloom.operators.assets import ASSET_KEY, accumulated, months_used
from ledgerloom.operators.journal import DOC_KEY

DIFFERENCE = "DIFFERENCE"


def cash_flow_statement(
    journal: DataFrame, companies: DataFrame, accounts: DataFrame, cash_accounts: list[str]
) -> DataFrame:
    """What each other account brought into or took out of cash, from the documents that touch a cash account.

    Credits on another account mean that cash came in. Documents that don't balance leave
    a difference to the year's change in cash; it gets a row of its own. The search for
    cash documents uses the partitioning that the journal has.
    """
    cash = F.col("account").isin(*cash_accounts)
    lines = journal.where(valid_dc()).withColumn("cash", F.max(cash).over(Window.partitionBy(*DOC_KEY))).where("cash")
    year = ["company", "fiscal_year"]
    sums = lines.groupBy(*year, "account").agg(
        sum_total(credit_part()).alias("inflow"), sum_total(debit_part()).alias("outflow")
    )
    others = dims.with_account_attributes(sums.where(~cash), companies, accounts)
    # Over whole documents debits equal credits, so what all accounts together leave is the difference.
    missing = sums.groupBy(*year).agg(F.sum(F.col("outflow") - F.col("inflow")).alias("net")).where("net <> 0")
    difference = missing.select(
        *year, F.lit(DIFFERENCE).alias("account"), F.lit(None).cast("string").alias("fs_group"),
        F.greatest("net", zero()).alias("inflow"), F.greatest(-F.col("net"), zero()).alias("outflow"),
    )
    return others.unionByName(difference).select(
        *year, "account", "fs_group", total(F.col("inflow")).alias("inflow"), total(F.col("outflow")).alias("outflow"),
        total(F.col("inflow") - F.col("outflow")).alias("net"),
    )


def asset_history_sheet(assets: DataFrame, companies: DataFrame, opening: dt.date, closing: dt.date) -> DataFrame:
    """Cost and depreciation per asset class from the ``opening`` to the ``closing`` date, both ends of a month.

    Assets without a life, or without a rate where they need one, keep their cost.
    """
    rows = dims.known_companies(assets.repartition(*ASSET_KEY).distinct(), companies).where(
        (F.col("start_date") <= F.lit(closing)) & (F.col("retired_on").isNull() | (F.col("retired_on") > F.lit(opening)))
    )

    def depreciated(day: dt.date):
        value = F.when(F.col("life_months") > 0, accumulated(months_used(month_index_of(day))))
        return F.coalesce(value, zero())

    rows = rows.withColumns({
        "before": depreciated(opening), "after": depreciated(closing),
        "old": F.col("start_date") <= F.lit(opening), "gone": F.coalesce(F.col("retired_on") <= F.lit(closing), F.lit(False)),
    })
    sums = rows.groupBy("company", "asset_class", "area").agg(
        sum_total(F.when(F.col("old"), F.col("cost"))).alias("opening_cost"),
        sum_total(F.when(~F.col("old"), F.col("cost"))).alias("additions"),
        sum_total(F.when(F.col("gone"), F.col("cost"))).alias("retirements"),
        sum_total(F.col("before")).alias("opening_depreciation"),
        sum_total(F.col("after") - F.col("before")).alias("charge"),
        sum_total(F.when(F.col("gone"), F.col("after"))).alias("written_off"),
    )
    closing_cost = F.col("opening_cost") + F.col("additions") - F.col("retirements")
    left = F.col("opening_depreciation") + F.col("charge") - F.col("written_off")
    return sums.select(
        "company", "asset_class", "area", "opening_cost", "additions", "retirements", total(closing_cost).alias("closing_cost"),
        "opening_depreciation", "charge", "written_off", total(left).alias("closing_depreciation"),
        total(closing_cost - left).alias("net_book_value"),
    )
