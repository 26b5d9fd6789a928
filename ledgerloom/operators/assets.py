"""Fixed-asset depreciation and book values.

Months are counted as ``year * 12 + month``. After ``k`` of ``n`` months of life
the accumulated depreciation is ``cost * k / n`` for straight line (``LINR``) or
``cost * (1 - (1 - rate / 12) ** k)`` for declining balance (``DEGR``), rounded
half up to cents. A period's charge is the difference of two rounded
accumulated values, so the charges of consecutive periods add up exactly to the
accumulated amount. Each asset row is independent: the work is a per-row
projection, spread over tasks like any scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import month_index, month_index_of
from ledgerloom.operators import dimensions as dims
from ledgerloom.sources.schemas import ENTRIES, TOTAL

ASSET_KEY = ["company", "asset", "area"]


def eligible_assets(assets: DataFrame, companies: DataFrame, area: str | None, last_day: dt.date) -> DataFrame:
    """Distinct asset rows of known companies with a positive life started by ``last_day``."""
    rows = assets.repartition(*ASSET_KEY).distinct()
    if area is not None:
        rows = rows.where(F.col("area") == area)
    rows = dims.known_companies(rows, companies)
    return rows.where((F.col("life_months") > 0) & (F.col("start_date") <= F.lit(last_day)))


def months_used(through_month: int) -> Column:
    """Depreciation months through a month index, capped at retirement and life."""
    t = F.lit(through_month)
    t = F.when(F.col("retired_on").isNotNull(), F.least(t, month_index("retired_on"))).otherwise(t)
    k = t - month_index("start_date") + 1
    return F.least(F.greatest(k, F.lit(0)), F.col("life_months"))


def accumulated(k: Column) -> Column:
    """Accumulated depreciation after ``k`` months, rounded half up to cents.

    The declining-balance factor is a double power (about 16 significant
    digits); it is widened to a decimal before it multiplies the cost, so the
    product and its rounding are exact decimal operations.
    """
    straight = F.col("cost") * k / F.col("life_months")
    factor = (F.lit(1.0) - F.pow(F.lit(1.0) - F.col("rate").cast("double") / 12.0, k.cast("double"))).cast(
        "decimal(24,18)"
    )
    declining = F.col("cost") * factor
    value = F.when(F.col("method") == "LINR", straight).when(F.col("method") == "DEGR", declining)
    return F.round(value, 2).cast(TOTAL)


def depreciation_run(
    assets: DataFrame, companies: DataFrame, area: str, first_month: dt.date, last_month: dt.date
) -> DataFrame:
    """Charge per asset for the months ``first_month``..``last_month`` (inclusive).

    Assets with a zero charge are not listed.
    """
    before = month_index_of(first_month) - 1
    through = month_index_of(last_month)
    rows = eligible_assets(assets, companies, area, _month_end(last_month))
    rows = rows.withColumn("_k0", months_used(before)).withColumn("_k1", months_used(through))
    charge = accumulated(F.col("_k1")) - accumulated(F.col("_k0"))
    out = rows.withColumn("charge", charge.cast(TOTAL))
    return out.where(F.col("charge") != 0).select(
        "company",
        "asset",
        "area",
        "method",
        (F.col("_k1") - F.col("_k0")).cast("int").alias("months"),
        "charge",
        "expense_account",
        "accumulated_account",
    )


def depreciation_entries(charges: DataFrame, fiscal_year: int, entry_date: dt.date) -> DataFrame:
    """One balanced entry per company: debit expense, credit accumulated depreciation.

    Charges are summed per account before the postings are collected, so each
    entry holds at most two postings per account of the chart.
    """
    debits = charges.groupBy("company", F.col("expense_account").alias("account")).agg(
        F.sum("charge").alias("debit")
    ).withColumn("credit", F.lit(0))
    credits = charges.groupBy("company", F.col("accumulated_account").alias("account")).agg(
        F.sum("charge").alias("credit")
    ).withColumn("debit", F.lit(0))
    postings = debits.unionByName(credits).select(
        "company",
        F.struct(
            (F.col("credit") > 0).cast("int").alias("side"),
            "account",
            F.lit(None).cast("string").alias("name"),
            F.col("debit").cast("decimal(18,2)").alias("debit"),
            F.col("credit").cast("decimal(18,2)").alias("credit"),
        ).alias("p"),
    )
    entries = postings.groupBy("company").agg(F.sort_array(F.collect_list("p")).alias("p"))
    return entries.select(
        "company",
        F.lit(fiscal_year).cast("int").alias("fiscal_year"),
        F.concat(F.lit("DEPR"), F.lit(str(fiscal_year))).alias("doc_no"),
        F.lit("Depreciation run").alias("description"),
        F.lit(entry_date).alias("entry_date"),
        F.transform("p", lambda x: F.struct(x["account"], x["name"], x["debit"], x["credit"])).alias(
            "postings"
        ),
    ).select([F.col(f.name).cast(f.dataType) for f in ENTRIES.fields])


def book_values(assets: DataFrame, companies: DataFrame, key_date: dt.date) -> DataFrame:
    """Accumulated depreciation and net book value of active assets at a key date."""
    rows = eligible_assets(assets, companies, None, key_date).where(
        F.col("retired_on").isNull() | (F.col("retired_on") > F.lit(key_date))
    )
    rows = rows.withColumn("_k", months_used(month_index_of(key_date)))
    acc = accumulated(F.col("_k"))
    return rows.select(
        "company",
        "asset",
        "area",
        "asset_class",
        "method",
        "cost",
        F.col("_k").cast("int").alias("months"),
        acc.alias("accumulated"),
        (F.col("cost") - acc).cast(TOTAL).alias("net_book_value"),
    )


def _month_end(day: dt.date) -> dt.date:
    nxt = dt.date(day.year + (day.month == 12), day.month % 12 + 1, 1)
    return nxt - dt.timedelta(days=1)
