"""Accruals and deferrals prorated by elapsed service days.

A schedule row describes one service item: ``(company, item, debit_account,
credit_account, amount, booked, start_date, end_date)``. By a period end the
earned part is ``amount * elapsed / total`` days (both counted inclusively),
clamped to ``0..amount`` and rounded half up to cents; the entry posts the earned
part not yet booked. Each item is prorated on its own row and becomes one
two-posting entry in its company's fiscal year.

* Accrual: an expense earned but not yet invoiced; debit the expense account,
  credit the accrued liability.
* Deferral: income received in advance; debit the liability, credit revenue
  for the part of the service delivered.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import fiscal_year_of
from ledgerloom.sources.schemas import ENTRIES, MONEY, TOTAL

SCHEDULE_COLUMNS = [
    "company", "item", "debit_account", "credit_account", "amount", "booked", "start_date", "end_date",
]


def earned_amount(period_end: dt.date) -> Column:
    """The part of ``amount`` earned by ``period_end``, in exact decimals."""
    total_days = F.datediff(F.col("end_date"), F.col("start_date")) + 1
    elapsed = F.datediff(F.least(F.col("end_date"), F.lit(period_end)), F.col("start_date")) + 1
    elapsed = F.least(F.greatest(elapsed, F.lit(0)), total_days)
    earned = F.round(F.col("amount") * elapsed / F.greatest(total_days, F.lit(1)), 2)
    at_once = F.when(F.col("start_date") <= F.lit(period_end), F.col("amount")).otherwise(Decimal("0.00"))
    return F.when(total_days > 0, earned).otherwise(at_once).cast(TOTAL)


def in_own_fiscal_year(entries: DataFrame, companies: DataFrame) -> DataFrame:
    """Entries of known companies, each in the fiscal year of its date by its company's calendar."""
    years = companies.select("company", "fy_start_month")
    return (
        entries.join(years, "company")
        .withColumn("fiscal_year", fiscal_year_of("entry_date", "fy_start_month").cast("int"))
        .select([f.name for f in ENTRIES.fields])
    )


def accrual_schedule(services: DataFrame, period_end: dt.date) -> DataFrame:
    """Expenses billed in arrears; those billed by the period end are booked in full."""
    billed = F.col("billed_on") <= F.lit(period_end)
    return services.where(F.col("kind") == "A").distinct().select(
        "company", "item", F.col("result_account").alias("debit_account"), F.col("balance_account").alias("credit_account"),
        "amount", F.when(billed, F.col("amount")).otherwise(Decimal("0.00")).alias("booked"),
        F.col("service_start").alias("start_date"), F.col("service_end").alias("end_date"),
    )


def deferral_schedule(services: DataFrame, period_end: dt.date) -> DataFrame:
    """Income received by the period end for a service that may last longer."""
    received = (F.col("kind") == "D") & (F.col("billed_on") <= F.lit(period_end))
    return services.where(received).distinct().select(
        "company", "item", F.col("balance_account").alias("debit_account"), F.col("result_account").alias("credit_account"),
        "amount", F.lit(Decimal("0.00")).alias("booked"),
        F.col("service_start").alias("start_date"), F.col("service_end").alias("end_date"),
    )


def prorated_entries(schedule: DataFrame, companies: DataFrame, period_end: dt.date, label: str) -> DataFrame:
    """One entry per schedule item with a positive unbooked earned amount.

    A service that ends before it starts counts as earned in full on its start date.
    """
    due = schedule.select(*SCHEDULE_COLUMNS).withColumn(
        "_post", (earned_amount(period_end) - F.coalesce(F.col("booked"), F.lit(Decimal("0.00")))).cast(TOTAL)
    ).where(F.col("_post") > 0)
    zero = F.lit(Decimal("0.00")).cast(MONEY)
    postings = F.array(
        F.struct(
            F.col("debit_account").alias("account"),
            F.lit(None).cast("string").alias("name"),
            F.col("_post").cast(MONEY).alias("debit"),
            zero.alias("credit"),
        ),
        F.struct(
            F.col("credit_account").alias("account"),
            F.lit(None).cast("string").alias("name"),
            zero.alias("debit"),
            F.col("_post").cast(MONEY).alias("credit"),
        ),
    )
    dated = due.select(
        "company",
        F.lit(None).cast("int").alias("fiscal_year"),
        F.col("item").alias("doc_no"),
        F.concat(F.lit(label + " "), F.col("item")).alias("description"),
        F.lit(period_end).alias("entry_date"),
        postings.alias("postings"),
    ).select([F.col(f.name).cast(f.dataType) for f in ENTRIES.fields])
    return in_own_fiscal_year(dated, companies)


def accrual_entries(schedule: DataFrame, companies: DataFrame, period_end: dt.date) -> DataFrame:
    """Accrue expenses earned by the period end but not yet booked."""
    return prorated_entries(schedule, companies, period_end, "Accrual")


def deferral_entries(schedule: DataFrame, companies: DataFrame, period_end: dt.date) -> DataFrame:
    """Release income received in advance for the service delivered by the period end."""
    return prorated_entries(schedule, companies, period_end, "Deferral release")


def month_entries(services: DataFrame, companies: DataFrame, period_end: dt.date) -> DataFrame:
    """What each service item adds to accruals (kind A) or deferrals (kind D) in the month ending on ``period_end``.

    An item's due amount is its earned part while the expense isn't billed, or once
    the income has been received. The month posts the change since the end of the
    month before, which is negative when a bill replaces an accrual. Returns
    ``company, item, kind, debit_account, credit_account, amount``; each row
    balances by itself. Services that end before they start are left out.
    """
    before = period_end.replace(day=1) - dt.timedelta(days=1)
    items = services.distinct().join(companies.select("company").distinct(), "company").withColumns(
        {"start_date": F.col("service_start"), "end_date": F.col("service_end")}
    )

    def due(day: dt.date) -> Column:
        billed = F.coalesce(F.col("billed_on") <= F.lit(day), F.lit(False))
        counts = ((F.col("kind") == "A") & ~billed) | ((F.col("kind") == "D") & billed)
        return F.when(counts, earned_amount(day)).otherwise(Decimal("0.00"))

    accrued = F.col("kind") == "A"
    return items.where("service_start <= service_end").select(
        "company", "item", "kind",
        F.when(accrued, F.col("result_account")).otherwise(F.col("balance_account")).alias("debit_account"),
        F.when(accrued, F.col("balance_account")).otherwise(F.col("result_account")).alias("credit_account"),
        (due(period_end) - due(before)).cast(MONEY).alias("amount"),
    ).where("amount <> 0")


def entry_documents(entries: DataFrame, companies: DataFrame, period_end: dt.date, label: str) -> DataFrame:
    """Nested entries, one per service item, from ``month_entries``; a negative amount changes sides."""
    size, zero = F.abs("amount").cast(MONEY), F.lit(Decimal("0.00")).cast(MONEY)
    back = F.col("amount") < 0

    def posting(account: Column, debit: Column, credit: Column) -> Column:
        return F.struct(
            account.alias("account"), F.lit(None).cast("string").alias("name"), debit.alias("debit"), credit.alias("credit")
        )

    dated = entries.select(
        "company", F.lit(None).cast("int").alias("fiscal_year"), F.col("item").alias("doc_no"),
        F.concat(F.lit(label + " "), F.col("item")).alias("description"), F.lit(period_end).alias("entry_date"),
        F.array(
            posting(F.when(back, F.col("credit_account")).otherwise(F.col("debit_account")), size, zero),
            posting(F.when(back, F.col("debit_account")).otherwise(F.col("credit_account")), zero, size),
        ).alias("postings"),
    ).select([F.col(f.name).cast(f.dataType) for f in ENTRIES.fields])
    return in_own_fiscal_year(dated, companies)


def entry_totals(entries: DataFrame) -> DataFrame:
    """Accruals and deferrals per company and account from ``month_entries``, debit positive."""
    sides = F.explode(F.array(
        F.struct(F.col("debit_account").alias("account"), F.col("amount").cast(TOTAL).alias("amount")),
        F.struct(F.col("credit_account").alias("account"), (-F.col("amount")).cast(TOTAL).alias("amount")),
    ))
    return entries.select("company", "kind", sides.alias("side")).groupBy("company", "side.account").agg(
        F.sum(F.when(F.col("kind") == "A", F.col("side.amount"))).alias("accruals"),
        F.sum(F.when(F.col("kind") == "D", F.col("side.amount"))).alias("deferrals"),
    )
