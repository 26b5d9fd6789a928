"""Month-end close for one calendar month.

Steps, each written as its own dataset under the output folder:

1. ``posted``: the month's journal posted to period balances.
2. ``accruals`` and ``deferrals``: expenses earned but not billed and income
   earned from advances, prorated from the service schedules.
3. ``depreciation``: the month's depreciation per asset (book area) and one
   balanced entry per company.
4. ``revaluation``: foreign-currency open receivables at month-end rates, with
   one entry per company booking gains and losses against receivables.
5. ``grir`` and ``intercompany``: open reconciliation exceptions.
6. ``trial_balance``: the stored balances up to the previous period, the month's
   movements and all closing entries, per company and account.
7. ``financial_statements``: balance sheet and profit-and-loss totals per company
   from that trial balance.
8. ``locks``: each company's posting windows with the closed period removed.

Steps 1-5 and 8 read only the input tables and run concurrently; steps 6 and 7
start when they are written. The result is a summary: per company and step
the number of items and the debit and credit amounts involved.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import sum_total, total
from ledgerloom.functions.calendar import fiscal_period_of, fiscal_year_of, period_key
from ledgerloom.operators import accruals, assets, close, dimensions as dims, entries, ledger, reconcile, subledger
from ledgerloom.operators.journal import journal
from ledgerloom.plans.common import run_concurrently, write_table
from ledgerloom.sources.schemas import ENTRIES, MONEY, POSTING_WINDOW
from ledgerloom.sources.tables import LedgerTables

RECEIVABLES = "120000"
FX_GAIN = "420100"
FX_LOSS = "560100"


def _month_bounds(period_end: dt.date) -> tuple[dt.date, dt.date]:
    return period_end.replace(day=1), period_end


def fx_entries(reval: DataFrame, period_end: dt.date, fiscal_year: int) -> DataFrame:
    """One entry per company: gains debit receivables and credit FX gains, losses the reverse."""
    per = reval.where(F.col("gain_loss").isNotNull()).groupBy("company").agg(
        F.sum(F.when(F.col("gain_loss") > 0, F.col("gain_loss")).otherwise(0)).alias("gain"),
        F.sum(F.when(F.col("gain_loss") < 0, -F.col("gain_loss")).otherwise(0)).alias("loss"),
    )
    zero = F.lit(Decimal("0.00")).cast(MONEY)

    def posting(account, debit, credit):
        return F.struct(
            F.lit(account).alias("account"), F.lit(None).cast("string").alias("name"),
            debit.cast(MONEY).alias("debit"), credit.cast(MONEY).alias("credit"),
        )

    postings = F.filter(
        F.array(
            posting(RECEIVABLES, F.col("gain"), zero),
            posting(FX_GAIN, zero, F.col("gain")),
            posting(FX_LOSS, F.col("loss"), zero),
            posting(RECEIVABLES, zero, F.col("loss")),
        ),
        lambda p: (p["debit"] + p["credit"]) != 0,
    )
    return per.select(
        "company",
        F.lit(fiscal_year).cast("int").alias("fiscal_year"),
        F.lit(f"FX{period_end:%Y%m}").alias("doc_no"),
        F.lit("Foreign-currency revaluation").alias("description"),
        F.lit(period_end).alias("entry_date"),
        postings.alias("postings"),
    ).select([F.col(f.name).cast(f.dataType) for f in ENTRIES.fields])


def locked_windows(companies: DataFrame, period_end: dt.date) -> DataFrame:
    """Posting windows with the fiscal period containing ``period_end`` removed.

    A window that contains the period is split around it; the work is array
    arithmetic on each company row.
    """
    c = companies.select(
        "company",
        "posting_windows",
        fiscal_year_of(F.lit(period_end), "fy_start_month").alias("locked_year"),
        fiscal_period_of(F.lit(period_end), "fy_start_month").alias("locked_period"),
    )
    key = period_key("locked_year", "locked_period")

    def split(w):
        lo = period_key(w["from_year"], w["from_period"])
        hi = period_key(w["to_year"], w["to_period"])
        before = F.struct(
            w["from_year"].alias("from_year"), w["from_period"].alias("from_period"),
            F.when(F.col("locked_period") == 1, F.col("locked_year") - 1).otherwise(F.col("locked_year")).alias("to_year"),
            F.when(F.col("locked_period") == 1, F.lit(16)).otherwise(F.col("locked_period") - 1).alias("to_period"),
        )
        after = F.struct(
            F.col("locked_year").alias("from_year"), (F.col("locked_period") + 1).alias("from_period"),
            w["to_year"].alias("to_year"), w["to_period"].alias("to_period"),
        )
        inside = (lo <= key) & (key <= hi)
        return F.when(~inside, F.array(w)).otherwise(
            F.concat(
                F.when(lo < key, F.array(before)).otherwise(F.array().cast(f"array<{POSTING_WINDOW.simpleString()}>")),
                F.when(key < hi, F.array(after)).otherwise(F.array().cast(f"array<{POSTING_WINDOW.simpleString()}>")),
            )
        )

    return c.select(
        "company",
        F.col("locked_year").cast("int").alias("locked_year"),
        F.col("locked_period").cast("int").alias("locked_period"),
        F.flatten(F.transform(F.coalesce("posting_windows", F.array().cast(f"array<{POSTING_WINDOW.simpleString()}>")), split)).alias("posting_windows"),
    )


def _entry_summary(df: DataFrame, step: str) -> DataFrame:
    flat = entries.postings_of(df)
    return flat.groupBy("company").agg(
        F.count(F.lit(1)).cast("bigint").alias("items"),
        sum_total(F.col("debit")).alias("debit"),
        sum_total(F.col("credit")).alias("credit"),
    ).withColumn("step", F.lit(step))


def _count_summary(df: DataFrame, step: str) -> DataFrame:
    return df.groupBy("company").agg(F.count(F.lit(1)).cast("bigint").alias("items")).select(
        "company", "items", F.lit(Decimal("0.00")).cast("decimal(28,2)").alias("debit"),
        F.lit(Decimal("0.00")).cast("decimal(28,2)").alias("credit"), F.lit(step).alias("step"),
    )


def month_end_close(
    spark: SparkSession,
    t: LedgerTables,
    period_end: dt.date,
    rates: DataFrame,
    out_dir: str,
) -> DataFrame:
    """Run the month-end close for the calendar month ending on ``period_end``."""
    import os

    def path(name: str) -> str:
        return os.path.join(out_dir, name)

    companies, accounts = t.dimension("companies"), t.dimension("accounts")
    first, last = _month_bounds(period_end)

    def own_year(entry: DataFrame) -> DataFrame:
        return accruals.in_own_fiscal_year(entry, companies)

    def post() -> None:
        j = journal(t.journal_lines, t.journal_headers, ["account", "dc", "amount"], ["posting_date", "period"])
        month = dims.known_companies(j.where(F.col("posting_date").between(F.lit(first), F.lit(last))), companies)
        write_table(ledger.post_to_ledger(month), path("posted"))

    def month_of(kind: str, label: str) -> DataFrame:
        # Only the month's own change, as the months before have booked theirs.
        changes = accruals.month_entries(t.service_schedules, companies, period_end).where(F.col("kind") == kind)
        return accruals.entry_documents(changes, companies, period_end, label)

    def accrue() -> None:
        write_table(month_of("A", "Accrual"), path("accruals"))

    def release() -> None:
        write_table(month_of("D", "Deferral release"), path("deferrals"))

    def depreciate() -> None:
        write_table(assets.depreciation_run(t.assets, companies, "01", first, first), path("depreciation_charges"))
        charges = spark.read.parquet(path("depreciation_charges"))
        write_table(own_year(assets.depreciation_entries(charges, period_end.year, period_end)), path("depreciation"))

    def revalue() -> None:
        write_table(subledger.fx_revaluation(t.open_items, companies, rates, period_end), path("revaluation_items"))
        items = spark.read.parquet(path("revaluation_items"))
        write_table(own_year(fx_entries(items, period_end, period_end.year)), path("revaluation"))

    def reconcile_grir() -> None:
        grir = reconcile.grir_clearing(t.goods_movements, t.invoice_lines, t.invoice_headers).where(
            F.col("status").isin("variance", "not invoiced", "not received")
        )
        write_table(grir, path("grir"))

    def reconcile_intercompany() -> None:
        ic_lines = journal(
            t.journal_lines, t.journal_headers, ["account", "dc", "amount", "trading_partner"], ["posting_date"]
        )
        ic = reconcile.intercompany_match(ic_lines, companies, accounts, first, last).where(~F.col("matched"))
        write_table(ic, path("intercompany"))

    def lock() -> None:
        write_table(locked_windows(companies, period_end), path("locks"))

    # The steps above read only the input tables, so they run side by side.
    run_concurrently(post, accrue, release, depreciate, revalue, reconcile_grir, reconcile_intercompany, lock)

    posted = spark.read.parquet(path("posted"))
    adjustments = [
        (step, spark.read.parquet(path(name)))
        for step, name in (("accrue", "accruals"), ("release deferrals", "deferrals"), ("depreciate", "depreciation"), ("revalue", "revaluation"))
    ]

    period = companies.select(
        "company", fiscal_year_of(F.lit(period_end), "fy_start_month").alias("fiscal_year"),
        fiscal_period_of(F.lit(period_end), "fy_start_month").alias("closing_period"),
    )
    opening = (
        ledger.load_gl_balances(t.gl_balances).where(F.col("record_type") == "0")
        .join(period, ["company", "fiscal_year"]).where(F.col("period") < F.col("closing_period"))
    )
    adjusted = posted.select("company", "account", "amount").unionByName(opening.select("company", "account", "amount"))
    for _, entry in adjustments:
        flat = entries.postings_of(entry).select("company", "account", (F.col("debit") - F.col("credit")).alias("amount"))
        adjusted = adjusted.unionByName(flat)
    tb = adjusted.groupBy("company", "account").agg(total(F.sum("amount")).alias("net"))
    write_table(tb, path("trial_balance"))
    # All profit and loss in the trial balance belongs to the running year.
    balances = spark.read.parquet(path("trial_balance")).select(
        "company", "account", F.lit(period_end.year).alias("fiscal_year"), F.col("net").alias("balance")
    )
    grouped = dims.with_account_attributes(balances, companies, accounts)
    write_table(close.statements(grouped, companies, period_end.year), path("financial_statements"))

    parts = [
        posted.groupBy("company").agg(
            F.count(F.lit(1)).cast("bigint").alias("items"),
            sum_total(F.when(F.col("amount") > 0, F.col("amount"))).alias("debit"),
            sum_total(F.when(F.col("amount") < 0, -F.col("amount"))).alias("credit"),
        ).withColumn("step", F.lit("post"))
    ]
    parts += [_entry_summary(e, step) for step, e in adjustments]
    parts.append(_count_summary(spark.read.parquet(path("grir")), "reconcile gr/ir"))
    ic_sides = spark.read.parquet(path("intercompany")).select(F.explode(F.array("company_a", "company_b")).alias("company"))
    parts.append(_count_summary(ic_sides, "reconcile intercompany"))
    tb_stored = spark.read.parquet(path("trial_balance"))
    parts.append(
        tb_stored.groupBy("company").agg(
            F.count(F.lit(1)).cast("bigint").alias("items"),
            sum_total(F.when(F.col("net") > 0, F.col("net"))).alias("debit"),
            sum_total(F.when(F.col("net") < 0, -F.col("net"))).alias("credit"),
        ).withColumn("step", F.lit("trial balance"))
    )
    parts.append(
        spark.read.parquet(path("financial_statements")).select(
            "company", F.lit(5).cast("bigint").alias("items"), total(F.col("assets") + F.col("expenses")).alias("debit"),
            total(F.col("liabilities") + F.col("equity") + F.col("revenue")).alias("credit"),
            F.lit("financial statements").alias("step"),
        )
    )
    parts.append(_count_summary(spark.read.parquet(path("locks")), "lock period"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("company", "step", "items", "debit", "credit")
