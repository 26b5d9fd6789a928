"""Trial balances from stored period balances and from the journal.

Stored balances (``gl_balances``) are wide: an opening column and sixteen period
columns. A trial balance as of period ``p`` adds the opening and the periods up to
``p``. Aggregation runs before any lookup, so the master-data joins see one row
per account instead of one per balance row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import (
    zero,
    credit_of_net,
    credit_part,
    debit_of_net,
    debit_part,
    sum_total,
    total,
)
from ledgerloom.operators import dimensions as dims
from ledgerloom.sources.schemas import PERIOD_COLUMNS

TB_COLUMNS = [
    "company",
    "account",
    "fiscal_year",
    "description",
    "account_type",
    "debit",
    "credit",
    "net",
    "currency",
]


def cumulative_balance(period: int, include_special: bool = False) -> Column:
    """``opening + p01 + ... + p{period}``, nulls as 0.

    Periods 13..16 count only with ``include_special``; otherwise the sum stops at 12.
    """
    last = period if include_special else min(period, 12)
    cols = ["opening"] + PERIOD_COLUMNS[:last]
    expr = F.coalesce(F.col(cols[0]), zero())
    for c in cols[1:]:
        expr = expr + F.coalesce(F.col(c), zero())
    return expr


def _balance_rows(
    gl_balances: DataFrame,
    companies: DataFrame,
    fiscal_year: int,
    company: str | None,
    record_type: str | None,
    account_filter: Column | None,
) -> DataFrame:
    rows = gl_balances.select(
        "company", "fiscal_year", "account", "record_type", "opening", *PERIOD_COLUMNS
    ).where(F.col("fiscal_year") == fiscal_year)
    if company is not None:
        rows = rows.where(F.col("company") == company)
    if record_type is not None:
        rows = rows.where(F.col("record_type") == record_type)
    if account_filter is not None:
        rows = rows.where(account_filter)
    return rows.join(dims.company_settings(companies, "chart", "currency"), "company")


def _with_texts_and_types(
    df: DataFrame, accounts: DataFrame, texts: DataFrame, language: str
) -> DataFrame:
    return df.join(dims.account_descriptions(texts, language), ["chart", "account"], "left").join(
        dims.account_master(accounts).select("chart", "account", "account_type"),
        ["chart", "account"],
        "left",
    )


def trial_balance_extract(
    gl_balances: DataFrame,
    companies: DataFrame,
    accounts: DataFrame,
    texts: DataFrame,
    fiscal_year: int,
    company: str | None = None,
    language: str = "E",
) -> DataFrame:
    """Full-year trial balance of actuals, one output row per stored balance row.

    No grouping: repeated balance rows give repeated output rows. Net is the
    opening plus periods 1..12; the debit/credit split is done per row.
    """
    rows = _balance_rows(gl_balances, companies, fiscal_year, company, "0", None)
    rows = rows.withColumn("net", total(cumulative_balance(12)))
    out = _with_texts_and_types(rows, accounts, texts, language)
    return out.select(
        "company",
        "account",
        "description",
        "account_type",
        "fiscal_year",
        "net",
        debit_of_net("net").alias("debit"),
        credit_of_net("net").alias("credit"),
        "currency",
    )


def trial_balance(
    gl_balances: DataFrame,
    companies: DataFrame,
    accounts: DataFrame,
    texts: DataFrame,
    fiscal_year: int,
    period: int = 12,
    company: str | None = None,
    account_filter: Column | None = None,
    type_filter: Column | None = None,
    language: str = "E",
    record_type: str | None = None,
    include_special: bool = False,
) -> DataFrame:
    """Trial balance as of a period: one row per company and account.

    Balance rows are summed per company and account (repeated rows included),
    then split into debit or credit; zero balances stay. ``account_filter`` is
    applied to the balance rows, ``type_filter`` after the account type has been
    looked up, so accounts of unknown type drop out of a type selection.
    """
    rows = _balance_rows(gl_balances, companies, fiscal_year, company, record_type, account_filter)
    summed = rows.groupBy("company", "chart", "currency", "fiscal_year", "account").agg(
        total(F.sum(cumulative_balance(period, include_special))).alias("net")
    )
    out = _with_texts_and_types(summed, accounts, texts, language)
    if type_filter is not None:
        out = out.where(type_filter)
    return out.select(
        "company",
        "account",
        "fiscal_year",
        "description",
        "account_type",
        debit_of_net("net").alias("debit"),
        credit_of_net("net").alias("credit"),
        "net",
        "currency",
    )


def trial_balance_totals(tb: DataFrame, by: Sequence[str] = ("company",)) -> DataFrame:
    """Row count, total debit, total credit and their difference per group."""
    return (
        tb.groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            sum_total(F.col("debit")).alias("total_debit"),
            sum_total(F.col("credit")).alias("total_credit"),
        )
        .withColumn("difference", total(F.col("total_debit") - F.col("total_credit")))
    )


def trial_balance_subtotals(tb: DataFrame) -> DataFrame:
    """Detail rows, a subtotal per account type and a total per company.

    ``row_level`` is 0 for detail rows, 1 for type subtotals and 2 for the
    company total; it is what tells a subtotal of accounts with a null type
    from the company total.
    """
    levels = tb.groupingSets(
        [["company", "account_type", "account"], ["company", "account_type"], ["company"]],
        "company",
        "account_type",
        "account",
    ).agg(
        F.grouping_id().alias("gid"),
        total(F.sum("debit")).alias("debit"),
        total(F.sum("credit")).alias("credit"),
        total(F.sum("net")).alias("net"),
    )
    row_level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2)
    return levels.select(
        "company",
        row_level.cast("int").alias("row_level"),
        "account_type",
        "account",
        "debit",
        "credit",
        "net",
    )


def account_drilldown(
    gl_balances: DataFrame,
    companies: DataFrame,
    fiscal_year: int,
    selection: DataFrame | None = None,
) -> DataFrame:
    """Movement and running balance in periods 0..16 of each selected account.

    ``selection`` (company, account) restricts the accounts by a semi join;
    without it every account with a balance row that year is listed. The 17
    column sums and their running totals are computed per account before the
    row-per-period unpivot, so no window or extra shuffle is needed.
    """
    rows = gl_balances.where(F.col("fiscal_year") == fiscal_year)
    rows = dims.known_companies(rows, companies)
    if selection is not None:
        rows = rows.join(selection.select("company", "account").distinct(), ["company", "account"], "left_semi")
    cols = ["opening"] + PERIOD_COLUMNS
    sums = rows.groupBy("company", "fiscal_year", "account").agg(
        *[sum_total(F.col(c)).alias(f"m{i}") for i, c in enumerate(cols)]
    )
    running = []
    acc = None
    for i in range(len(cols)):
        acc = F.col(f"m{i}") if acc is None else acc + F.col(f"m{i}")
        running.append(
            F.struct(
                F.lit(i).alias("period"),
                F.col(f"m{i}").alias("movement"),
                total(acc).alias("balance"),
            )
        )
    return sums.select(
        "company", "account", "fiscal_year", F.inline(F.array(*running))
    ).select(
        "company",
        "account",
        "fiscal_year",
        F.col("period").cast("int").alias("period"),
        total(F.col("movement")).alias("movement"),
        total(F.col("balance")).alias("balance"),
    )


def chart_trial_balance(
    journal: DataFrame,
    companies: DataFrame,
    accounts: DataFrame,
    texts: DataFrame,
    fiscal_year: int,
    language: str = "E",
) -> DataFrame:
    """Every account of each company's chart with its gross debit and credit.

    ``journal`` is the de-duplicated journal (lines with their headers). Accounts
    without postings show zeros; postings on accounts outside the chart do not
    appear. Net is debit minus credit.
    """
    totals = (
        journal.where(F.col("fiscal_year") == fiscal_year)
        .groupBy("company", "account")
        .agg(sum_total(debit_part()).alias("debit"), sum_total(credit_part()).alias("credit"))
    )
    grid = dims.company_accounts(companies, accounts).join(
        dims.company_settings(companies, "currency"), "company"
    )
    out = grid.join(totals, ["company", "account"], "left").join(
        dims.account_descriptions(texts, language), ["chart", "account"], "left"
    )
    debit = F.coalesce(F.col("debit"), zero())
    credit = F.coalesce(F.col("credit"), zero())
    return out.select(
        "company",
        "account",
        "description",
        "fs_group",
        total(debit).alias("debit"),
        total(credit).alias("credit"),
        total(debit - credit).alias("net"),
        "currency",
    )


def trial_balance_report(chart_tb: DataFrame, companies: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """Display-ready trial balance: formatted amounts, a TOTAL row and the balanced flag.

    ``chart_tb`` is the output of ``chart_trial_balance``. Per company a row with
    account ``TOTAL`` holds the sums; its ``balanced`` is ``YES`` when debits and
    credits agree within the tolerance, other rows have a null flag.
    """
    from decimal import Decimal

    from ledgerloom.functions.formatting import currency_symbol, display_amount, yes_no

    detail = chart_tb.select(
        "company", "account", "description", "fs_group", "debit", "credit", "net",
        F.lit(None).cast("boolean").alias("_balanced"),
    )
    totals = chart_tb.groupBy("company").agg(
        total(F.sum("debit")).alias("debit"),
        total(F.sum("credit")).alias("credit"),
        total(F.sum("net")).alias("net"),
    )
    totals = totals.select(
        "company",
        F.lit("TOTAL").alias("account"),
        F.lit(None).cast("string").alias("description"),
        F.lit(None).cast("string").alias("fs_group"),
        "debit",
        "credit",
        "net",
        (F.abs(F.col("debit") - F.col("credit")) < F.lit(Decimal(tolerance))).alias("_balanced"),
    )
    rows = detail.unionByName(totals).join(dims.company_settings(companies, "currency"), "company")
    symbol = currency_symbol("currency")
    return rows.select(
        "company",
        "account",
        "description",
        "fs_group",
        display_amount("debit", symbol).alias("debit"),
        display_amount("credit", symbol).alias("credit"),
        display_amount("net", symbol).alias("net"),
        F.when(F.col("_balanced").isNotNull(), yes_no("_balanced")).alias("balanced"),
    )
