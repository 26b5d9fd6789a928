"""Lookups into the master data: company settings, account master and texts.

The master tables are small and of bounded size (they do not grow with the
ledger). ``LedgerTables.dimension`` marks them for broadcast after checking
their row count; the mark survives the de-duplication below, so the fact side is
never shuffled for a lookup. Unmarked (oversized) inputs fall back to Spark's own
size-based choice of join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def company_settings(companies: DataFrame, *cols: str) -> DataFrame:
    """One row per company code with the requested columns."""
    return companies.select("company", *cols).distinct()


def account_master(accounts: DataFrame) -> DataFrame:
    """One row per ``(chart, account)`` with type and statement group."""
    return accounts.select("chart", "account", "account_type", "fs_group").distinct()


def account_descriptions(texts: DataFrame, language: str = "E") -> DataFrame:
    """Account texts of one language, one row per ``(chart, account)``.

    The language filter runs before the join, so an account without a text in
    that language keeps its row with a null description.
    """
    return (
        texts.where(F.col("language") == language)
        .select("chart", "account", "description")
        .distinct()
    )


def company_accounts(companies: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every account of each company's chart: ``(company, chart, account, type, group)``.

    The size is companies x accounts per chart, both bounded master tables.
    """
    c = companies.select("company", "chart").distinct()
    return c.join(account_master(accounts), "chart")


def with_account_attributes(
    df: DataFrame, companies: DataFrame, accounts: DataFrame, cols=("fs_group",)
) -> DataFrame:
    """Add account attributes looked up in the company's chart (null when unknown)."""
    lookup = company_accounts(companies, accounts).select("company", "account", *cols)
    return df.join(lookup, ["company", "account"], "left")


def mark_listed_accounts(
    df: DataFrame, companies: DataFrame, accounts: DataFrame, mark: str, condition: Column | None = None
) -> DataFrame:
    """Add ``mark``: true where the company's chart lists the account (and ``condition`` holds for it), else null.

    The company gives the chart, then chart and account are looked up. Both lookups
    are broadcast, so raw journal lines are never shuffled by account.
    """
    charts = companies.select("company", F.col("chart").alias("_chart")).distinct()
    listed = account_master(accounts) if condition is None else account_master(accounts).where(condition)
    listed = listed.select(F.col("chart").alias("_chart"), "account").distinct().withColumn(mark, F.lit(True))
    return df.join(charts, "company", "left").join(listed, ["_chart", "account"], "left").select(*df.columns, mark)


def in_listed_accounts(df: DataFrame, companies: DataFrame, accounts: DataFrame, condition: Column) -> DataFrame:
    """Rows whose account is in the company's chart and meets ``condition``."""
    return mark_listed_accounts(df, companies, accounts, "_listed", condition).where("_listed").drop("_listed")


def known_companies(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Rows whose company exists in the company table."""
    return df.join(companies.select("company").distinct(), "company", "left_semi")
