"""Posting the journal to period balances, and loading stored balances.

Balances are held long: one row per company, fiscal year, account, record type
and period, with a signed amount (debit positive). The wide form, an opening
column plus ``p01..p16``, is an input and output format only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import signed, total, valid_dc
from ledgerloom.sources.schemas import PERIOD_COLUMNS, TOTAL

BALANCE_KEY = ["company", "fiscal_year", "account", "record_type", "period"]
ACTUAL = "0"


def post_to_ledger(journal: DataFrame, record_type: str = ACTUAL) -> DataFrame:
    """Signed balance per company, fiscal year, account and header period.

    ``journal`` is the de-duplicated journal with the header's ``period``. Lines
    with an indicator other than debit or credit are left out. The sum is
    partial-aggregated in each task before the shuffle, so a hot account costs
    one row per task, not one per line.
    """
    return (
        journal.where(valid_dc())
        .groupBy("company", "fiscal_year", "account", "period")
        .agg(total(F.sum(signed())).alias("amount"))
        .select(
            "company",
            "fiscal_year",
            "account",
            F.lit(record_type).alias("record_type"),
            F.col("period").cast("int").alias("period"),
            "amount",
        )
    )


def to_wide(balances: DataFrame) -> DataFrame:
    """Long balances to one row per company, year, account and record type.

    Period 0 becomes ``opening`` and periods 1..16 ``p01..p16``; a period without a
    row is null. The pivot values are listed, so no pass over the data is
    needed to find them.
    """
    wide = (
        balances.groupBy("company", "fiscal_year", "account", "record_type")
        .pivot("period", list(range(0, 17)))
        .agg(F.sum("amount"))
    )
    names = ["opening"] + PERIOD_COLUMNS
    return wide.select(
        "company",
        "fiscal_year",
        "account",
        "record_type",
        *[F.col(str(i)).cast(TOTAL).alias(names[i]) for i in range(17)],
    )


def post_to_ledger_wide(journal: DataFrame, record_type: str = ACTUAL) -> DataFrame:
    """The journal posted straight into wide period balances.

    One row per company, year and account; ``pNN`` is the period's signed sum,
    null without lines. ``opening`` stays null: openings come from the carry-forward.
    """
    return to_wide(post_to_ledger(journal, record_type))


def from_wide(gl_balances: DataFrame) -> DataFrame:
    """Wide balance rows to long ``(…, period, amount)`` rows; nulls kept."""
    names = ["opening"] + PERIOD_COLUMNS
    return gl_balances.select(
        "company",
        "fiscal_year",
        "account",
        "record_type",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i).alias("period"), F.col(c).alias("amount"))
                    for i, c in enumerate(names)
                ]
            )
        ),
    )


def load_gl_balances(gl_balances: DataFrame) -> DataFrame:
    """Stored wide balances to long period balances.

    Every stored row counts (the extract has no key). One row per key for which
    at least one contributing value is not null; business area and currency are
    summed over.
    """
    return (
        from_wide(gl_balances)
        .where(F.col("amount").isNotNull())
        .groupBy(*BALANCE_KEY)
        .agg(total(F.sum("amount")).alias("amount"))
        .select(*BALANCE_KEY, "amount")
    )


def journal_vs_ledger(posted: DataFrame, gl_balances: DataFrame) -> DataFrame:
    """Journal postings against stored actual balances, periods 1..16.

    ``posted`` is the output of ``post_to_ledger``. Both sides are aggregated to
    the same key before the full outer join, so the join is between two
    already-partitioned relations. Rows whose difference is zero are dropped.
    """
    key = ["company", "fiscal_year", "account", "period"]
    ledger = (
        from_wide(gl_balances.where(F.col("record_type") == ACTUAL))
        .where(F.col("period") >= 1)
        .groupBy(*key)
        .agg(total(F.sum("amount")).alias("ledger_amount"))
    )
    journal_side = posted.where(F.col("period").between(1, 16)).select(
        *key, F.col("amount").alias("journal_amount")
    )
    both = journal_side.join(ledger, key, "full_outer")
    difference = F.coalesce(F.col("ledger_amount"), F.lit(0)) - F.coalesce(
        F.col("journal_amount"), F.lit(0)
    )
    return (
        both.select(*key, "journal_amount", "ledger_amount", total(difference).alias("difference"))
        .where(F.col("difference") != 0)
        .select(
            "company",
            "fiscal_year",
            "account",
            F.col("period").cast("int").alias("period"),
            "journal_amount",
            "ledger_amount",
            "difference",
        )
    )
