"""Standard jobs that clear open items: customers and vendors, and intercompany documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import clearing
from ledgerloom.plans.common import ledger_journal, tables


def partner_clearing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle the items of each customer and vendor, oldest first: who settled whom, and what stays open."""
    lines = ledger_journal(
        tables(spark, data_dir), ("partner_type", "partner", "dc", "amount"), ("posting_date",)
    )
    return clearing.settle_oldest_first(clearing.partner_items(lines))


def intercompany_document_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair every intercompany receivable with the payable of the partner company that fits best."""
    t = tables(spark, data_dir)
    lines = ledger_journal(t, ("account", "dc", "amount", "trading_partner"), ("posting_date",))
    entries = clearing.intercompany_entries(lines, t.dimension("companies"), t.dimension("accounts"))
    return clearing.match_documents(entries, t.dimension("companies"))
