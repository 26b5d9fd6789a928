"""Standard audit jobs: invoices entered twice, chains of reversals, and unusually large postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import chains, doubles, limits
from ledgerloom.operators.journal import LINE_KEY
from ledgerloom.plans.common import JOURNAL_SQL, ledger_journal, output_path, tables, write_table


def duplicate_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor invoices that look like another one."""
    return doubles.duplicate_invoices(tables(spark, data_dir).invoice_headers)


def reversal_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents of a chain of reversals are still in force."""
    return chains.reversal_chains(tables(spark, data_dir).journal_headers)


def posting_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert limit and number of alerts per company, account and month.

    The monthly sketches, the limits and the lines above them are stored, so a later
    month needs its own lines only.
    """
    lines = ledger_journal(tables(spark, data_dir), ("account", "amount"), ("posting_date",))

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = output_path(spark, "posting_limits", name, data_dir)
        write_table(df, path)
        return spark.read.schema(df.schema).parquet(path)

    bounds = stored(limits.account_limits(stored(limits.monthly_sketches(lines), "sketches")), "limits")
    alerts = stored(
        limits.lines_above(lines, bounds).select(*LINE_KEY, "account", "posting_date", "month", "amount", "alert_limit"), "alerts"
    )
    return limits.alerts_per_month(bounds, alerts)


DUPLICATE_INVOICES_SQL = r"""
WITH i AS (
  SELECT DISTINCT *, replace(translate(reference, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' ', '') AS r
  FROM invoice_headers
),
p AS (
  SELECT a.fiscal_year, a.doc_no, a.company, a.vendor, a.reference, a.gross_amount,
         a.gross_amount = b.gross_amount AND a.currency = b.currency AS same,
         (b.posting_date, b.fiscal_year, b.doc_no) AS place
  FROM i a JOIN i b ON a.vendor = b.vendor AND (a.fiscal_year, a.doc_no) <> (b.fiscal_year, b.doc_no)
  WHERE a.r <> '' AND b.r <> '' AND (a.r = b.r OR (a.gross_amount = b.gross_amount AND a.currency = b.currency
        AND damerau_levenshtein(a.r, b.r) <= 1))
)
SELECT fiscal_year, doc_no, company, vendor, reference, gross_amount, count(*) AS doubles,
       count(*) FILTER (same) AS same_amount, min(place)[2] AS first_year, min(place)[3] AS first_doc
FROM p GROUP BY ALL
"""
