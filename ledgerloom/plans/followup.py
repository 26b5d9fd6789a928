"""Standard jobs that look behind and ahead of the key date: reversals, restatements, payables, cash and new periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import audit, subledger
from ledgerloom.operators.periods import start_fiscal_year
from ledgerloom.plans.common import JOURNAL_SQL, SIGNED_SQL, ledger_journal, output_path, tables, write_table
from ledgerloom.sources.schemas import COMPANIES

KEY_DATE = dt.date(2026, 3, 31)
REPORTED_ON = dt.date(2025, 12, 31)
NEW_YEAR = 2026
CASH_ACCOUNTS = ["110000", "110100", "110200", "110900"]


def reversal_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reversals that don't undo exactly one document."""
    t = tables(spark, data_dir)
    return audit.reversal_check(t.journal_lines, t.journal_headers)


def restated_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period balances reported at the end of 2025 that later entries changed."""
    t = tables(spark, data_dir)
    return audit.restated_balances(ledger_journal(t, header_cols=("posting_date", "period", "entered_at")), REPORTED_ON)


def ap_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open payables per company, vendor and aging bucket."""
    return subledger.ap_aging(tables(spark, data_dir).open_vendor_items, KEY_DATE)


def cash_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts, payments and cash of every company over the next 13 weeks."""
    t = tables(spark, data_dir)
    cash = ledger_journal(t, header_cols=("posting_date",)).where(
        F.col("account").isin(CASH_ACCOUNTS) & (F.col("posting_date") <= F.lit(KEY_DATE))
    )
    return subledger.cash_forecast(t.open_items, t.open_vendor_items, cash, t.dimension("companies"), KEY_DATE)


def period_switch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close all periods before 2026, open its first, store the company table and list its posting windows."""
    path = output_path(spark, "period_switch", "companies", data_dir)
    write_table(start_fiscal_year(tables(spark, data_dir).companies, NEW_YEAR), path)
    stored = spark.read.schema(COMPANIES).parquet(path)
    return stored.select("company", F.explode("posting_windows").alias("w")).select("company", "w.*").distinct()


REVERSAL_CHECK_SQL = f"""
WITH h AS (SELECT DISTINCT company, fiscal_year, doc_no, reversal_of, entered_at FROM journal_headers),
l AS (SELECT DISTINCT * FROM journal_lines),
r AS (
  SELECT *, row_number() OVER (PARTITION BY company, fiscal_year, reversal_of ORDER BY entered_at NULLS FIRST, doc_no) > 1 AS again
  FROM h WHERE reversal_of IS NOT NULL
),
both_documents AS (
  SELECT company, fiscal_year, doc_no AS reversal, doc_no FROM r
  UNION ALL SELECT company, fiscal_year, doc_no, reversal_of FROM r
),
rest AS (
  SELECT b.company, b.fiscal_year, b.reversal, l.account, sum({SIGNED_SQL}) AS s
  FROM both_documents b JOIN l ON l.company = b.company AND l.fiscal_year = b.fiscal_year AND l.doc_no = b.doc_no
  GROUP BY ALL HAVING sum({SIGNED_SQL}) <> 0
),
o AS (SELECT company, fiscal_year, reversal AS doc_no, count(*) AS n, sum(abs(s)) AS s FROM rest GROUP BY ALL),
c AS (
  SELECT r.company, r.fiscal_year, r.doc_no, r.reversal_of, again, coalesce(o.n, 0) AS n, coalesce(o.s, 0) AS s,
    NOT EXISTS (SELECT 1 FROM h WHERE h.company = r.company AND h.fiscal_year = r.fiscal_year AND h.doc_no = r.reversal_of) AS missing
  FROM r LEFT JOIN o ON o.company = r.company AND o.fiscal_year = r.fiscal_year AND o.doc_no = r.doc_no
)
SELECT company, fiscal_year, doc_no, reversal_of, missing, again AS already_reversed,
       CASE WHEN NOT missing THEN n END AS open_accounts, CASE WHEN NOT missing THEN s END AS open_amount
FROM c WHERE missing OR again OR n > 0
"""

RESTATED_BALANCES_SQL = f"""
WITH j AS (
  SELECT *, coalesce(CAST(entered_at AS DATE) > DATE '{REPORTED_ON}', false) AS is_late, {SIGNED_SQL} AS s
  FROM ({JOURNAL_SQL}) WHERE posting_date <= DATE '{REPORTED_ON}' AND dc IN ('S', 'H')
)
SELECT company, fiscal_year, account, period,
       coalesce(sum(s) FILTER (NOT is_late), 0) AS reported, coalesce(sum(s) FILTER (is_late), 0) AS late,
       coalesce(sum(s), 0) AS restated, count(DISTINCT doc_no) FILTER (is_late) AS late_documents
FROM j GROUP BY ALL HAVING count(*) FILTER (is_late) > 0
"""

AP_AGING_SQL = f"""
WITH i AS (SELECT DISTINCT * FROM open_vendor_items),
d AS (SELECT *, DATE '{KEY_DATE}' - due_date AS days FROM i)
SELECT company, vendor,
       CASE WHEN days <= 0 THEN 'Not Due' WHEN days <= 30 THEN '1-30 Days' WHEN days <= 60 THEN '31-60 Days'
            WHEN days <= 90 THEN '61-90 Days' ELSE 'Over 90 Days' END AS bucket,
       count(*) AS items, coalesce(sum(CASE dc WHEN 'H' THEN amount_local WHEN 'S' THEN -amount_local ELSE 0 END), 0) AS amount_local,
       min(due_date) AS oldest_due
FROM d GROUP BY ALL
"""

CASH_FORECAST_SQL = f"""
WITH items AS (
  SELECT company, due_date, CASE dc WHEN 'S' THEN amount_local WHEN 'H' THEN -amount_local END AS receipt, 0 AS payment
  FROM (SELECT DISTINCT * FROM open_items)
  UNION ALL
  SELECT company, due_date, 0, CASE dc WHEN 'H' THEN amount_local WHEN 'S' THEN -amount_local END
  FROM (SELECT DISTINCT * FROM open_vendor_items)
),
w AS (
  SELECT company, receipt, payment,
         CASE WHEN due_date IS NULL OR due_date <= DATE '{KEY_DATE}' THEN 0
              ELSE least(13, (due_date - DATE '{KEY_DATE}' + 6) // 7) END AS week
  FROM items
),
s AS (SELECT company, week, sum(receipt) AS receipts, sum(payment) AS payments FROM w GROUP BY ALL),
cash AS (
  SELECT company, sum({SIGNED_SQL}) AS cash FROM ({JOURNAL_SQL})
  WHERE posting_date <= DATE '{KEY_DATE}' AND account IN ('110000', '110100', '110200', '110900') GROUP BY company
),
g AS (
  SELECT c.company, CAST(r.week AS INT) AS week, coalesce(cash, 0) AS cash, coalesce(receipts, 0) AS receipts, coalesce(payments, 0) AS payments
  FROM (SELECT DISTINCT company FROM companies) c CROSS JOIN range(0, 14) r(week)
  LEFT JOIN s ON s.company = c.company AND s.week = r.week LEFT JOIN cash ON cash.company = c.company
),
e AS (SELECT *, cash + sum(receipts - payments) OVER (PARTITION BY company ORDER BY week) AS closing FROM g)
SELECT company, week, closing - receipts + payments AS opening, receipts, payments, closing FROM e
"""

PERIOD_SWITCH_SQL = f"""
WITH c AS (SELECT DISTINCT company, unnest(posting_windows, recursive := true) FROM companies),
w AS (
  SELECT company, CASE WHEN from_year < {NEW_YEAR} THEN {NEW_YEAR} ELSE from_year END AS from_year,
         CASE WHEN from_year < {NEW_YEAR} THEN 1 ELSE greatest(from_period, 1) END AS from_period, to_year, to_period
  FROM c WHERE from_year + from_period + to_year + to_period IS NOT NULL
),
kept AS (SELECT DISTINCT * FROM w WHERE (from_year, from_period) <= (to_year, to_period))
SELECT company, from_year, from_period, to_year, to_period FROM kept
UNION ALL
SELECT DISTINCT company, {NEW_YEAR}, 1, {NEW_YEAR}, 1 FROM companies
WHERE company NOT IN (SELECT company FROM kept WHERE from_year = {NEW_YEAR} AND from_period = 1)
"""
