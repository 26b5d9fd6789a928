"""Standard sub-ledger and reconciliation jobs.

Receivables are aged at the key date 2026-03-31 (the last day of the ledger);
intercompany postings are reconciled over fiscal year 2025 of the April-start
companies, 2025-04-01..2026-03-31.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerloom.operators import reconcile, subledger
from ledgerloom.plans.common import (
    CREDIT_SQL,
    DEBIT_SQL,
    JOURNAL_SQL,
    SIGNED_SQL,
    ledger_journal,
    tables,
)

KEY_DATE = dt.date(2026, 3, 31)
IC_START = dt.date(2025, 4, 1)
IC_END = dt.date(2026, 3, 31)
PARTNER_YEAR = 2024

# Key-date exchange rates, rupees per unit of each currency.
INR_RATES = [
    ("INR", "1"),
    ("USD", "84.50"),
    ("EUR", "92.00"),
    ("GBP", "107.00"),
    ("SGD", "63.00"),
    ("AED", "23.00"),
    ("JPY", "0.56"),
    ("AUD", "55.50"),
    ("CNY", "11.70"),
    ("BRL", "15.00"),
]

AGING_COLUMNS = [
    "company", "customer", "name", "fiscal_year", "doc_no", "line_no", "posting_date",
    "due_date", "amount_doc", "doc_currency", "amount_local", "days_overdue", "bucket",
]


def aging_of(t) -> DataFrame:
    return subledger.ar_aging(t.open_items, t.customer_master, KEY_DATE)


def ar_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receivables aging of every open customer item at the key date."""
    return aging_of(tables(spark, data_dir)).select(*AGING_COLUMNS)


def ar_aging_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items and signed amount per company and aging bucket."""
    return subledger.ar_aging_summary(aging_of(tables(spark, data_dir)))


def top_overdue_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers with the largest overdue amount in each company."""
    return subledger.top_overdue_customers(aging_of(tables(spark, data_dir)), 10)


def _partner_journal(t) -> DataFrame:
    return ledger_journal(t, line_cols=("partner_type", "partner", "dc", "amount"), header_cols=())


def customer_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening, debit, credit and closing per customer for fiscal year 2024."""
    t = tables(spark, data_dir)
    return subledger.customer_balances(_partner_journal(t), t.customer_master, PARTNER_YEAR)


def vendor_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening, debit, credit and closing per vendor for fiscal year 2024."""
    return subledger.vendor_balances(_partner_journal(tables(spark, data_dir)), PARTNER_YEAR)


def ar_subledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open receivables against the customer control accounts, per company."""
    t = tables(spark, data_dir)
    return subledger.ar_subledger_reconciliation(
        t.open_items,
        ledger_journal(t, header_cols=("posting_date",)),
        t.dimension("companies"),
        t.dimension("accounts"),
        KEY_DATE,
    )


def key_date_rates(spark: SparkSession) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("currency", T.StringType()),
            T.StructField("rate_date", T.DateType()),
            T.StructField("rate", T.DecimalType(18, 6)),
        ]
    )
    return spark.createDataFrame([(c, KEY_DATE, Decimal(r)) for c, r in INR_RATES], schema)


def fx_revaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foreign-currency open receivables revalued at the key-date rates."""
    t = tables(spark, data_dir)
    return subledger.fx_revaluation(t.open_items, t.dimension("companies"), key_date_rates(spark), KEY_DATE)


def grir_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt/invoice line pairs of each purchase-order line that differ by more than 0.01."""
    t = tables(spark, data_dir)
    return reconcile.grir_reconciliation(t.goods_movements, t.invoice_lines, t.invoice_headers)


def grir_reconciliation_po_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """GR/IR differences per purchase-order line after summing both sides."""
    t = tables(spark, data_dir)
    return reconcile.grir_by_po_line(t.goods_movements, t.invoice_lines, t.invoice_headers)


def grir_clearing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-sided GR/IR clearing status per purchase-order line."""
    t = tables(spark, data_dir)
    return reconcile.grir_clearing(t.goods_movements, t.invoice_lines, t.invoice_headers)


def ic_journal(t) -> DataFrame:
    return ledger_journal(
        t, line_cols=("account", "dc", "amount", "trading_partner"), header_cols=("posting_date",)
    )


def intercompany_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercompany debit, credit and net per company, partner and account."""
    return reconcile.intercompany_balances(ic_journal(tables(spark, data_dir)), IC_START, IC_END)


def intercompany_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercompany nets paired per unordered company pair, with the residual."""
    t = tables(spark, data_dir)
    return reconcile.intercompany_match(
        ic_journal(t), t.dimension("companies"), t.dimension("accounts"), IC_START, IC_END
    )


_ITEMS = "(SELECT DISTINCT * FROM open_items)"

AR_AGING_SQL = f"""
WITH a AS (
  SELECT o.company, o.customer, c.name, o.fiscal_year, o.doc_no, o.line_no, o.posting_date, o.due_date,
         o.amount_doc, o.doc_currency, o.amount_local,
         CAST(date_diff('day', o.due_date, DATE '{KEY_DATE}') AS INTEGER) AS days_overdue
  FROM {_ITEMS} o JOIN (SELECT DISTINCT customer, name FROM customer_master) c ON c.customer = o.customer
)
SELECT *, CASE WHEN days_overdue <= 0 THEN 'Not Due' WHEN days_overdue <= 30 THEN '1-30 Days'
  WHEN days_overdue <= 60 THEN '31-60 Days' WHEN days_overdue <= 90 THEN '61-90 Days' ELSE 'Over 90 Days' END AS bucket
FROM a
"""

_AGING_DC_SQL = AR_AGING_SQL.replace("o.amount_local,\n", "o.amount_local, o.dc,\n")

AR_AGING_SUMMARY_SQL = f"""
WITH a AS ({_AGING_DC_SQL}),
g AS (SELECT DISTINCT company, unnest(['Not Due', '1-30 Days', '31-60 Days', '61-90 Days', 'Over 90 Days']) AS bucket FROM a)
SELECT g.company, g.bucket, count(a.company) AS items,
       coalesce(sum(CASE WHEN a.dc = 'S' THEN a.amount_local WHEN a.dc = 'H' THEN -a.amount_local ELSE 0 END), 0) AS amount_local
FROM g LEFT JOIN a ON a.company = g.company AND a.bucket = g.bucket GROUP BY g.company, g.bucket
"""

TOP_OVERDUE_CUSTOMERS_SQL = f"""
WITH a AS ({_AGING_DC_SQL}),
c AS (
  SELECT company, customer, any_value(name) AS name, count(*) AS items,
         sum(CASE WHEN dc = 'S' THEN amount_local WHEN dc = 'H' THEN -amount_local ELSE 0 END) AS overdue_amount,
         max(days_overdue) AS oldest_days
  FROM a WHERE days_overdue > 0 OR due_date IS NULL GROUP BY company, customer
), r AS (
  SELECT *, row_number() OVER (PARTITION BY company ORDER BY overdue_amount DESC, customer) AS ranking
  FROM c WHERE overdue_amount > 0
)
SELECT company, CAST(ranking AS INTEGER) AS ranking, customer, name, items, overdue_amount, oldest_days
FROM r WHERE ranking <= 10
"""

_PARTNER_SQL = f"""
WITH j AS ({JOURNAL_SQL}),
p AS (
  SELECT company, partner,
    coalesce(sum(CASE WHEN fiscal_year < {PARTNER_YEAR} THEN {SIGNED_SQL} END), 0) AS opening,
    coalesce(sum(CASE WHEN fiscal_year = {PARTNER_YEAR} THEN {DEBIT_SQL} END), 0) AS debit,
    coalesce(sum(CASE WHEN fiscal_year = {PARTNER_YEAR} THEN {CREDIT_SQL} END), 0) AS credit
  FROM j WHERE partner_type = '{{ptype}}' AND partner IS NOT NULL AND dc IN ('S', 'H') AND fiscal_year <= {PARTNER_YEAR}
  GROUP BY company, partner
)
"""

CUSTOMER_BALANCES_SQL = _PARTNER_SQL.replace("{ptype}", "D") + """
SELECT p.company, p.partner AS customer, c.name, opening, debit, credit, opening + debit - credit AS closing
FROM p LEFT JOIN (SELECT DISTINCT customer, name FROM customer_master) c ON c.customer = p.partner
"""

VENDOR_BALANCES_SQL = _PARTNER_SQL.replace("{ptype}", "K") + """
SELECT company, partner AS vendor, opening, debit, credit, opening + debit - credit AS closing FROM p
"""

AR_SUBLEDGER_RECONCILIATION_SQL = f"""
WITH j AS ({JOURNAL_SQL}),
s AS (SELECT company, sum(CASE WHEN dc = 'S' THEN amount_local WHEN dc = 'H' THEN -amount_local ELSE 0 END) AS v
      FROM {_ITEMS} o WHERE posting_date <= DATE '{KEY_DATE}' GROUP BY company),
ctl AS (SELECT DISTINCT c.company, a.account FROM companies c JOIN accounts a ON a.chart = c.chart WHERE a.account_type = 'D'),
g AS (SELECT j.company, sum({SIGNED_SQL}) AS v FROM j JOIN ctl ON ctl.company = j.company AND ctl.account = j.account
      WHERE posting_date <= DATE '{KEY_DATE}' GROUP BY j.company)
SELECT c.company, coalesce(s.v, 0) AS subledger_amount, coalesce(g.v, 0) AS ledger_amount,
       coalesce(s.v, 0) - coalesce(g.v, 0) AS difference, coalesce(s.v, 0) - coalesce(g.v, 0) = 0 AS reconciled
FROM (SELECT DISTINCT company FROM companies) c LEFT JOIN s ON s.company = c.company LEFT JOIN g ON g.company = c.company
"""

_RATES_SQL = " UNION ALL ".join(f"SELECT '{c}' AS cur, CAST({r} AS DECIMAL(18,6)) AS r" for c, r in INR_RATES)

FX_REVALUATION_SQL = f"""
WITH rates AS ({_RATES_SQL}),
i AS (
  SELECT o.company, o.fiscal_year, o.doc_no, o.line_no, o.customer, o.dc, o.doc_currency, c.currency,
         o.amount_doc, o.amount_local,
         CAST(round(CAST(rd.r AS DOUBLE) / CAST(rc.r AS DOUBLE), 6) AS DECIMAL(18,6)) AS rate
  FROM {_ITEMS} o JOIN companies c ON c.company = o.company
  LEFT JOIN rates rd ON rd.cur = o.doc_currency LEFT JOIN rates rc ON rc.cur = c.currency
  WHERE o.posting_date <= DATE '{KEY_DATE}' AND o.doc_currency <> c.currency
)
SELECT *, round(CAST(amount_doc AS DECIMAL(38,8)) * rate, 2) AS revalued,
  CASE WHEN rate IS NULL THEN NULL WHEN dc = 'H' THEN amount_local - round(CAST(amount_doc AS DECIMAL(38,8)) * rate, 2)
       ELSE round(CAST(amount_doc AS DECIMAL(38,8)) * rate, 2) - amount_local END AS gain_loss,
  rate IS NULL AS rate_missing
FROM i
"""

_INVOICES_SQL = """
SELECT l.*, h.company, h.posting_date FROM (SELECT DISTINCT * FROM invoice_lines) l
JOIN (SELECT DISTINCT doc_no, fiscal_year, company, posting_date FROM invoice_headers) h USING (doc_no, fiscal_year)
"""

GRIR_RECONCILIATION_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM goods_movements WHERE dc = 'S'), i AS ({_INVOICES_SQL})
SELECT r.company, r.po, r.po_line, r.material_doc, r.doc_year, r.line_no, r.posting_date AS gr_date,
       r.quantity AS gr_quantity, r.amount AS gr_amount, i.doc_no AS invoice_doc, i.fiscal_year AS invoice_year,
       i.line_no AS invoice_line, i.posting_date AS ir_date, i.quantity AS ir_quantity, i.amount AS ir_amount,
       r.amount - coalesce(i.amount, 0) AS difference
FROM r LEFT JOIN i ON i.po = r.po AND i.po_line = r.po_line AND i.company = r.company
WHERE abs(r.amount - coalesce(i.amount, 0)) > 0.01
"""

GRIR_RECONCILIATION_PO_LINE_SQL = f"""
WITH r AS (SELECT company, po, po_line, sum(quantity) AS gr_quantity, sum(amount) AS gr_amount
           FROM (SELECT DISTINCT * FROM goods_movements) WHERE dc = 'S' GROUP BY ALL),
i AS (SELECT company, po, po_line, sum(quantity) AS ir_quantity, sum(amount) AS ir_amount FROM ({_INVOICES_SQL}) GROUP BY ALL)
SELECT r.company, r.po, r.po_line, gr_quantity, gr_amount, ir_quantity, ir_amount,
       gr_amount - coalesce(ir_amount, 0) AS difference
FROM r LEFT JOIN i USING (company, po, po_line)
WHERE abs(gr_amount - coalesce(ir_amount, 0)) > 0.01
"""

GRIR_CLEARING_SQL = f"""
WITH r AS (SELECT company, po, po_line,
             sum(CASE WHEN dc = 'S' THEN quantity WHEN dc = 'H' THEN -quantity ELSE 0 END) AS received_qty,
             sum(CASE WHEN dc = 'S' THEN coalesce(amount, 0) WHEN dc = 'H' THEN -coalesce(amount, 0) ELSE 0 END) AS received_amount
           FROM (SELECT DISTINCT * FROM goods_movements) GROUP BY ALL),
i AS (SELECT company, po, po_line, sum(quantity) AS invoiced_qty, sum(amount) AS invoiced_amount FROM ({_INVOICES_SQL}) GROUP BY ALL),
b AS (
  SELECT coalesce(r.company, i.company) AS company, coalesce(r.po, i.po) AS po, coalesce(r.po_line, i.po_line) AS po_line,
         received_qty, received_amount, invoiced_qty, invoiced_amount,
         coalesce(received_amount, 0) - coalesce(invoiced_amount, 0) AS difference,
         r.company IS NOT NULL AS has_r, i.company IS NOT NULL AS has_i
  FROM r FULL OUTER JOIN i ON i.company = r.company AND i.po = r.po AND i.po_line = r.po_line
)
SELECT company, po, po_line, received_qty, received_amount, invoiced_qty, invoiced_amount, difference,
  CASE WHEN NOT has_i THEN 'not invoiced' WHEN NOT has_r THEN 'not received' WHEN difference = 0 THEN 'matched'
       WHEN abs(difference) <= 0.01 THEN 'write-off' ELSE 'variance' END AS status
FROM b
"""

INTERCOMPANY_BALANCES_SQL = f"""
WITH j AS ({JOURNAL_SQL})
SELECT company, trading_partner, account,
       coalesce(sum(CASE WHEN dc = 'S' THEN amount END), 0) AS debit,
       coalesce(sum(CASE WHEN dc = 'H' THEN amount END), 0) AS credit,
       sum(CASE WHEN dc = 'S' THEN amount ELSE -amount END) AS net
FROM j WHERE trading_partner IS NOT NULL AND posting_date BETWEEN DATE '{IC_START}' AND DATE '{IC_END}'
GROUP BY company, trading_partner, account
HAVING sum(CASE WHEN dc = 'S' THEN amount ELSE -amount END) <> 0
"""

INTERCOMPANY_MATCH_SQL = f"""
WITH j AS ({JOURNAL_SQL}),
ctl AS (SELECT DISTINCT c.company, a.account FROM companies c JOIN accounts a ON a.chart = c.chart WHERE a.account_type IN ('D', 'K')),
l AS (
  SELECT j.company, j.trading_partner, {SIGNED_SQL} AS s FROM j
  JOIN ctl ON ctl.company = j.company AND ctl.account = j.account
  WHERE j.posting_date BETWEEN DATE '{IC_START}' AND DATE '{IC_END}' AND j.dc IN ('S', 'H')
    AND j.trading_partner IN (SELECT company FROM companies) AND j.trading_partner <> j.company
), p AS (
  SELECT least(company, trading_partner) AS company_a, greatest(company, trading_partner) AS company_b,
         coalesce(sum(CASE WHEN company = least(company, trading_partner) THEN s END), 0) AS net_a,
         coalesce(sum(CASE WHEN company = greatest(company, trading_partner) THEN s END), 0) AS net_b
  FROM l GROUP BY ALL
)
SELECT company_a, company_b, net_a, net_b, net_a + net_b AS residual, net_a + net_b = 0 AS matched FROM p
"""
