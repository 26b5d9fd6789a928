"""Standard jobs for assets, nested entries and analytical reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import analysis, assets, entries
from ledgerloom.plans.common import (
    CREDIT_SQL,
    DEBIT_SQL,
    JOURNAL_SQL,
    SIGNED_SQL,
    ledger_journal,
    output_path,
    tables,
    write_table,
)

REPORT_YEAR = 2024
RUN_FIRST_MONTH = dt.date(2025, 4, 1)
RUN_LAST_MONTH = dt.date(2026, 3, 1)
KEY_DATE = dt.date(2026, 3, 31)
CASH_ACCOUNTS = ["110000", "110100", "110200", "110900"]
LINE_ITEM_START = dt.date(2025, 4, 1)
LINE_ITEM_END = dt.date(2026, 3, 31)
ALERT_ABSOLUTE = "100000.00"
ALERT_PERCENT = 50.0


def _depreciation_run(spark: SparkSession, data_dir: str, area: str, job: str) -> DataFrame:
    """Charges of one area for April 2025..March 2026; the run's entries are written too."""
    t = tables(spark, data_dir)
    charges = assets.depreciation_run(
        t.assets, t.dimension("companies"), area, RUN_FIRST_MONTH, RUN_LAST_MONTH
    )
    path = output_path(spark, job, "charges", data_dir)
    write_table(charges, path)
    written = spark.read.parquet(path)
    write_table(assets.depreciation_entries(written, 2025, KEY_DATE), output_path(spark, job, "entries", data_dir))
    return written


def depreciation_run_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book-area (01) depreciation charge per asset, April 2025 to March 2026."""
    return _depreciation_run(spark, data_dir, "01", "depreciation_run_book")


def depreciation_run_tax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tax-area (15) depreciation charge per asset, April 2025 to March 2026."""
    return _depreciation_run(spark, data_dir, "15", "depreciation_run_tax")


def asset_book_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accumulated depreciation and net book value of active assets at 2026-03-31."""
    t = tables(spark, data_dir)
    return assets.book_values(t.assets, t.dimension("companies"), KEY_DATE)


def adjustment_entries(t) -> DataFrame:
    """General (SA) documents of known companies as nested entries."""
    return entries.entries_from_journal(
        t.journal_lines, t.journal_headers, t.dimension("companies"), t.dimension("account_texts")
    )


def flatten_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjustment entries flattened to one row per posting."""
    return entries.flatten_entries(adjustment_entries(tables(spark, data_dir)))


def journal_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjustment entries listed posting by posting, each followed by its total row."""
    return entries.journal_listing(adjustment_entries(tables(spark, data_dir)))


def gl_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash and bank line items of 2025-04-01..2026-03-31 with running balances."""
    t = tables(spark, data_dir)
    j = ledger_journal(t, line_cols=("account", "dc", "amount", "line_text"), header_cols=("posting_date",))
    return analysis.gl_line_items(j, CASH_ACCOUNTS, LINE_ITEM_START, LINE_ITEM_END)


def cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening, inflow, outflow and closing cash per company, year and period."""
    t = tables(spark, data_dir)
    return analysis.cash_flow(ledger_journal(t, header_cols=("period",)), CASH_ACCOUNTS)


def variance_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose monthly movement changed by over 100,000.00 and over 50 %."""
    t = tables(spark, data_dir)
    return analysis.variance_alerts(ledger_journal(t, header_cols=("period",)), ALERT_ABSOLUTE, ALERT_PERCENT)


def pl_variance_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and expense totals of 2025 against 2024 per account."""
    t = tables(spark, data_dir)
    return analysis.pl_variance_year_over_year(
        ledger_journal(t, header_cols=()), t.dimension("companies"), t.dimension("accounts"), 2025, 2024
    )


def business_area_trial_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debit, credit and net per company, business area and account for 2024."""
    t = tables(spark, data_dir)
    j = ledger_journal(t, line_cols=("account", "dc", "amount", "business_area"), header_cols=()).where(
        F.col("fiscal_year") == REPORT_YEAR
    )
    return analysis.trial_balance_by(j, ["company", "business_area", "account"])


def cost_center_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expenses per company, cost centre and account for 2024."""
    t = tables(spark, data_dir)
    j = ledger_journal(t, line_cols=("account", "dc", "amount", "cost_center"), header_cols=()).where(
        F.col("fiscal_year") == REPORT_YEAR
    )
    return analysis.cost_center_expenses(j, t.dimension("companies"), t.dimension("accounts"))


def plan_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against plan movements per company and account for 2024."""
    t = tables(spark, data_dir)
    return analysis.plan_vs_actual(t.gl_balances, t.dimension("companies"), t.dimension("accounts"), REPORT_YEAR)


_ASSETS_SQL = """
SELECT *, year(start_date) * 12 + month(start_date) AS s,
       CASE WHEN retired_on IS NULL THEN NULL ELSE year(retired_on) * 12 + month(retired_on) END AS r
FROM (SELECT DISTINCT * FROM assets) WHERE company IN (SELECT company FROM companies) AND life_months > 0
"""


def _k_sql(t: int) -> str:
    tt = f"(CASE WHEN r IS NULL THEN {t} ELSE least({t}, r) END)"
    return f"least(greatest({tt} - s + 1, 0), life_months)"


def _acc_sql(k: str) -> str:
    straight = f"CAST((CAST(cost * 100 AS HUGEINT) * {k} * 2 + life_months) // (2 * life_months) AS DECIMAL(38,2)) / 100"
    declining = (
        f"round(CAST(cost AS DECIMAL(18,2)) * CAST(1 - pow(1 - CAST(rate AS DOUBLE) / 12, {k}) AS DECIMAL(20,18)), 2)"
    )
    return (
        f"CAST(CASE WHEN method = 'LINR' THEN {straight} WHEN method = 'DEGR' THEN {declining} END AS DECIMAL(38,2))"
    )


def _run_sql(area: str) -> str:
    t0 = RUN_FIRST_MONTH.year * 12 + RUN_FIRST_MONTH.month - 1
    t1 = RUN_LAST_MONTH.year * 12 + RUN_LAST_MONTH.month
    return f"""
WITH a AS ({_ASSETS_SQL}),
k AS (SELECT *, {_k_sql(t0)} AS k0, {_k_sql(t1)} AS k1 FROM a WHERE area = '{area}' AND start_date <= DATE '{KEY_DATE}')
SELECT company, asset, area, method, CAST(k1 - k0 AS INTEGER) AS months, {_acc_sql('k1')} - {_acc_sql('k0')} AS charge,
       expense_account, accumulated_account
FROM k WHERE {_acc_sql('k1')} - {_acc_sql('k0')} <> 0
"""


DEPRECIATION_RUN_BOOK_SQL = _run_sql("01")
DEPRECIATION_RUN_TAX_SQL = _run_sql("15")

_KEY_MONTH = KEY_DATE.year * 12 + KEY_DATE.month
ASSET_BOOK_VALUES_SQL = f"""
WITH a AS ({_ASSETS_SQL}),
k AS (SELECT *, {_k_sql(_KEY_MONTH)} AS k FROM a WHERE start_date <= DATE '{KEY_DATE}'
      AND (retired_on IS NULL OR retired_on > DATE '{KEY_DATE}'))
SELECT company, asset, area, asset_class, method, cost, CAST(k AS INTEGER) AS months, {_acc_sql('k')} AS accumulated,
       cost - {_acc_sql('k')} AS net_book_value
FROM k
"""

_ENTRY_POSTINGS_SQL = """
WITH h AS (SELECT DISTINCT company, fiscal_year, doc_no, header_text, posting_date FROM journal_headers
           WHERE doc_type = 'SA' AND company IN (SELECT company FROM companies)),
l AS (SELECT DISTINCT * FROM journal_lines),
p AS (
  SELECT h.company, h.fiscal_year, h.doc_no, h.header_text AS description, h.posting_date AS entry_date,
         row_number() OVER (PARTITION BY h.company, h.fiscal_year, h.doc_no ORDER BY l.line_no) AS posting_no,
         l.account, t.description AS name,
         CASE WHEN l.dc = 'S' THEN l.amount ELSE 0 END AS debit, CASE WHEN l.dc = 'H' THEN l.amount ELSE 0 END AS credit
  FROM h JOIN l USING (company, fiscal_year, doc_no)
  JOIN companies c ON c.company = h.company
  LEFT JOIN (SELECT DISTINCT chart, account, description FROM account_texts WHERE language = 'E') t
    ON t.chart = c.chart AND t.account = l.account
)
"""

FLATTEN_ENTRIES_SQL = _ENTRY_POSTINGS_SQL + """
SELECT company, fiscal_year, doc_no, CAST(posting_no AS INTEGER) AS posting_no, description, entry_date, account, name, debit, credit FROM p
"""

JOURNAL_LISTING_SQL = _ENTRY_POSTINGS_SQL + """
SELECT company, fiscal_year, doc_no, CAST(posting_no AS INTEGER) AS posting_no, 'posting' AS kind, account, name, debit, credit FROM p
UNION ALL
SELECT company, fiscal_year, doc_no, CAST(count(*) + 1 AS INTEGER), 'total', NULL, 'TOTAL', sum(debit), sum(credit)
FROM p GROUP BY company, fiscal_year, doc_no
"""

_CASH = ", ".join(f"'{a}'" for a in CASH_ACCOUNTS)

GL_LINE_ITEMS_SQL = f"""
WITH j AS ({JOURNAL_SQL}),
l AS (SELECT *, {SIGNED_SQL} AS signed_amount FROM j WHERE account IN ({_CASH}) AND dc IN ('S', 'H')),
r AS (SELECT *, sum(signed_amount) OVER (PARTITION BY company, account ORDER BY posting_date, fiscal_year, doc_no, line_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_balance FROM l)
SELECT company, account, fiscal_year, doc_no, line_no, posting_date, dc, amount, signed_amount, running_balance, line_text
FROM r WHERE posting_date BETWEEN DATE '{LINE_ITEM_START}' AND DATE '{LINE_ITEM_END}'
"""

CASH_FLOW_SQL = f"""
WITH j AS ({JOURNAL_SQL}),
l AS (SELECT * FROM j WHERE account IN ({_CASH})),
g AS (SELECT DISTINCT company, fiscal_year, unnest(range(1, 17)) AS period FROM l),
p AS (SELECT company, fiscal_year, period, sum({DEBIT_SQL}) AS inflow, sum({CREDIT_SQL}) AS outflow FROM l GROUP BY ALL),
x AS (SELECT g.company, g.fiscal_year, g.period, coalesce(inflow, 0) AS inflow, coalesce(outflow, 0) AS outflow
      FROM g LEFT JOIN p USING (company, fiscal_year, period)),
o AS (SELECT *, coalesce(sum(inflow - outflow) OVER (PARTITION BY company ORDER BY fiscal_year, period
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS opening FROM x)
SELECT company, fiscal_year, CAST(period AS INTEGER) AS period, opening, inflow, outflow, opening + inflow - outflow AS closing FROM o
"""

VARIANCE_ALERTS_SQL = f"""
WITH j AS ({JOURNAL_SQL}),
m AS (SELECT company, account, fiscal_year * 12 + period - 1 AS idx, sum({SIGNED_SQL}) AS amount
      FROM j WHERE dc IN ('S', 'H') AND period BETWEEN 1 AND 12 GROUP BY ALL),
s AS (SELECT company, account, unnest(range(lo, hi + 1)) AS idx
      FROM (SELECT company, account, min(idx) AS lo, max(idx) AS hi FROM m GROUP BY ALL)),
d AS (SELECT s.company, s.account, s.idx, coalesce(m.amount, 0) AS amount FROM s LEFT JOIN m USING (company, account, idx)),
w AS (SELECT *, lag(amount) OVER (PARTITION BY company, account ORDER BY idx) AS prior_amount FROM d),
c AS (SELECT *, amount - prior_amount AS change,
             CASE WHEN prior_amount <> 0 THEN 100.0 * CAST(amount - prior_amount AS DOUBLE) / abs(CAST(prior_amount AS DOUBLE)) END AS change_pct
      FROM w WHERE prior_amount IS NOT NULL)
SELECT company, account, CAST(floor(idx / 12) AS INTEGER) AS fiscal_year, CAST(idx % 12 + 1 AS INTEGER) AS period,
       amount, prior_amount, change, change_pct
FROM c WHERE abs(change) > {ALERT_ABSOLUTE} AND (change_pct IS NULL OR abs(change_pct) > {ALERT_PERCENT})
"""

_ACCOUNTS_OF_COMPANY = """(SELECT DISTINCT c.company, a.account, a.fs_group FROM companies c JOIN accounts a ON a.chart = c.chart)"""

PL_VARIANCE_YEAR_OVER_YEAR_SQL = f"""
WITH j AS ({JOURNAL_SQL}),
s AS (SELECT company, account, coalesce(sum(CASE WHEN fiscal_year = 2025 THEN {SIGNED_SQL} END), 0) AS current_amount,
             coalesce(sum(CASE WHEN fiscal_year = 2024 THEN {SIGNED_SQL} END), 0) AS prior_amount
      FROM j WHERE dc IN ('S', 'H') AND fiscal_year IN (2024, 2025) AND company IN (SELECT company FROM companies) GROUP BY ALL)
SELECT s.company, s.account, ca.fs_group, current_amount, prior_amount, current_amount - prior_amount AS change,
       CASE WHEN prior_amount <> 0 THEN 100.0 * CAST(current_amount - prior_amount AS DOUBLE) / abs(CAST(prior_amount AS DOUBLE)) END AS change_pct
FROM s JOIN {_ACCOUNTS_OF_COMPANY} ca USING (company, account) WHERE ca.fs_group IN ('Revenue', 'Expenses')
"""

BUSINESS_AREA_TRIAL_BALANCE_SQL = f"""
WITH j AS ({JOURNAL_SQL})
SELECT company, business_area, account, sum({DEBIT_SQL}) AS debit, sum({CREDIT_SQL}) AS credit,
       sum({DEBIT_SQL}) - sum({CREDIT_SQL}) AS net
FROM j WHERE fiscal_year = {REPORT_YEAR} GROUP BY company, business_area, account
"""

COST_CENTER_EXPENSES_SQL = f"""
WITH j AS ({JOURNAL_SQL})
SELECT j.company, cost_center, j.account, count(*) AS lines, sum({SIGNED_SQL}) AS amount
FROM j JOIN {_ACCOUNTS_OF_COMPANY} ca ON ca.company = j.company AND ca.account = j.account
WHERE j.fiscal_year = {REPORT_YEAR} AND dc IN ('S', 'H') AND ca.fs_group = 'Expenses'
GROUP BY j.company, cost_center, j.account
"""

_MOVE = " + ".join(f"coalesce(p{i:02d}, 0)" for i in range(1, 13))

PLAN_VS_ACTUAL_SQL = f"""
WITH g AS (SELECT *, {_MOVE} AS mv FROM gl_balances WHERE fiscal_year = {REPORT_YEAR}
           AND record_type IN ('0', '1') AND company IN (SELECT company FROM companies)),
s AS (SELECT company, account, coalesce(sum(CASE WHEN record_type = '0' THEN mv END), 0) AS actual,
             coalesce(sum(CASE WHEN record_type = '1' THEN mv END), 0) AS plan FROM g GROUP BY ALL)
SELECT s.company, s.account, ca.fs_group, actual, plan, actual - plan AS variance,
       CASE WHEN plan <> 0 THEN 100.0 * CAST(actual - plan AS DOUBLE) / abs(CAST(plan AS DOUBLE)) END AS variance_pct
FROM s LEFT JOIN {_ACCOUNTS_OF_COMPANY} ca USING (company, account)
"""
