"""Standard jobs for the annual accounts: cash flow statement and asset history sheet."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import annual
from ledgerloom.plans import reports
from ledgerloom.plans.common import JOURNAL_SQL, ledger_journal, tables
from ledgerloom.plans.reports import CASH_ACCOUNTS, KEY_DATE

OPENING_DATE = dt.date(2025, 3, 31)


def cash_flow_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inflow and outflow of cash per company, fiscal year and account on the other side."""
    t = tables(spark, data_dir)
    return annual.cash_flow_statement(
        ledger_journal(t, header_cols=()), t.dimension("companies"), t.dimension("accounts"), CASH_ACCOUNTS
    )


def asset_history_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost and depreciation per asset class over the year to the key date."""
    t = tables(spark, data_dir)
    return annual.asset_history_sheet(t.assets, t.dimension("companies"), OPENING_DATE, KEY_DATE)


_CASH = ", ".join(f"'{account}'" for account in CASH_ACCOUNTS)
CASH_FLOW_STATEMENT_SQL = f"""
WITH j AS (SELECT * FROM ({JOURNAL_SQL}) WHERE dc IN ('S', 'H')),
d AS (SELECT DISTINCT company, fiscal_year, doc_no FROM j WHERE account IN ({_CASH})),
o AS (
  SELECT company, fiscal_year, account, coalesce(sum(amount) FILTER (dc = 'H'), 0) AS inflow,
         coalesce(sum(amount) FILTER (dc = 'S'), 0) AS outflow
  FROM j JOIN d USING (company, fiscal_year, doc_no) WHERE account NOT IN ({_CASH}) GROUP BY ALL
),
c AS (
  SELECT company, fiscal_year, sum(CASE WHEN dc = 'S' THEN amount ELSE -amount END) AS change
  FROM j WHERE account IN ({_CASH}) GROUP BY ALL
),
n AS (SELECT company, fiscal_year, sum(inflow - outflow) AS net FROM o GROUP BY ALL),
m AS (SELECT company, fiscal_year, change - coalesce(net, 0) AS net FROM c LEFT JOIN n USING (company, fiscal_year))
SELECT o.company, fiscal_year, o.account, a.fs_group, inflow, outflow, inflow - outflow AS net
FROM o LEFT JOIN companies k ON k.company = o.company
LEFT JOIN (SELECT DISTINCT * FROM accounts) a ON a.chart = k.chart AND a.account = o.account
UNION ALL SELECT company, fiscal_year, 'DIFFERENCE', NULL, greatest(net, 0), greatest(-net, 0), net FROM m WHERE net <> 0
"""

_BEFORE, _AFTER = (day.year * 12 + day.month for day in (OPENING_DATE, KEY_DATE))
ASSET_HISTORY_SHEET_SQL = f"""
WITH r AS (
  SELECT *, start_date <= DATE '{OPENING_DATE}' AS old, coalesce(retired_on <= DATE '{KEY_DATE}', false) AS gone,
         coalesce(life_months, 0) > 0 AND (method <> 'DEGR' OR rate IS NOT NULL) AS used,
         {reports._k_sql(_BEFORE)} AS k0, {reports._k_sql(_AFTER)} AS k1
  FROM (SELECT DISTINCT *, year(start_date) * 12 + month(start_date) AS s, year(retired_on) * 12 + month(retired_on) AS r FROM assets)
  WHERE company IN (SELECT company FROM companies)
    AND start_date <= DATE '{KEY_DATE}' AND (retired_on IS NULL OR retired_on > DATE '{OPENING_DATE}')
),
v AS (SELECT *, CASE WHEN used THEN {reports._acc_sql('k0')} ELSE 0 END AS a0, CASE WHEN used THEN {reports._acc_sql('k1')} ELSE 0 END AS a1 FROM r),
s AS (
  SELECT company, asset_class, area, coalesce(sum(cost) FILTER (old), 0) AS opening_cost,
         coalesce(sum(cost) FILTER (NOT old), 0) AS additions, coalesce(sum(cost) FILTER (gone), 0) AS retirements,
         sum(a0) AS opening_depreciation, sum(a1 - a0) AS charge, coalesce(sum(a1) FILTER (gone), 0) AS written_off
  FROM v GROUP BY ALL
)
SELECT company, asset_class, area, opening_cost, additions, retirements, opening_cost + additions - retirements AS closing_cost,
       opening_depreciation, charge, written_off, opening_depreciation + charge - written_off AS closing_depreciation,
       opening_cost + additions - retirements - opening_depreciation - charge + written_off AS net_book_value
FROM s
"""
