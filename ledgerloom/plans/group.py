"""Standard job for the whole group: one balance sheet and profit and loss in rupees."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import consolidation
from ledgerloom.plans.common import JOURNAL_SQL, ledger_journal, log, output_path, tables, write_table

GROUP_CURRENCY = "INR"
YEAR_START = dt.date(2025, 4, 1)
KEY_DATE = dt.date(2026, 3, 31)
RETAINED_EARNINGS = "320000"


def group_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidated balances per account at the key date, with balances between group companies removed.

    The translated sums are stored first. Currencies and days without a rate are
    written to ``missing_rates`` and logged; their lines are left out.
    """
    t = tables(spark, data_dir)
    sums = consolidation.translated_balances(
        ledger_journal(t, ("account", "dc", "amount", "trading_partner"), ("posting_date",)),
        t.dimension("companies"), t.dimension("accounts"), t.dimension("exchange_rates"),
        GROUP_CURRENCY, YEAR_START, KEY_DATE, RETAINED_EARNINGS,
    )
    stored = output_path(spark, "group_consolidation", "translated_balances", data_dir)
    write_table(sums, stored)
    sums = spark.read.schema(sums.schema).parquet(stored)
    missing = output_path(spark, "group_consolidation", "missing_rates", data_dir)
    write_table(consolidation.missing_rates(sums), missing)
    gaps = spark.read.parquet(missing).count()
    if gaps:
        log.warning("group consolidation: no rate for %d days and currencies, see %s", gaps, missing)
    return consolidation.consolidated(sums)


GROUP_CONSOLIDATION_SQL = f"""
WITH j AS ({JOURNAL_SQL}),
r AS (SELECT DISTINCT * FROM exchange_rates WHERE to_currency = '{GROUP_CURRENCY}'),
l AS (
  SELECT a.fs_group, j.account, j.posting_date, c.currency,
         CASE WHEN dc = 'S' THEN amount ELSE -amount END AS signed,
         CASE WHEN a.fs_group IN ('Revenue', 'Expenses') THEN posting_date ELSE DATE '{KEY_DATE}' END AS day,
         trading_partner <> j.company AND trading_partner IN (SELECT company FROM companies) AS inside
  FROM j JOIN companies c ON c.company = j.company
  JOIN (SELECT DISTINCT * FROM accounts) a ON a.chart = c.chart AND a.account = j.account
  WHERE dc IN ('S', 'H') AND a.fs_group IS NOT NULL AND posting_date <= DATE '{KEY_DATE}'
),
v AS (
  SELECT l.*, CASE WHEN l.currency = '{GROUP_CURRENCY}' THEN signed
                   ELSE round(signed::DECIMAL(19, 2) * r.rate::DECIMAL(18, 6), 2) END AS amount
  FROM l ASOF LEFT JOIN r ON l.currency = r.from_currency AND l.day >= r.valid_from
),
g AS (
  SELECT CASE WHEN old THEN 'Equity' ELSE fs_group END AS fs_group,
         CASE WHEN old THEN '{RETAINED_EARNINGS}' ELSE account END AS account, amount, inside
  FROM (SELECT *, fs_group IN ('Revenue', 'Expenses') AND posting_date < DATE '{YEAR_START}' AS old FROM v WHERE amount IS NOT NULL)
),
s AS (
  SELECT fs_group, account, sum(amount) AS total, coalesce(sum(amount) FILTER (inside), 0) AS eliminated
  FROM g GROUP BY ALL
)
SELECT fs_group, account, total, eliminated, total - eliminated AS consolidated FROM s
UNION ALL
SELECT 'DIFFERENCE', 'DIFFERENCE', coalesce(-sum(total), 0), coalesce(-sum(eliminated), 0), coalesce(sum(eliminated) - sum(total), 0)
FROM s
"""
