"""Standard trial-balance jobs over a folder of ledger tables.

Each job takes ``(spark, data_dir)``, reads the tables with declared schemas and
returns the result DataFrame for fiscal year 2024 (the closed year of the
ledger). The ``*_SQL`` constants state the same results in plain SQL over views
named after the tables; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import checks
from ledgerloom.operators import trial_balance as tb
from ledgerloom.plans.common import JOURNAL_SQL, ledger_journal, tables, warn_if_empty
from ledgerloom.sources.schemas import PERIOD_COLUMNS

FISCAL_YEAR = 2024
RETAINED_EARNINGS = "320000"


def validate_request(t, company: str | None, fiscal_year: int, period: int) -> None:
    """Reject a trial-balance request before running it.

    The company (when one is named) must exist, the year must lie in
    1900..2999 and the period in 1..16; the first failing rule is reported.
    """
    if company is not None:
        if t.companies.where(F.col("company") == company).isEmpty():
            raise ValueError(f"company {company} does not exist")
    if not 1900 <= fiscal_year <= 2999:
        raise ValueError(f"fiscal year {fiscal_year} out of range")
    if not 1 <= period <= 16:
        raise ValueError(f"period {period} out of range")


def _tb(spark, data_dir, period=12, **kw) -> DataFrame:
    t = tables(spark, data_dir)
    validate_request(t, kw.get("company"), FISCAL_YEAR, period)
    return tb.trial_balance(
        t.gl_balances,
        t.dimension("companies"),
        t.dimension("accounts"),
        t.dimension("account_texts"),
        FISCAL_YEAR,
        period,
        **kw,
    )


def trial_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trial balance at period 12 of every company, all record types.

    An empty selection (no balance rows of the year for a known company) is
    reported as a warning; the check stops at the first matching row.
    """
    t = tables(spark, data_dir)
    selection = t.gl_balances.select("company", "fiscal_year").where(F.col("fiscal_year") == FISCAL_YEAR)
    warn_if_empty(selection.join(t.dimension("companies").select("company"), "company", "left_semi"), "trial balance")
    return _tb(spark, data_dir)


def trial_balance_special_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-end trial balance of actuals including special periods 13..16."""
    return _tb(spark, data_dir, period=16, record_type="0", include_special=True)


def trial_balance_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trial balance at period 6 of accounts 100000..299999 with type D or K."""
    return _tb(
        spark,
        data_dir,
        period=6,
        account_filter=F.col("account").between("100000", "299999"),
        type_filter=F.col("account_type").isin("D", "K"),
    )


def trial_balance_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-year trial balance of actuals, one row per stored balance row."""
    t = tables(spark, data_dir)
    return tb.trial_balance_extract(
        t.gl_balances,
        t.dimension("companies"),
        t.dimension("accounts"),
        t.dimension("account_texts"),
        FISCAL_YEAR,
    )


def trial_balance_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, total debit and total credit of the trial balance per company."""
    return tb.trial_balance_totals(_tb(spark, data_dir))


def trial_balance_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trial balance rows with subtotals per account type and a company total."""
    return tb.trial_balance_subtotals(_tb(spark, data_dir))


def account_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movement and running balance per period 0..16 of every trial-balance account."""
    t = tables(spark, data_dir)
    return tb.account_drilldown(t.gl_balances, t.dimension("companies"), FISCAL_YEAR)


def chart_trial_balance_of(t, fiscal_year: int = FISCAL_YEAR) -> DataFrame:
    j = ledger_journal(t, header_cols=())
    return tb.chart_trial_balance(
        j, t.dimension("companies"), t.dimension("accounts"), t.dimension("account_texts"), fiscal_year
    )


def chart_trial_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every chart account of each company with its gross debit and credit postings."""
    return chart_trial_balance_of(tables(spark, data_dir))


def trial_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display-ready chart trial balance with a total row and the balanced flag."""
    t = tables(spark, data_dir)
    return tb.trial_balance_report(chart_trial_balance_of(t), t.dimension("companies"))


def balance_check_of(t) -> DataFrame:
    return checks.balance_check(ledger_journal(t, header_cols=()))


def balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total debits against total credits per company and fiscal year."""
    return balance_check_of(tables(spark, data_dir))


def balance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four summary rows per company and year from the balance check."""
    return checks.balance_summary(balance_check_of(tables(spark, data_dir)))


# ---------------------------------------------------------------------------
# Statements of the same results in plain SQL (DuckDB dialect).

def _net_sql(last: int, alias: str = "") -> str:
    p = f"{alias}." if alias else ""
    cols = ["opening"] + PERIOD_COLUMNS[:last]
    return " + ".join(f"coalesce({p}{c}, 0)" for c in cols)


def _tb_sql(last: int, where: str = "", type_where: str = "") -> str:
    return f"""
WITH r AS (
  SELECT g.company, g.account, g.fiscal_year, c.chart, c.currency, {_net_sql(last, 'g')} AS net
  FROM gl_balances g JOIN companies c ON c.company = g.company
  WHERE g.fiscal_year = {FISCAL_YEAR} {where}
), s AS (
  SELECT company, account, fiscal_year, chart, currency, sum(net) AS net FROM r GROUP BY ALL
)
SELECT s.company, s.account, s.fiscal_year, t.description, a.account_type,
       CASE WHEN net > 0 THEN net ELSE 0 END AS debit,
       CASE WHEN net < 0 THEN -net ELSE 0 END AS credit,
       net, currency
FROM s
LEFT JOIN (SELECT DISTINCT chart, account, description FROM account_texts WHERE language = 'E') t
  ON t.chart = s.chart AND t.account = s.account
LEFT JOIN (SELECT DISTINCT chart, account, account_type FROM accounts) a
  ON a.chart = s.chart AND a.account = s.account
{type_where}
"""


TRIAL_BALANCE_SQL = _tb_sql(12)
TRIAL_BALANCE_SPECIAL_PERIODS_SQL = _tb_sql(16, "AND g.record_type = '0'")
TRIAL_BALANCE_SELECTION_SQL = _tb_sql(
    6, "AND g.account BETWEEN '100000' AND '299999'", "WHERE a.account_type IN ('D', 'K')"
)

TRIAL_BALANCE_EXTRACT_SQL = f"""
WITH r AS (
  SELECT g.company, g.account, g.fiscal_year, c.chart, c.currency, {_net_sql(12, 'g')} AS net
  FROM gl_balances g JOIN companies c ON c.company = g.company
  WHERE g.fiscal_year = {FISCAL_YEAR} AND g.record_type = '0'
)
SELECT r.company, r.account, t.description, a.account_type, r.fiscal_year, net,
       CASE WHEN net > 0 THEN net ELSE 0 END AS debit,
       CASE WHEN net < 0 THEN -net ELSE 0 END AS credit, currency
FROM r
LEFT JOIN (SELECT DISTINCT chart, account, description FROM account_texts WHERE language = 'E') t
  ON t.chart = r.chart AND t.account = r.account
LEFT JOIN (SELECT DISTINCT chart, account, account_type FROM accounts) a
  ON a.chart = r.chart AND a.account = r.account
"""

TRIAL_BALANCE_TOTALS_SQL = f"""
WITH tb AS ({TRIAL_BALANCE_SQL})
SELECT company, count(*) AS row_count, sum(debit) AS total_debit, sum(credit) AS total_credit,
       sum(debit) - sum(credit) AS difference
FROM tb GROUP BY company
"""

TRIAL_BALANCE_SUBTOTALS_SQL = f"""
WITH tb AS ({TRIAL_BALANCE_SQL})
SELECT company, 0 AS row_level, account_type, account, debit, credit, net FROM tb
UNION ALL
SELECT company, 1, account_type, NULL, sum(debit), sum(credit), sum(net) FROM tb GROUP BY company, account_type
UNION ALL
SELECT company, 2, NULL, NULL, sum(debit), sum(credit), sum(net) FROM tb GROUP BY company
"""

_DRILL_COLS = ["opening"] + PERIOD_COLUMNS
ACCOUNT_DRILLDOWN_SQL = f"""
WITH g AS (
  SELECT * FROM gl_balances WHERE fiscal_year = {FISCAL_YEAR}
    AND company IN (SELECT company FROM companies)
), m AS (
  {" UNION ALL ".join(f"SELECT company, account, fiscal_year, {i} AS period, coalesce(sum({c}), 0) AS movement FROM g GROUP BY company, account, fiscal_year" for i, c in enumerate(_DRILL_COLS))}
)
SELECT company, account, fiscal_year, period, movement,
       sum(movement) OVER (PARTITION BY company, account ORDER BY period) AS balance
FROM m
"""

CHART_TRIAL_BALANCE_SQL = f"""
WITH j AS ({JOURNAL_SQL}),
tot AS (
  SELECT company, account,
         sum(CASE WHEN dc = 'S' THEN amount ELSE 0 END) AS debit,
         sum(CASE WHEN dc = 'H' THEN amount ELSE 0 END) AS credit
  FROM j WHERE fiscal_year = {FISCAL_YEAR} GROUP BY company, account
), grid AS (
  SELECT DISTINCT c.company, c.chart, c.currency, a.account, a.fs_group
  FROM companies c JOIN accounts a ON a.chart = c.chart
)
SELECT g.company, g.account, t.description, g.fs_group,
       coalesce(tot.debit, 0) AS debit, coalesce(tot.credit, 0) AS credit,
       coalesce(tot.debit, 0) - coalesce(tot.credit, 0) AS net, g.currency
FROM grid g
LEFT JOIN tot ON tot.company = g.company AND tot.account = g.account
LEFT JOIN (SELECT DISTINCT chart, account, description FROM account_texts WHERE language = 'E') t
  ON t.chart = g.chart AND t.account = g.account
"""

_FMT = """CASE WHEN {c} = 0 THEN '-' ELSE
  (CASE WHEN currency = 'INR' THEN '₹' ELSE currency END) || ' ' || format('{{:,.0f}}', {c}::DOUBLE) END"""

TRIAL_BALANCE_REPORT_SQL = f"""
WITH ctb AS ({CHART_TRIAL_BALANCE_SQL}),
rows AS (
  SELECT company, account, description, fs_group, debit, credit, net, currency, NULL::VARCHAR AS balanced FROM ctb
  UNION ALL
  SELECT company, 'TOTAL', NULL, NULL, sum(debit), sum(credit), sum(net), any_value(currency),
         CASE WHEN abs(sum(debit) - sum(credit)) < 0.01 THEN 'YES' ELSE 'NO' END
  FROM ctb GROUP BY company
)
SELECT company, account, description, fs_group,
       {_FMT.format(c='debit')} AS debit,
       {_FMT.format(c='credit')} AS credit,
       {_FMT.format(c='net')} AS net,
       balanced
FROM rows
"""

BALANCE_CHECK_SQL = f"""
WITH j AS ({JOURNAL_SQL})
SELECT company, fiscal_year,
       sum(CASE WHEN dc = 'S' THEN amount ELSE 0 END) AS total_debit,
       sum(CASE WHEN dc = 'H' THEN amount ELSE 0 END) AS total_credit,
       sum(CASE WHEN dc = 'S' THEN amount ELSE 0 END) - sum(CASE WHEN dc = 'H' THEN amount ELSE 0 END) AS difference,
       abs(sum(CASE WHEN dc = 'S' THEN amount ELSE 0 END) - sum(CASE WHEN dc = 'H' THEN amount ELSE 0 END)) < 0.01 AS balanced
FROM j GROUP BY company, fiscal_year
"""

BALANCE_SUMMARY_SQL = f"""
WITH b AS ({BALANCE_CHECK_SQL})
SELECT company, fiscal_year, 'Total Debits' AS item, CAST(total_debit AS DECIMAL(28,2))::VARCHAR AS display_value, total_debit AS amount FROM b
UNION ALL SELECT company, fiscal_year, 'Total Credits', CAST(total_credit AS DECIMAL(28,2))::VARCHAR, total_credit FROM b
UNION ALL SELECT company, fiscal_year, 'Difference', CAST(difference AS DECIMAL(28,2))::VARCHAR, difference FROM b
UNION ALL SELECT company, fiscal_year, 'Balanced?', CASE WHEN balanced THEN 'YES' ELSE 'NO' END, NULL FROM b
"""
