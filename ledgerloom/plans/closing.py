"""Standard year-end close jobs: closing entries, carry-forward and statements.

The closed year is fiscal year 2024; retained earnings are account 320000.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import credit_part, debit_part, signed, sum_total, valid_dc
from ledgerloom.operators import close, reconcile
from ledgerloom.operators import dimensions as dims
from ledgerloom.operators.journal import DOC_KEY, distinct_lines
from ledgerloom.plans.common import (
    JOURNAL_SQL,
    SIGNED_SQL,
    ledger_journal,
    output_path,
    tables,
)
from ledgerloom.plans import subledgers
from ledgerloom.plans.ledger import balance_store, posted_balances

CLOSING_YEAR = 2024
RETAINED_EARNINGS = "320000"
STATUS_YEAR = 2025
ROLL_THROUGH = 2025


def year_journal(t, fiscal_year: int) -> DataFrame:
    """The journal of one fiscal year, periods 1..16."""
    return ledger_journal(t, header_cols=("period",)).where(
        (F.col("fiscal_year") == fiscal_year) & F.col("period").between(1, 16)
    )


def year_balances(t, fiscal_year: int = CLOSING_YEAR) -> DataFrame:
    return close.account_balances(
        year_journal(t, fiscal_year), t.dimension("companies"), t.dimension("accounts")
    )


def closing_entries_of(t, fiscal_year: int = CLOSING_YEAR) -> DataFrame:
    return close.closing_postings(year_balances(t, fiscal_year), fiscal_year, RETAINED_EARNINGS)


def close_profit_and_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing entry of 2024: reverse revenue and expense balances into retained earnings."""
    return closing_entries_of(tables(spark, data_dir))


def apply_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-close, adjustment and post-close balance per account after the closing entry."""
    t = tables(spark, data_dir)
    bal = year_balances(t)
    return close.apply_entries(bal, close.closing_postings(bal, CLOSING_YEAR, RETAINED_EARNINGS))


def carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post the journal to the ledger table and carry balances into its 2025 opening periods.

    The openings are derived from the posted balances and merged into the same
    table, which rewrites only the company-years that open. Returns them as stored.
    """
    t = tables(spark, data_dir)
    ledger = balance_store(spark, output_path(spark, "carry_forward", "ledger", data_dir))
    ledger.replace(posted_balances(t))
    closed = ledger.read().where(F.col("fiscal_year") <= CLOSING_YEAR).withColumn("dc", F.lit("S"))
    opening = close.carry_forward(
        close.account_balances(closed, t.dimension("companies"), t.dimension("accounts")), RETAINED_EARNINGS, CLOSING_YEAR + 1
    )
    ledger.merge(opening.withColumn("record_type", F.lit("0")), lambda old, new: old.unionByName(new.select(old.columns)))
    return ledger.read().where((F.col("fiscal_year") == CLOSING_YEAR + 1) & (F.col("period") == 0)).select(
        "company", "fiscal_year", "account", "period", "amount"
    )


def balance_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening, movement and closing per company, year and account through 2025.

    One aggregate of the journal per company, year and account gives both the
    movements (lines of periods 1..16) and each company's first year (any
    line). It is bounded by companies x accounts x years and is checkpointed,
    so the journal is read once and later steps start from the stored aggregate.
    """
    t = tables(spark, data_dir)
    companies, accounts = t.dimension("companies"), t.dimension("accounts")
    j = dims.known_companies(ledger_journal(t, header_cols=("period",)), companies)
    in_range = F.col("period").between(1, 16)
    per_year = (
        j.groupBy("company", "fiscal_year", "account")
        .agg(F.sum(F.when(in_range, signed())).alias("balance"), F.count_if(in_range).alias("_lines"))
        .checkpoint(eager=True)
    )
    first = per_year.groupBy("company").agg(F.min("fiscal_year").alias("first_year"))
    yearly = dims.with_account_attributes(
        per_year.where(F.col("_lines") > 0).drop("_lines"), companies, accounts, ("fs_group",)
    )
    return close.balance_roll_forward(yearly, first, ROLL_THROUGH, RETAINED_EARNINGS)


def trial_balance_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company, account and period 1..16 of 2025: opening, debit, credit, movement, closing.

    The opening is the balance carried into 2025 by the year-by-year close
    (profit and loss of earlier years in retained earnings); the closing of a
    period is the opening plus the movements of periods 1 up to it, so period
    16 closes at the roll-forward's closing. One aggregate of the journal per
    company, year, account and period (bounded by master data and years, and
    checkpointed so the journal is read once) serves both the carry-forward of
    earlier years and the movements of the year.
    """
    t = tables(spark, data_dir)
    companies, accounts = t.dimension("companies"), t.dimension("accounts")
    j = dims.known_companies(ledger_journal(t, header_cols=("period",)), companies)
    per_period = (
        j.groupBy("company", "fiscal_year", "account", "period")
        .agg(sum_total(debit_part()).alias("debit"), sum_total(credit_part()).alias("credit"))
        .checkpoint(eager=True)
    )
    first = per_period.groupBy("company").agg(F.min("fiscal_year").alias("first_year"))
    in_range = per_period.where(F.col("period").between(1, 16))
    yearly = in_range.groupBy("company", "fiscal_year", "account").agg(
        F.sum(F.col("debit") - F.col("credit")).alias("balance")
    )
    yearly = dims.with_account_attributes(yearly, companies, accounts, ("fs_group",))
    openings = (
        close.balance_roll_forward(yearly, first, STATUS_YEAR, RETAINED_EARNINGS)
        .where(F.col("fiscal_year") == STATUS_YEAR)
        .select("company", "account", "opening")
    )
    movements = in_range.where(F.col("fiscal_year") == STATUS_YEAR).select(
        "company", "account", "period", "debit", "credit"
    )
    return close.period_trial_balance(openings, movements, STATUS_YEAR)


def statements_of(t) -> DataFrame:
    return close.financial_statements(
        ledger_journal(t, header_cols=()), t.dimension("companies"), t.dimension("accounts"), CLOSING_YEAR
    )


def financial_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance sheet and profit-and-loss totals per company for 2024."""
    return statements_of(tables(spark, data_dir))


def group_financial_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement totals summed over the companies of each currency."""
    return close.group_financial_statements(statements_of(tables(spark, data_dir)))


def intercompany_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group statements per currency for 2024 with intercompany balances eliminated."""
    t = tables(spark, data_dir)
    j = ledger_journal(t, line_cols=("account", "dc", "amount", "trading_partner"), header_cols=())
    return close.eliminated_group_statements(j, t.dimension("companies"), t.dimension("accounts"), CLOSING_YEAR)


def close_exceptions(t, fiscal_year: int = STATUS_YEAR) -> DataFrame:
    """Open exceptions per company and checklist item for the close of one year."""
    companies = t.dimension("companies")
    docs = (
        ledger_journal(t, header_cols=())
        .where(F.col("fiscal_year") == fiscal_year)
        .groupBy(*DOC_KEY)
        .agg(F.sum(signed()).alias("s"))
        .where(F.col("s") != 0)
        .groupBy("company")
        .agg(F.count(F.lit(1)).alias("exceptions"))
        .withColumn("item", F.lit("journal balanced"))
    )
    lines = distinct_lines(t.journal_lines, ("account", "dc", "amount")).where(F.col("fiscal_year") == fiscal_year)
    unknown = (
        dims.mark_listed_accounts(lines, companies, t.dimension("accounts"), "listed")
        .where("listed IS NULL")
        .groupBy("company")
        .agg(F.count(F.lit(1)).alias("exceptions"))
        .withColumn("item", F.lit("accounts known"))
    )
    grir = (
        reconcile.grir_clearing(t.goods_movements, t.invoice_lines, t.invoice_headers)
        .where(F.col("status").isin("variance", "not invoiced", "not received"))
        .groupBy("company")
        .agg(F.count(F.lit(1)).alias("exceptions"))
        .withColumn("item", F.lit("gr/ir cleared"))
    )
    ic = (
        reconcile.intercompany_match(
            subledgers.ic_journal(t), companies, t.dimension("accounts"), subledgers.IC_START, subledgers.IC_END
        )
        .where(~F.col("matched"))
        .select(F.explode(F.array("company_a", "company_b")).alias("company"))
        .groupBy("company")
        .agg(F.count(F.lit(1)).alias("exceptions"))
        .withColumn("item", F.lit("intercompany matched"))
    )
    return docs.unionByName(unknown).unionByName(grir).unionByName(ic)


def close_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period-end close checklist per company for fiscal year 2025."""
    t = tables(spark, data_dir)
    return close.close_status(t.dimension("companies"), close_exceptions(t))


_ACCOUNTS_OF_COMPANY = """(SELECT DISTINCT c.company, a.account, a.fs_group, a.account_type
  FROM companies c JOIN accounts a ON a.chart = c.chart)"""

_BAL_SQL = f"""
WITH j AS ({JOURNAL_SQL}),
b AS (
  SELECT j.company, j.account, sum({SIGNED_SQL}) AS balance FROM j
  WHERE j.fiscal_year = {CLOSING_YEAR} AND j.period BETWEEN 1 AND 16 AND j.company IN (SELECT company FROM companies)
  GROUP BY j.company, j.account
),
bg AS (SELECT b.*, ca.fs_group FROM b LEFT JOIN {_ACCOUNTS_OF_COMPANY} ca USING (company, account)),
pl AS (SELECT * FROM bg WHERE fs_group IN ('Revenue', 'Expenses') AND balance <> 0),
entry AS (
  SELECT company, account, CASE WHEN balance < 0 THEN -balance ELSE 0 END AS debit,
         CASE WHEN balance > 0 THEN balance ELSE 0 END AS credit FROM pl
  UNION ALL
  SELECT company, '{RETAINED_EARNINGS}', CASE WHEN sum(balance) > 0 THEN sum(balance) ELSE 0 END,
         CASE WHEN sum(balance) < 0 THEN -sum(balance) ELSE 0 END
  FROM pl GROUP BY company HAVING sum(balance) <> 0
)
"""

CLOSE_PROFIT_AND_LOSS_SQL = _BAL_SQL + f"""
SELECT company, {CLOSING_YEAR} AS fiscal_year, account, debit, credit FROM entry
"""

APPLY_ENTRIES_SQL = _BAL_SQL + """
, adj AS (SELECT company, account, sum(debit - credit) AS adjustment FROM entry GROUP BY ALL)
SELECT company, account, coalesce(b.balance, 0) AS pre_close, coalesce(adj.adjustment, 0) AS adjustment,
       coalesce(b.balance, 0) + coalesce(adj.adjustment, 0) AS post_close
FROM b FULL OUTER JOIN adj USING (company, account)
"""

CARRY_FORWARD_SQL = f"""
WITH j AS ({JOURNAL_SQL}),
c AS (
  SELECT j.company, j.account, sum({SIGNED_SQL}) AS balance FROM j
  WHERE j.fiscal_year <= {CLOSING_YEAR} AND j.company IN (SELECT company FROM companies) GROUP BY ALL
),
t AS (
  SELECT c.company, CASE WHEN ca.fs_group IN ('Revenue', 'Expenses') THEN '{RETAINED_EARNINGS}' ELSE c.account END AS account,
         c.balance FROM c LEFT JOIN {_ACCOUNTS_OF_COMPANY} ca USING (company, account)
)
SELECT company, {CLOSING_YEAR + 1} AS fiscal_year, account, 0 AS period, sum(balance) AS amount
FROM t GROUP BY company, account HAVING sum(balance) <> 0
"""

_STATEMENTS_SQL = f"""
WITH j AS ({JOURNAL_SQL}),
b AS (
  SELECT j.company, j.fiscal_year, ca.fs_group AS g, sum({SIGNED_SQL}) AS s
  FROM j LEFT JOIN {_ACCOUNTS_OF_COMPANY} ca USING (company, account)
  WHERE j.fiscal_year <= {CLOSING_YEAR} GROUP BY ALL
),
c AS (
  SELECT company,
    coalesce(sum(CASE WHEN g = 'Assets' THEN s END), 0) AS assets,
    coalesce(sum(CASE WHEN g = 'Liabilities' THEN -s END), 0) AS liabilities,
    coalesce(sum(CASE WHEN g = 'Equity' OR (g IN ('Revenue', 'Expenses') AND fiscal_year < {CLOSING_YEAR}) THEN -s END), 0) AS equity,
    coalesce(sum(CASE WHEN g = 'Revenue' AND fiscal_year = {CLOSING_YEAR} THEN -s END), 0) AS revenue,
    coalesce(sum(CASE WHEN g = 'Expenses' AND fiscal_year = {CLOSING_YEAR} THEN s END), 0) AS expenses
  FROM b GROUP BY company
),
fs AS (
  SELECT co.company, co.currency, coalesce(assets, 0) AS assets, coalesce(liabilities, 0) AS liabilities,
         coalesce(equity, 0) AS equity, coalesce(revenue, 0) AS revenue, coalesce(expenses, 0) AS expenses
  FROM (SELECT DISTINCT company, currency FROM companies) co LEFT JOIN c USING (company)
)
"""

FINANCIAL_STATEMENTS_SQL = _STATEMENTS_SQL + """
SELECT company, currency, assets, liabilities, equity, revenue, expenses, revenue - expenses AS net_profit,
       assets - liabilities - equity - (revenue - expenses) AS difference,
       assets - liabilities - equity - (revenue - expenses) = 0 AS balanced
FROM fs
"""

GROUP_FINANCIAL_STATEMENTS_SQL = _STATEMENTS_SQL + """
SELECT currency, count(*) AS company_count, sum(assets) AS assets, sum(liabilities) AS liabilities,
       sum(equity) AS equity, sum(revenue) AS revenue, sum(expenses) AS expenses,
       sum(revenue - expenses) AS net_profit, sum(assets - liabilities - equity - (revenue - expenses)) AS difference,
       sum(assets - liabilities - equity - (revenue - expenses)) = 0 AS balanced
FROM fs GROUP BY currency
"""

CLOSE_STATUS_SQL = f"""
WITH j AS ({JOURNAL_SQL}),
docs AS (
  SELECT company, count(*) AS n FROM (
    SELECT company, fiscal_year, doc_no, sum({SIGNED_SQL}) AS s FROM j WHERE fiscal_year = {STATUS_YEAR} GROUP BY ALL
  ) WHERE s <> 0 GROUP BY company
),
unk AS (
  SELECT l.company, count(*) AS n FROM (SELECT DISTINCT * FROM journal_lines WHERE fiscal_year = {STATUS_YEAR}) l
  WHERE NOT EXISTS (SELECT 1 FROM {_ACCOUNTS_OF_COMPANY} ca WHERE ca.company = l.company AND ca.account = l.account)
  GROUP BY l.company
),
grir AS (SELECT company, count(*) AS n FROM ({subledgers.GRIR_CLEARING_SQL}) WHERE status IN ('variance', 'not invoiced', 'not received') GROUP BY company),
icm AS (SELECT * FROM ({subledgers.INTERCOMPANY_MATCH_SQL}) WHERE NOT matched),
ic AS (SELECT company, count(*) AS n FROM (SELECT company_a AS company FROM icm UNION ALL SELECT company_b FROM icm) GROUP BY company),
ex AS (
  SELECT company, 'journal balanced' AS item, n FROM docs
  UNION ALL SELECT company, 'accounts known', n FROM unk
  UNION ALL SELECT company, 'gr/ir cleared', n FROM grir
  UNION ALL SELECT company, 'intercompany matched', n FROM ic
),
grid AS (
  SELECT company, unnest(['journal balanced', 'accounts known', 'gr/ir cleared', 'intercompany matched']) AS item
  FROM (SELECT DISTINCT company FROM companies)
)
SELECT g.company, g.item, coalesce(ex.n, 0) AS exceptions, CASE WHEN coalesce(ex.n, 0) = 0 THEN 'completed' ELSE 'open' END AS status
FROM grid g LEFT JOIN ex USING (company, item)
"""

# Opening of 2025 in closed form: everything carried out of earlier years, with
# profit and loss carried into retained earnings; then a dense 1..16 period grid.
TRIAL_BALANCE_BY_PERIOD_SQL = f"""
WITH j AS ({JOURNAL_SQL}),
k AS (SELECT * FROM j WHERE company IN (SELECT company FROM companies) AND period BETWEEN 1 AND 16),
pp AS (
  SELECT company, fiscal_year, account, period,
         sum(CASE WHEN dc = 'S' THEN amount ELSE 0 END) AS debit,
         sum(CASE WHEN dc = 'H' THEN amount ELSE 0 END) AS credit
  FROM k GROUP BY ALL
),
carried AS (
  SELECT pp.company,
         CASE WHEN ca.fs_group IN ('Revenue', 'Expenses') THEN '{RETAINED_EARNINGS}' ELSE pp.account END AS account,
         sum(debit - credit) AS amount
  FROM pp LEFT JOIN {_ACCOUNTS_OF_COMPANY} ca USING (company, account)
  WHERE pp.fiscal_year < {STATUS_YEAR} GROUP BY ALL
),
opening AS (SELECT company, account, sum(amount) AS opening FROM carried GROUP BY ALL HAVING sum(amount) <> 0),
moves AS (SELECT company, account, period, debit, credit FROM pp WHERE fiscal_year = {STATUS_YEAR}),
pairs AS (SELECT company, account FROM opening UNION SELECT company, account FROM moves),
grid AS (SELECT company, account, p.period FROM pairs, range(1, 17) p(period)),
r AS (
  SELECT g.company, g.account, g.period, coalesce(o.opening, 0) AS opening,
         coalesce(m.debit, 0) AS debit, coalesce(m.credit, 0) AS credit
  FROM grid g LEFT JOIN opening o USING (company, account)
  LEFT JOIN moves m ON m.company = g.company AND m.account = g.account AND m.period = g.period
)
SELECT company, {STATUS_YEAR} AS fiscal_year, account, period, opening, debit, credit, debit - credit AS movement,
       opening + sum(debit - credit) OVER (PARTITION BY company, account ORDER BY period) AS closing
FROM r
"""

# Intercompany lines: partner is another company of the same currency.
INTERCOMPANY_ELIMINATION_SQL = f"""
WITH j AS ({JOURNAL_SQL}),
co AS (SELECT DISTINCT company, currency FROM companies),
f AS (
  SELECT j.*, coalesce(j.trading_partner <> j.company AND p.currency = o.currency, false) AS ic
  FROM j LEFT JOIN co o ON o.company = j.company LEFT JOIN co p ON p.company = j.trading_partner
  WHERE j.fiscal_year <= {CLOSING_YEAR} AND j.company IN (SELECT company FROM companies)
),
b AS (
  SELECT f.company, f.fiscal_year, f.ic, ca.fs_group AS g, sum({SIGNED_SQL}) AS s
  FROM f LEFT JOIN {_ACCOUNTS_OF_COMPANY} ca USING (company, account) GROUP BY ALL
),
parts AS (
  SELECT company, ic,
    CASE WHEN g = 'Assets' THEN s ELSE 0 END AS assets,
    CASE WHEN g = 'Liabilities' THEN -s ELSE 0 END AS liabilities,
    CASE WHEN g = 'Equity' OR (g IN ('Revenue', 'Expenses') AND fiscal_year < {CLOSING_YEAR}) THEN -s ELSE 0 END AS equity,
    CASE WHEN g = 'Revenue' AND fiscal_year = {CLOSING_YEAR} THEN -s ELSE 0 END AS revenue,
    CASE WHEN g = 'Expenses' AND fiscal_year = {CLOSING_YEAR} THEN s ELSE 0 END AS expenses
  FROM b
),
c AS (
  SELECT company,
    sum(assets) AS assets, sum(liabilities) AS liabilities, sum(equity) AS equity,
    sum(revenue) AS revenue, sum(expenses) AS expenses,
    sum(CASE WHEN ic THEN assets ELSE 0 END) AS e_assets, sum(CASE WHEN ic THEN liabilities ELSE 0 END) AS e_liabilities,
    sum(CASE WHEN ic THEN equity ELSE 0 END) AS e_equity, sum(CASE WHEN ic THEN revenue ELSE 0 END) AS e_revenue,
    sum(CASE WHEN ic THEN expenses ELSE 0 END) AS e_expenses
  FROM parts GROUP BY company
),
g AS (
  SELECT co.currency, count(*) AS company_count,
    sum(coalesce(assets, 0)) AS assets, sum(coalesce(liabilities, 0)) AS liabilities, sum(coalesce(equity, 0)) AS equity,
    sum(coalesce(revenue, 0)) AS revenue, sum(coalesce(expenses, 0)) AS expenses,
    sum(coalesce(e_assets, 0)) AS ea, sum(coalesce(e_liabilities, 0)) AS el, sum(coalesce(e_equity, 0)) AS ee,
    sum(coalesce(e_revenue, 0)) AS er, sum(coalesce(e_expenses, 0)) AS ex
  FROM co LEFT JOIN c USING (company) GROUP BY co.currency
)
SELECT currency, company_count,
  assets - ea AS assets, liabilities - el AS liabilities, equity - ee AS equity,
  revenue - er AS revenue, expenses - ex AS expenses, (revenue - er) - (expenses - ex) AS net_profit,
  ea AS eliminated_assets, el AS eliminated_liabilities, ee AS eliminated_equity,
  er AS eliminated_revenue, ex AS eliminated_expenses,
  ea - el - ee - (er - ex) AS elimination_difference,
  (assets - ea) - (liabilities - el) - (equity - ee) - ((revenue - er) - (expenses - ex)) AS difference,
  (assets - ea) - (liabilities - el) - (equity - ee) - ((revenue - er) - (expenses - ex)) = 0 AS balanced
FROM g
"""
