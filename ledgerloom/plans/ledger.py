"""Standard jobs that post the journal and load stored balances.

``post_to_ledger`` and ``gl_balances_load`` write their long balances as
partitioned Parquet tables under the job output folder and return the table as
read back, so later steps start from stored data rather than from the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import ledger
from ledgerloom.plans.common import (
    JOURNAL_SQL,
    SIGNED_SQL,
    ledger_journal,
    output_path,
    read_back,
    tables,
    write_table,
)
from ledgerloom.sources.schemas import PERIOD_BALANCES, PERIOD_COLUMNS
from ledgerloom.sources.store import PartitionStore

BALANCE_COLUMNS = ["company", "fiscal_year", "account", "record_type", "period", "amount"]


def posted_balances(t) -> DataFrame:
    return ledger.post_to_ledger(ledger_journal(t, header_cols=("period",)))


def balance_store(spark: SparkSession, path: str) -> PartitionStore:
    """The ledger table at ``path``: long period balances that change by company and year."""
    return PartitionStore(spark, path, PERIOD_BALANCES, ["company", "fiscal_year"])


def write_period_balances(spark: SparkSession, balances: DataFrame, path: str, partition_by) -> DataFrame:
    """Write long balances, one folder per partition value, and read them back."""
    write_table(balances, path, partition_by)
    return read_back(spark, path, PERIOD_BALANCES, BALANCE_COLUMNS)


def post_to_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post the journal to actual period balances, stored by fiscal year and company."""
    t = tables(spark, data_dir)
    path = output_path(spark, "post_to_ledger", "period_balances", data_dir)
    return write_period_balances(spark, posted_balances(t), path, ["fiscal_year", "company"])


def post_to_ledger_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post the journal to wide balances: one row per account and year, a column per period."""
    t = tables(spark, data_dir)
    return ledger.post_to_ledger_wide(ledger_journal(t, header_cols=("period",)))


def gl_balances_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the wide balance extract into long balances, stored by fiscal year."""
    t = tables(spark, data_dir)
    path = output_path(spark, "gl_balances_load", "period_balances", data_dir)
    return write_period_balances(spark, ledger.load_gl_balances(t.gl_balances), path, ["fiscal_year"])


def journal_vs_ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every difference between posted journal amounts and stored actual balances."""
    t = tables(spark, data_dir)
    return ledger.journal_vs_ledger(posted_balances(t), t.gl_balances)


POST_TO_LEDGER_SQL = f"""
WITH j AS ({JOURNAL_SQL})
SELECT company, fiscal_year, account, '0' AS record_type, period, sum({SIGNED_SQL}) AS amount
FROM j WHERE dc IN ('S', 'H') GROUP BY company, fiscal_year, account, period
"""

POST_TO_LEDGER_WIDE_SQL = f"""
WITH j AS ({JOURNAL_SQL})
SELECT company, fiscal_year, account, '0' AS record_type, CAST(NULL AS DECIMAL(28,2)) AS opening,
  {", ".join(f"sum(CASE WHEN period = {i} THEN {SIGNED_SQL} END) AS p{i:02d}" for i in range(1, 17))}
FROM j WHERE dc IN ('S', 'H') GROUP BY company, fiscal_year, account
"""

_LONG = " UNION ALL ".join(
    f"SELECT company, fiscal_year, account, record_type, {i} AS period, {c} AS amount FROM gl_balances"
    for i, c in enumerate(["opening"] + PERIOD_COLUMNS)
)

GL_BALANCES_LOAD_SQL = f"""
SELECT company, fiscal_year, account, record_type, period, sum(amount) AS amount
FROM ({_LONG}) WHERE amount IS NOT NULL GROUP BY ALL
"""

JOURNAL_VS_LEDGER_RECONCILIATION_SQL = f"""
WITH j AS ({POST_TO_LEDGER_SQL}),
g AS (
  SELECT company, fiscal_year, account, period, sum(amount) AS ledger_amount
  FROM ({_LONG}) WHERE record_type = '0' AND period >= 1 GROUP BY ALL
)
SELECT company, fiscal_year, account, period, j.amount AS journal_amount, g.ledger_amount,
       coalesce(g.ledger_amount, 0) - coalesce(j.amount, 0) AS difference
FROM j FULL OUTER JOIN g USING (company, fiscal_year, account, period)
WHERE coalesce(g.ledger_amount, 0) - coalesce(j.amount, 0) <> 0
"""
