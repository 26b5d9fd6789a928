"""Period-end jobs over the service schedules: accruals, deferrals and the month-end close."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import accruals, close
from ledgerloom.operators import dimensions as dims
from ledgerloom.plans import subledgers
from ledgerloom.plans.common import JOURNAL_SQL, SIGNED_SQL, ledger_journal, output_path, tables, write_table
from ledgerloom.plans.month_end import month_end_close as run_month_end

PERIOD_END = dt.date(2025, 3, 31)
MONTH_END = dt.date(2026, 3, 31)
RETAINED_EARNINGS = "320000"


def accrual_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expenses earned by 2025-03-31 but not billed by then."""
    t = tables(spark, data_dir)
    schedule = accruals.accrual_schedule(t.service_schedules, PERIOD_END)
    return accruals.accrual_entries(schedule, t.dimension("companies"), PERIOD_END)


def deferral_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income received in advance and earned by 2025-03-31."""
    t = tables(spark, data_dir)
    schedule = accruals.deferral_schedule(t.service_schedules, PERIOD_END)
    return accruals.deferral_entries(schedule, t.dimension("companies"), PERIOD_END)


def month_end_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close March 2026 for all companies."""
    t = tables(spark, data_dir)
    out = output_path(spark, "month_end_close", "march_2026", data_dir)
    return run_month_end(spark, t, MONTH_END, subledgers.key_date_rates(spark), out)


def adjusted_trial_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balances at the end of March 2026 before and after the month's accruals and deferrals.

    The entries and the statements that follow from the adjusted balances are written as tables of their own.
    """
    t = tables(spark, data_dir)
    companies, accounts = t.dimension("companies"), t.dimension("accounts")

    def out(name: str) -> str:
        return output_path(spark, "adjusted_trial_balance", name, data_dir)

    write_table(accruals.month_entries(t.service_schedules, companies, MONTH_END), out("entries"))
    posted = accruals.entry_totals(spark.read.parquet(out("entries")))

    lines = ledger_journal(t, header_cols=("posting_date",)).where(F.col("posting_date") <= F.lit(MONTH_END))
    booked = close.balances_at(lines, companies, accounts, MONTH_END, RETAINED_EARNINGS)
    parts = ["balance", "accruals", "deferrals"]
    sums = booked.unionByName(posted, allowMissingColumns=True).groupBy("company", "account").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)").alias(c) for c in parts]
    )
    adjusted = sums.where(" OR ".join(f"{c} <> 0" for c in parts)).withColumn(
        "adjusted", F.expr(" + ".join(parts)).cast("decimal(28,2)")
    )
    write_table(adjusted, out("trial_balance"))
    stored = spark.read.parquet(out("trial_balance"))

    # Profit and loss of earlier years is in retained earnings, so all that is left belongs to the running year.
    balances = stored.select("company", "account", F.lit(MONTH_END.year).alias("fiscal_year"), F.col("adjusted").alias("balance"))
    grouped = dims.with_account_attributes(balances, companies, accounts)
    write_table(close.statements(grouped, companies, MONTH_END.year), out("financial_statements"))
    return stored


def _due_sql(day: str) -> str:
    """Cents of a service item that are earned but not billed, or billed in advance and earned, at a date."""
    elapsed = f"greatest(0, least(DATE '{day}', service_end) - service_start + 1)"
    days = "(service_end - service_start + 1)"
    earned = f"(2 * CAST(amount * 100 AS HUGEINT) * {elapsed} + {days}) // (2 * {days})"
    billed = f"coalesce(billed_on <= DATE '{day}', false)"
    return f"CASE WHEN (kind = 'A' AND NOT {billed}) OR (kind = 'D' AND {billed}) THEN {earned} ELSE 0 END"


ADJUSTED_TRIAL_BALANCE_SQL = f"""
WITH booked AS (
    SELECT c.company,
           CASE WHEN a.fs_group IN ('Revenue', 'Expenses')
                 AND j.fiscal_year < CASE WHEN c.fy_start_month <= 3 THEN 2026 ELSE 2025 END
                THEN '{RETAINED_EARNINGS}' ELSE j.account END AS account,
           {SIGNED_SQL} AS balance, 0 AS accruals, 0 AS deferrals
    FROM ({JOURNAL_SQL}) j JOIN companies c USING (company)
    LEFT JOIN accounts a ON a.chart = c.chart AND a.account = j.account
    WHERE j.posting_date <= DATE '2026-03-31'
), items AS (
    SELECT *, CAST(({_due_sql("2026-03-31")}) - ({_due_sql("2026-02-28")}) AS DECIMAL(28,2)) / 100 AS due
    FROM (SELECT DISTINCT * FROM service_schedules) WHERE service_start <= service_end
      AND company IN (SELECT company FROM companies)
), sides AS (
    SELECT company, kind, result_account AS account, CASE WHEN kind = 'A' THEN due ELSE -due END AS amount FROM items
    UNION ALL
    SELECT company, kind, balance_account, CASE WHEN kind = 'A' THEN -due ELSE due END FROM items
), sums AS (
    SELECT company, account, CAST(sum(balance) AS DECIMAL(28,2)) AS balance,
           CAST(sum(accruals) AS DECIMAL(28,2)) AS accruals, CAST(sum(deferrals) AS DECIMAL(28,2)) AS deferrals
    FROM (
        SELECT * FROM booked
        UNION ALL
        SELECT company, account, 0, CASE WHEN kind = 'A' THEN amount ELSE 0 END, CASE WHEN kind = 'D' THEN amount ELSE 0 END
        FROM sides
    ) GROUP BY company, account
)
SELECT *, CAST(balance + accruals + deferrals AS DECIMAL(28,2)) AS adjusted FROM sums
WHERE balance <> 0 OR accruals <> 0 OR deferrals <> 0
"""
