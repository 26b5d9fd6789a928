"""Jobs that write several datasets: intake, upsert, year-end close and the close package.

Every write replaces its dataset (overwrite), so a rerun after a stop leaves
the same tables as one clean run. Steps that feed later steps are written
first and read back, which cuts the lineage: a lost executor recomputes from
the stored step, not from the raw journal.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import credit_part, debit_part, sum_total, total, valid_dc
from ledgerloom.operators import checks, close, entries, ingest, versions
from ledgerloom.operators import dimensions as dims
from ledgerloom.operators import trial_balance as tb
from ledgerloom.operators.journal import DOC_KEY, LINE_KEY, journal
from ledgerloom.operators.periods import start_fiscal_year
from ledgerloom.plans import balances
from ledgerloom.plans.common import (
    JOURNAL_SQL,
    ledger_journal,
    output_path,
    read_back,
    run_concurrently,
    tables,
    write_table,
)
from ledgerloom.sources.schemas import PERIOD_BALANCES, TOTAL
from ledgerloom.sources.store import PartitionStore
from ledgerloom.sources.tables import LedgerTables

CLOSING_YEAR = 2024
RETAINED_EARNINGS = "320000"

INGEST_COLUMNS = [
    "company", "fiscal_year", "doc_no", "line_no", "doc_type", "posting_date", "period",
    "account", "dc", "amount",
]


def journal_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw journal, quarantine bad lines and store accepted postings.

    Accepted lines are written partitioned by company and fiscal year, the
    quarantine with each line's reason. Both writes overwrite, so a rerun leaves
    the same tables without duplicates.
    """
    t = tables(spark, data_dir)
    checked = ingest.validate_journal(
        t.journal_lines, t.journal_headers, t.dimension("companies"), t.dimension("accounts")
    )
    quarantine = output_path(spark, "journal_ingest", "quarantine", data_dir)
    accepted = output_path(spark, "journal_ingest", "ledger_lines", data_dir)
    # Both outputs read the validated lines; keep them for the second write (a
    # lost block is recomputed from the lineage).
    checked = checked.persist()
    try:
        write_table(checked.where(F.col("reason").isNotNull()), quarantine)
        good = checked.where(F.col("reason").isNull()).select(*INGEST_COLUMNS)
        write_table(good, accepted, ["company", "fiscal_year"])
    finally:
        checked.unpersist()
    return read_back(spark, accepted, good.schema, INGEST_COLUMNS)


UPSERT_COLUMNS = [
    "company", "fiscal_year", "doc_no", "line_no", "account", "dc", "amount", "posting_date",
    "period", "entered_at", "reversal_of",
]


def upsert_journal(spark: SparkSession, changes: DataFrame, headers: DataFrame, path: str) -> DataFrame:
    """Merge journal changes into the keyed ledger table at ``path``.

    Only the fiscal years in which something changes are written again (see ``PartitionStore``).
    """
    changes = changes.select(*UPSERT_COLUMNS)
    store = PartitionStore(spark, path, changes.schema, ["fiscal_year"])
    store.merge(changes, ingest.merge_latest)
    return ingest.reversal_flags(store.read(), headers)


def journal_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the journal into a table keyed by line, last entry time winning."""
    t = tables(spark, data_dir)
    changes = journal(
        t.journal_lines,
        t.journal_headers,
        ["account", "dc", "amount"],
        ["posting_date", "period", "entered_at", "reversal_of"],
    )
    path = output_path(spark, "journal_upsert", "ledger_lines", data_dir)
    out = upsert_journal(spark, changes, t.journal_headers, path)
    return out.select(
        "company", "fiscal_year", "doc_no", "line_no", "account", "dc", "amount", "posting_date",
        "period", "entered_at", "reversal", "reversed",
    )


def year_end_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post, check, close and carry forward fiscal year 2024.

    1. The journal is aggregated once to debit and credit per company, year,
       account and period and stored; every later step reads that table.
    2. Balance check per company and year, closing entries, the post-close
       trial balance and the 2025 opening balances are derived and written;
       these branches read only the stored totals and run concurrently.
    3. The ledger table receives the posted period balances and the period-0
       openings of 2025 in one write.
    4. The company table is written with the periods up to 2024 closed and the
       first of 2025 open.
    Returns the 2025 opening balances as stored in the ledger table.
    """
    t = tables(spark, data_dir)
    companies, accounts = t.dimension("companies"), t.dimension("accounts")

    def out(name: str) -> str:
        return output_path(spark, "year_end_close", name, data_dir)

    j = ledger_journal(t, header_cols=("period",)).where(valid_dc())
    totals = j.groupBy("company", "fiscal_year", "account", "period").agg(
        sum_total(debit_part()).alias("debit"), sum_total(credit_part()).alias("credit")
    )
    write_table(totals, out("period_totals"))
    totals = spark.read.parquet(out("period_totals"))

    posted = totals.select(
        "company", "fiscal_year", "account", F.lit("0").alias("record_type"), "period",
        total(F.col("debit") - F.col("credit")).alias("amount"),
    )

    def check_balance() -> None:
        check = totals.groupBy("company", "fiscal_year").agg(
            sum_total(F.col("debit")).alias("total_debit"), sum_total(F.col("credit")).alias("total_credit")
        )
        check = check.withColumn("difference", total(F.col("total_debit") - F.col("total_credit")))
        write_table(check.withColumn("balanced", F.abs(F.col("difference")) < 0.01), out("balance_check"))

    def close_year() -> None:
        year = posted.where((F.col("fiscal_year") == CLOSING_YEAR) & F.col("period").between(1, 16))
        year_bal = close.account_balances(
            year.select("company", "account", F.lit("S").alias("dc"), "amount"), companies, accounts
        )
        write_table(close.closing_postings(year_bal, CLOSING_YEAR, RETAINED_EARNINGS), out("closing_entries"))
        entry = spark.read.parquet(out("closing_entries"))
        write_table(close.apply_entries(year_bal, entry), out("post_close_trial_balance"))

    def carry_and_store() -> None:
        cumulative = close.account_balances(
            posted.where(F.col("fiscal_year") <= CLOSING_YEAR).select(
                "company", "account", F.lit("S").alias("dc"), "amount"
            ),
            companies,
            accounts,
        )
        opening = close.carry_forward(cumulative, RETAINED_EARNINGS, CLOSING_YEAR + 1).withColumn(
            "record_type", F.lit("0")
        )
        ledger = posted.unionByName(opening.select(*posted.columns))
        write_table(ledger, out("period_balances"), ["fiscal_year", "company"])

    def switch_periods() -> None:
        write_table(start_fiscal_year(companies, CLOSING_YEAR + 1), out("companies"))

    # These read only the stored totals and the company table, so they run side by side.
    run_concurrently(check_balance, close_year, carry_and_store, switch_periods)
    path = out("period_balances")
    stored = read_back(spark, path, PERIOD_BALANCES, ["company", "fiscal_year", "account", "record_type", "period", "amount"])
    return stored.where((F.col("fiscal_year") == CLOSING_YEAR + 1) & (F.col("period") == 0)).select(
        "company", "fiscal_year", "account", "period", "amount"
    )


def close_package(t: LedgerTables) -> dict[str, DataFrame]:
    """The 2024 close package: chart trial balance, closing entries, and summary of companies with lines in 2024."""
    from ledgerloom.plans import closing

    check = dims.known_companies(
        balances.balance_check_of(t).where(F.col("fiscal_year") == CLOSING_YEAR), t.dimension("companies")
    )
    return {
        "trial_balance": balances.chart_trial_balance_of(t, CLOSING_YEAR),
        "closing_entries": closing.closing_entries_of(t, CLOSING_YEAR),
        "summary": checks.balance_summary(check),
    }


def close_package_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 2024 close package and report the rows written per dataset and company.

    Each dataset is Parquet partitioned by company and overwritten on every run.
    """
    datasets = close_package(tables(spark, data_dir))
    paths = {name: output_path(spark, "close_package_export", name, data_dir) for name in datasets}
    # The three datasets are independent and are written side by side.
    run_concurrently(*[lambda n=name: write_table(datasets[n], paths[n], ["company"]) for name in datasets])
    counts = None
    for name, path in paths.items():
        written = spark.read.schema(datasets[name].schema).parquet(path).groupBy("company").agg(F.count(F.lit(1)).alias("row_count"))
        part = written.select(F.lit(name).alias("dataset"), "company", "row_count")
        counts = part if counts is None else counts.unionByName(part)
    return counts


PACKAGE_BUCKETS = 16
REPORTED_ON = dt.date(2025, 4, 30)

#: Name and amount of the rows of each dataset of the package.
PACKAGE_ITEMS = {
    "trial_balance": ("account", "net"),
    "closing_entries": ("account", "debit - credit"),
    "summary": ("item", "amount"),
}


def package_changes(
    spark: SparkSession, earlier: dict[str, DataFrame], later: dict[str, DataFrame], folder: str, buckets: int = PACKAGE_BUCKETS
) -> DataFrame:
    """Store two versions of the close package below ``folder`` and list the rows that differ."""

    def store(version: str, name: str, df: DataFrame) -> DataFrame:
        item, amount = PACKAGE_ITEMS[name]
        rows = df.withColumnRenamed(item, "item").withColumn("counted", total(F.expr(amount)))
        path = f"{folder}/{version}/{name}"
        write_table(versions.in_buckets(rows, ["company", "item"], buckets), path, [versions.BUCKET])
        return spark.read.parquet(path)

    def compare(name: str) -> DataFrame:
        old, new = store("earlier", name, earlier[name]), store("later", name, later[name])
        differing = versions.differing_buckets(versions.bucket_checksums(old), versions.bucket_checksums(new))
        return versions.changed_rows(old, new, ["company", "item"], differing).select(
            F.lit(name).alias("dataset"), "company", "item", "change",
            F.col("old.counted").alias("old_amount"), F.col("new.counted").alias("new_amount"),
        )

    first, *others = run_concurrently(*[lambda n=name: compare(n) for name in PACKAGE_ITEMS])
    return reduce(DataFrame.unionByName, others, first)


def close_package_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed in the 2024 close package since the documents entered by the end of April 2025."""
    t = tables(spark, data_dir)
    then = t.replacing(journal_headers=t.journal_headers.where(F.to_date("entered_at") <= F.lit(REPORTED_ON)))
    folder = output_path(spark, "close_package_changes", "versions", data_dir)
    return package_changes(spark, close_package(then), close_package(t), folder)


JOURNAL_UPSERT_SQL = f"""
WITH j AS ({JOURNAL_SQL}),
r AS (SELECT DISTINCT company, fiscal_year, reversal_of AS doc_no FROM journal_headers
      WHERE reversal_of IS NOT NULL AND reversal_of <> doc_no),
l AS (SELECT *, row_number() OVER (PARTITION BY company, fiscal_year, doc_no, line_no ORDER BY entered_at DESC) AS rn FROM j)
SELECT l.company, l.fiscal_year, l.doc_no, l.line_no, account, dc, amount, posting_date, period, entered_at,
       reversal_of IS NOT NULL AS reversal, r.doc_no IS NOT NULL AS reversed
FROM l LEFT JOIN r ON r.company = l.company AND r.fiscal_year = l.fiscal_year AND r.doc_no = l.doc_no
WHERE rn = 1
"""

JOURNAL_INGEST_SQL = """
WITH l AS (SELECT DISTINCT * FROM journal_lines),
h AS (SELECT DISTINCT company, fiscal_year, doc_no, doc_type, posting_date, period FROM journal_headers),
ca AS (SELECT DISTINCT c.company, a.account FROM companies c JOIN accounts a ON a.chart = c.chart),
m AS (
  SELECT l.*, h.doc_type, h.posting_date, h.period,
    CASE WHEN h.doc_no IS NULL THEN 'no header'
         WHEN l.company NOT IN (SELECT company FROM companies) THEN 'unknown company'
         WHEN ca.account IS NULL THEN 'unknown account'
         WHEN l.dc IS NULL OR l.dc NOT IN ('S', 'H') THEN 'invalid dc'
         WHEN l.amount < 0 THEN 'negative amount' END AS reason
  FROM l LEFT JOIN h USING (company, fiscal_year, doc_no)
  LEFT JOIN ca ON ca.company = l.company AND ca.account = l.account
),
d AS (
  SELECT company, fiscal_year, doc_no FROM m GROUP BY ALL
  HAVING count(reason) = 0
     AND sum(CASE WHEN dc = 'S' THEN amount ELSE 0 END) = sum(CASE WHEN dc = 'H' THEN amount ELSE 0 END)
)
SELECT company, fiscal_year, doc_no, line_no, doc_type, posting_date, period, account, dc, amount
FROM m JOIN d USING (company, fiscal_year, doc_no)
"""


def _close_package_sql() -> str:
    from ledgerloom.plans import closing

    return f"""
WITH tb AS ({balances.CHART_TRIAL_BALANCE_SQL}),
ce AS ({closing.CLOSE_PROFIT_AND_LOSS_SQL}),
su AS ({balances.BALANCE_SUMMARY_SQL})
SELECT 'trial_balance' AS dataset, company, count(*) AS row_count FROM tb GROUP BY company
UNION ALL SELECT 'closing_entries', company, count(*) FROM ce GROUP BY company
UNION ALL SELECT 'summary', company, count(*) FROM su
  WHERE fiscal_year = {CLOSING_YEAR} AND company IN (SELECT company FROM companies) GROUP BY company
"""


CLOSE_PACKAGE_EXPORT_SQL = _close_package_sql()


def _close_package_changes_sql() -> str:
    from ledgerloom.plans import closing

    def version(headers: str) -> str:
        parts = [
            f"SELECT 'trial_balance' AS dataset, company, account AS item, net AS amount, (description, fs_group, debit, credit, currency) AS rest FROM ({balances.CHART_TRIAL_BALANCE_SQL})",
            f"SELECT 'closing_entries', company, account, debit - credit, ('', '', debit, credit, '') FROM ({closing.CLOSE_PROFIT_AND_LOSS_SQL})",
            f"SELECT 'summary', company, item, amount, (display_value, '', 0, 0, '') FROM ({balances.BALANCE_SUMMARY_SQL})"
            f" WHERE fiscal_year = {CLOSING_YEAR} AND company IN (SELECT company FROM companies)",
        ]
        return " UNION ALL ".join(parts).replace("FROM journal_headers", f"FROM {headers}")

    then = f"(SELECT * FROM journal_headers WHERE entered_at::DATE <= DATE '{REPORTED_ON}')"
    return f"""
SELECT dataset, company, item,
       CASE WHEN o.rest IS NULL THEN 'added' WHEN n.rest IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.amount AS old_amount, n.amount AS new_amount
FROM ({version(then)}) o FULL JOIN ({version("journal_headers")}) n USING (dataset, company, item)
WHERE o.rest IS NULL OR n.rest IS NULL OR o.amount IS DISTINCT FROM n.amount OR o.rest IS DISTINCT FROM n.rest
"""


CLOSE_PACKAGE_CHANGES_SQL = _close_package_changes_sql()
