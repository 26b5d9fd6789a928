"""Standard control jobs over journal documents and master data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import checks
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


def period_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company, fiscal-year and period validation of every journal document."""
    t = tables(spark, data_dir)
    return checks.period_validation(t.journal_headers, t.dimension("companies"))


def period_lock_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject documents by the open posting windows; both outcomes are written.

    Accepted and rejected documents go to their own datasets under the job
    output folder; the returned result is both, as read back.
    """
    t = tables(spark, data_dir)
    checked = checks.period_lock(t.journal_headers, t.dimension("companies"))
    accepted = output_path(spark, "period_lock_check", "accepted", data_dir)
    rejected = output_path(spark, "period_lock_check", "rejected", data_dir)
    write_table(checked.where(F.col("status") == "accepted"), accepted)
    write_table(checked.where(F.col("status") == "rejected"), rejected)
    return spark.read.parquet(accepted).unionByName(spark.read.parquet(rejected))


def late_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-dated documents keyed in after the end of their posting month."""
    return checks.late_postings(tables(spark, data_dir).journal_headers)


def fiscal_period_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derived fiscal year and period of each document against the stored ones."""
    t = tables(spark, data_dir)
    return checks.fiscal_period_assignment(t.journal_headers, t.dimension("companies"))


def unbalanced_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose debits and credits differ or with invalid indicators."""
    t = tables(spark, data_dir)
    return checks.unbalanced_documents(ledger_journal(t, header_cols=("doc_type",)))


def document_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps in numeric document numbering per company, fiscal year and type."""
    return checks.document_number_gaps(tables(spark, data_dir).journal_headers)


def ledger_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts of the journal's completeness, accuracy and reconciliation rules."""
    t = tables(spark, data_dir)
    return checks.ledger_quality_checks(
        t.journal_lines, t.journal_headers, t.dimension("companies"), t.dimension("accounts")
    )


def master_data_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts in company, account, text and customer master data."""
    t = tables(spark, data_dir)
    return checks.master_data_checks(
        t.companies, t.accounts, t.account_texts, t.customer_master
    )


_HEADERS = "(SELECT DISTINCT * FROM journal_headers)"

PERIOD_VALIDATION_SQL = f"""
SELECT h.company, h.fiscal_year, h.doc_no, h.period,
  CASE WHEN c.company IS NULL THEN 'company does not exist'
       WHEN h.fiscal_year NOT BETWEEN 1900 AND 2999 THEN 'fiscal year out of range'
       WHEN h.period NOT BETWEEN 1 AND 16 THEN 'period out of range' END AS error,
  c.company IS NOT NULL AND h.fiscal_year BETWEEN 1900 AND 2999 AND h.period BETWEEN 1 AND 16 AS valid
FROM {_HEADERS} h LEFT JOIN companies c ON c.company = h.company
"""

PERIOD_LOCK_CHECK_SQL = f"""
WITH h AS (SELECT DISTINCT company, fiscal_year, doc_no, period FROM journal_headers),
w AS (SELECT company, unnest(posting_windows, recursive := true) FROM companies),
ok AS (
  SELECT DISTINCT h.company, h.fiscal_year, h.doc_no FROM h JOIN w ON w.company = h.company
  WHERE w.from_year * 100 + w.from_period <= h.fiscal_year * 100 + h.period
    AND h.fiscal_year * 100 + h.period <= w.to_year * 100 + w.to_period
)
SELECT h.company, h.fiscal_year, h.doc_no, h.period,
  CASE WHEN ok.doc_no IS NOT NULL THEN 'accepted' ELSE 'rejected' END AS status,
  CASE WHEN c.company IS NULL THEN 'unknown company' WHEN ok.doc_no IS NULL THEN 'period closed' END AS reason
FROM h LEFT JOIN companies c ON c.company = h.company
LEFT JOIN ok ON ok.company = h.company AND ok.fiscal_year = h.fiscal_year AND ok.doc_no = h.doc_no
"""

LATE_POSTINGS_SQL = f"""
SELECT company, fiscal_year, doc_no, doc_type, posting_date, period, entered_at,
       CAST(date_diff('day', last_day(posting_date), CAST(entered_at AS DATE)) AS INTEGER) AS days_late
FROM {_HEADERS} h WHERE CAST(entered_at AS DATE) > last_day(posting_date)
"""

FISCAL_PERIOD_ASSIGNMENT_SQL = f"""
WITH d AS (
  SELECT h.company, h.fiscal_year, h.doc_no, h.posting_date, h.period, c.fy_start_month AS s,
    CASE WHEN month(h.posting_date) >= c.fy_start_month THEN year(h.posting_date) ELSE year(h.posting_date) - 1 END AS derived_year,
    ((month(h.posting_date) - c.fy_start_month + 12) % 12) + 1 AS derived_period
  FROM {_HEADERS} h JOIN companies c ON c.company = h.company
)
SELECT company, fiscal_year, doc_no, posting_date, period, CAST(derived_year AS INTEGER) AS derived_year,
  CAST(derived_period AS INTEGER) AS derived_period,
  coalesce(derived_year = fiscal_year AND (derived_period = period OR (period BETWEEN 13 AND 16
    AND derived_period = 12 AND posting_date = CAST(make_date(derived_year, s, 1) + INTERVAL 12 MONTH - INTERVAL 1 DAY AS DATE))), false) AS consistent
FROM d
"""

UNBALANCED_DOCUMENTS_SQL = f"""
WITH j AS ({JOURNAL_SQL}),
d AS (
  SELECT company, fiscal_year, doc_no, doc_type, count(*) AS lines, sum({DEBIT_SQL}) AS debit,
         sum({CREDIT_SQL}) AS credit, count(*) FILTER (WHERE dc IS NULL OR dc NOT IN ('S', 'H')) AS other_dc_lines
  FROM j GROUP BY company, fiscal_year, doc_no, doc_type
)
SELECT company, fiscal_year, doc_no, doc_type, lines, debit, credit, debit - credit AS difference, other_dc_lines
FROM d WHERE debit - credit <> 0 OR other_dc_lines > 0
"""

DOCUMENT_NUMBER_GAPS_SQL = """
WITH n AS (
  SELECT DISTINCT company, fiscal_year, doc_type, CAST(doc_no AS BIGINT) AS n
  FROM journal_headers WHERE regexp_full_match(doc_no, '[0-9]+')
), p AS (
  SELECT *, lag(n) OVER (PARTITION BY company, fiscal_year, doc_type ORDER BY n) AS a FROM n
)
SELECT company, fiscal_year, doc_type, a + 1 AS first_missing, n - 1 AS last_missing, n - a - 1 AS missing
FROM p WHERE a IS NOT NULL AND n > a + 1
"""

LEDGER_QUALITY_CHECKS_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM journal_lines), h AS (SELECT DISTINCT * FROM journal_headers),
chart AS (SELECT DISTINCT c.company, a.account FROM companies c JOIN accounts a ON a.chart = c.chart),
docsum AS (
  SELECT company, fiscal_year, doc_no, sum({SIGNED_SQL}) AS s FROM l
  WHERE EXISTS (SELECT 1 FROM h WHERE h.company = l.company AND h.fiscal_year = l.fiscal_year AND h.doc_no = l.doc_no)
  GROUP BY ALL
)
SELECT 'line_without_header' AS rule, (SELECT count(*) FROM l WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.company = l.company AND h.fiscal_year = l.fiscal_year AND h.doc_no = l.doc_no)) AS violations
UNION ALL SELECT 'header_without_lines', (SELECT count(*) FROM (SELECT DISTINCT company, fiscal_year, doc_no FROM h) d WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.company = d.company AND l.fiscal_year = d.fiscal_year AND l.doc_no = d.doc_no))
UNION ALL SELECT 'unknown_company', (SELECT count(*) FROM h WHERE company NOT IN (SELECT company FROM companies))
UNION ALL SELECT 'unknown_account', (SELECT count(*) FROM l WHERE company IN (SELECT company FROM companies) AND NOT EXISTS (SELECT 1 FROM chart WHERE chart.company = l.company AND chart.account = l.account))
UNION ALL SELECT 'invalid_dc', (SELECT count(*) FROM l WHERE dc IS NULL OR dc NOT IN ('S', 'H'))
UNION ALL SELECT 'repeated_line_rows', (SELECT count(*) FROM journal_lines) - (SELECT count(*) FROM l)
UNION ALL SELECT 'repeated_header_rows', (SELECT count(*) FROM journal_headers) - (SELECT count(*) FROM h)
UNION ALL SELECT 'unbalanced_document', (SELECT count(*) FROM docsum WHERE s <> 0)
"""

MASTER_DATA_CHECKS_SQL = """
SELECT 'company_chart_missing' AS rule, (SELECT count(*) FROM companies WHERE chart NOT IN (SELECT chart FROM accounts)) AS violations
UNION ALL SELECT 'account_without_english_text', (SELECT count(*) FROM accounts a WHERE NOT EXISTS (SELECT 1 FROM account_texts t WHERE t.chart = a.chart AND t.account = a.account AND t.language = 'E'))
UNION ALL SELECT 'account_without_group', (SELECT count(*) FROM accounts WHERE fs_group IS NULL)
UNION ALL SELECT 'text_without_account', (SELECT count(*) FROM account_texts t WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE t.chart = a.chart AND t.account = a.account))
UNION ALL SELECT 'customer_without_name', (SELECT count(*) FROM customer_master WHERE name IS NULL OR trim(name) = '')
UNION ALL SELECT 'customer_name_shared', (SELECT coalesce(sum(n), 0) FROM (SELECT lower(trim(name)) AS k, count(DISTINCT customer) AS n FROM customer_master WHERE name IS NOT NULL GROUP BY k) WHERE n > 1)
"""
