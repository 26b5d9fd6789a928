"""Controls over journal documents and master data.

Each control returns either one row per checked document or a small table of
violation counts. Counting controls read every table once: rows are first
grouped by their full content (which also counts exact repeats), then by
document, and the per-document facts are folded into one row of counters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ledgerloom.functions.amounts import (
    credit_part,
    debit_part,
    signed,
    sum_total,
    total,
    valid_dc,
)
from ledgerloom.functions.calendar import fiscal_period_of, fiscal_year_end, fiscal_year_of, period_key
from ledgerloom.operators import dimensions as dims
from ledgerloom.operators.journal import DOC_KEY, by_document, distinct_headers, document_partitions

YEAR_RANGE = (1900, 2999)
PERIOD_RANGE = (1, 16)


def _known_marker(companies: DataFrame, *cols: str) -> DataFrame:
    return dims.company_settings(companies, *cols).withColumn("_known", F.lit(True))


def period_validation(headers: DataFrame, companies: DataFrame) -> DataFrame:
    """Company, fiscal year and period checks per document; the first failure wins."""
    h = distinct_headers(headers, ["period"])
    checked = h.join(_known_marker(companies), "company", "left")
    error = (
        F.when(F.col("_known").isNull(), F.lit("company does not exist"))
        .when(~F.col("fiscal_year").between(*YEAR_RANGE), F.lit("fiscal year out of range"))
        .when(~F.col("period").between(*PERIOD_RANGE), F.lit("period out of range"))
    )
    return checked.select(
        "company", "fiscal_year", "doc_no", "period", error.alias("error")
    ).withColumn("valid", F.col("error").isNull())


def period_lock(headers: DataFrame, companies: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Accept or reject documents by their company's open posting windows.

    Each company row carries its windows as a list; the check is an ``exists``
    over that list, evaluated in the task that holds the document, so there is
    no range join and no fan-out. ``deduplicate=False`` takes headers that are
    already distinct (e.g. a de-duplicated stream).
    """
    h = distinct_headers(headers, ["period"]) if deduplicate else headers.select(*DOC_KEY, "period")
    marked = h.join(_known_marker(companies, "posting_windows"), "company", "left")
    key = period_key("fiscal_year", "period")
    open_window = F.exists(
        F.coalesce(F.col("posting_windows"), F.array()),
        lambda w: (period_key(w["from_year"], w["from_period"]) <= key)
        & (key <= period_key(w["to_year"], w["to_period"])),
    )
    reason = F.when(F.col("_known").isNull(), F.lit("unknown company")).when(
        ~open_window, F.lit("period closed")
    )
    return marked.select(
        "company",
        "fiscal_year",
        "doc_no",
        "period",
        F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"),
    )


def late_postings(headers: DataFrame) -> DataFrame:
    """Documents keyed in after the end of the month of their posting date."""
    h = distinct_headers(headers, ["doc_type", "posting_date", "period", "entered_at"])
    entry_date = F.to_date(F.col("entered_at"))
    month_end = F.last_day(F.col("posting_date"))
    return h.where(entry_date > month_end).select(
        "company",
        "fiscal_year",
        "doc_no",
        "doc_type",
        "posting_date",
        "period",
        "entered_at",
        F.datediff(entry_date, month_end).cast("int").alias("days_late"),
    )


def fiscal_period_assignment(headers: DataFrame, companies: DataFrame) -> DataFrame:
    """Fiscal year and period derived from the posting date and the company calendar.

    ``consistent`` holds when the stored year and period agree with the derived
    ones, or the stored period is a special period 13..16 dated on the last day
    of the fiscal year.
    """
    h = distinct_headers(headers, ["posting_date", "period"])
    h = h.join(dims.company_settings(companies, "fy_start_month"), "company")
    s = F.col("fy_start_month")
    derived_year = fiscal_year_of("posting_date", s)
    derived_period = fiscal_period_of("posting_date", s)
    out = h.select(
        "company",
        "fiscal_year",
        "doc_no",
        "posting_date",
        "period",
        derived_year.cast("int").alias("derived_year"),
        derived_period.cast("int").alias("derived_period"),
        s,
    )
    year_end = fiscal_year_end("derived_year", s)
    consistent = (F.col("derived_year") == F.col("fiscal_year")) & (
        (F.col("derived_period") == F.col("period"))
        | (
            F.col("period").between(13, 16)
            & (F.col("derived_period") == 12)
            & (F.col("posting_date") == year_end)
        )
    )
    return out.select(
        "company",
        "fiscal_year",
        "doc_no",
        "posting_date",
        "period",
        "derived_year",
        "derived_period",
        F.coalesce(consistent, F.lit(False)).alias("consistent"),
    )


def balance_check(journal: DataFrame, by=("company", "fiscal_year"), tolerance: str = "0.01") -> DataFrame:
    """Total debit and credit per group and whether they agree within the tolerance.

    The test is strict: ``abs(difference) < tolerance``, so a gap of exactly the
    tolerance is unbalanced.
    """
    from decimal import Decimal

    out = journal.groupBy(*by).agg(
        sum_total(debit_part()).alias("total_debit"),
        sum_total(credit_part()).alias("total_credit"),
    )
    out = out.withColumn("difference", total(F.col("total_debit") - F.col("total_credit")))
    return out.withColumn("balanced", F.abs(F.col("difference")) < F.lit(Decimal(tolerance)))


def balance_summary(check: DataFrame, by=("company", "fiscal_year")) -> DataFrame:
    """Four display rows per group from a balance check: debits, credits, difference, balanced."""
    from ledgerloom.functions.formatting import plain_decimal, yes_no

    rows = F.array(
        F.struct(F.lit("Total Debits").alias("item"), plain_decimal("total_debit").alias("display_value"), F.col("total_debit").alias("amount")),
        F.struct(F.lit("Total Credits").alias("item"), plain_decimal("total_credit").alias("display_value"), F.col("total_credit").alias("amount")),
        F.struct(F.lit("Difference").alias("item"), plain_decimal("difference").alias("display_value"), F.col("difference").alias("amount")),
        F.struct(F.lit("Balanced?").alias("item"), yes_no("balanced").alias("display_value"), F.lit(None).cast("decimal(28,2)").alias("amount")),
    )
    return check.select(*by, F.inline(rows)).select(*by, "item", "display_value", total(F.col("amount")).alias("amount"))


def unbalanced_documents(journal: DataFrame) -> DataFrame:
    """Documents whose debits and credits differ or that carry invalid indicators.

    ``journal`` must carry the header's ``doc_type``. The grouping key contains
    the document key the journal is already partitioned by, so it adds no shuffle.
    """
    per_doc = journal.groupBy(*DOC_KEY, "doc_type").agg(
        F.count(F.lit(1)).alias("lines"),
        sum_total(debit_part()).alias("debit"),
        sum_total(credit_part()).alias("credit"),
        F.count_if(~F.coalesce(valid_dc(), F.lit(False))).alias("other_dc_lines"),
    )
    per_doc = per_doc.withColumn("difference", total(F.col("debit") - F.col("credit")))
    return per_doc.where((F.col("difference") != 0) | (F.col("other_dc_lines") > 0)).select(
        *DOC_KEY, "doc_type", "lines", "debit", "credit", "difference", "other_dc_lines"
    )


GAP_BUCKET = 1 << 16


def document_number_gaps(headers: DataFrame, bucket: int = GAP_BUCKET) -> DataFrame:
    """Gaps in numeric document numbers per company, fiscal year and document type.

    A number range can hold millions of documents in one group, so consecutive
    numbers are paired in two steps that never put a whole group into one task:
    within fixed-width number buckets (a window per group and bucket), and across
    buckets by pairing each bucket's smallest number with the largest number of
    the previous non-empty bucket (a window over the much smaller bucket table).
    Numbers may have up to 38 digits; the job fails on longer ones, and where a gap
    ends beyond the range of a bigint.
    """
    group = ["company", "fiscal_year", "doc_type"]
    numbers = (
        headers.select(
            *group,
            F.when(F.col("doc_no").rlike("^[0-9]+$"), F.col("doc_no").cast("decimal(38,0)")).alias("n"),
        )
        .where(F.col("n").isNotNull())
        .distinct()
        .withColumn("b", F.floor(F.col("n") / bucket))
    )
    within = Window.partitionBy(*group, "b").orderBy("n")
    inner = numbers.select(*group, F.lag("n").over(within).alias("a"), F.col("n").alias("z"))
    buckets = numbers.groupBy(*group, "b").agg(F.min("n").alias("lo"), F.max("n").alias("hi"))
    across = Window.partitionBy(*group).orderBy("b")
    outer = buckets.select(*group, F.lag("hi").over(across).alias("a"), F.col("lo").alias("z"))
    pairs = inner.unionByName(outer).where(F.col("a").isNotNull() & (F.col("z") > F.col("a") + 1))
    return pairs.select(
        *group,
        (F.col("a") + 1).cast("bigint").alias("first_missing"),
        (F.col("z") - 1).cast("bigint").alias("last_missing"),
        (F.col("z") - F.col("a") - 1).cast("bigint").alias("missing"),
    )


QUALITY_RULES = [
    "line_without_header",
    "header_without_lines",
    "unknown_company",
    "unknown_account",
    "invalid_dc",
    "repeated_line_rows",
    "repeated_header_rows",
    "unbalanced_document",
]


def _rule_rows(counts: DataFrame, rules: list[str]) -> DataFrame:
    rows = F.array(
        *[F.struct(F.lit(r).alias("rule"), F.coalesce(F.col(r), F.lit(0)).cast("bigint").alias("violations")) for r in rules]
    )
    return counts.select(F.inline(rows))


def ledger_quality_checks(
    lines: DataFrame, headers: DataFrame, companies: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Violation counts of the journal's completeness, accuracy and reconciliation rules.

    One pass per table: rows are grouped by their full content on the document
    partitioning (counting repeats), folded per document, the two sides are
    full-outer joined on the document key and reduced to one row of counters.
    """
    known = dims.company_settings(companies).withColumn("_known", F.lit(True))

    partitions = document_partitions(lines, headers)
    line_rows = by_document(lines, partitions).groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("_copies"))
    line_rows = dims.mark_listed_accounts(line_rows.join(known, "company", "left"), companies, accounts, "_in_chart")
    line_docs = line_rows.groupBy(*DOC_KEY).agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum(F.col("_copies") - 1).alias("_line_repeats"),
        F.count_if(~F.coalesce(valid_dc(), F.lit(False))).alias("_invalid_dc"),
        F.count_if(F.col("_known").isNotNull() & F.col("_in_chart").isNull()).alias("_unknown_account"),
        F.sum(signed()).alias("_signed"),
    )

    header_rows = by_document(headers, partitions).groupBy(*headers.columns).agg(F.count(F.lit(1)).alias("_copies"))
    header_docs = (
        header_rows.join(known, "company", "left")
        .groupBy(*DOC_KEY)
        .agg(
            F.count(F.lit(1)).alias("_headers"),
            F.sum(F.col("_copies") - 1).alias("_header_repeats"),
            F.count_if(F.col("_known").isNull()).alias("_unknown_company"),
        )
    )

    docs = line_docs.join(header_docs, DOC_KEY, "full_outer")
    has_lines = F.col("_lines").isNotNull()
    has_header = F.col("_headers").isNotNull()
    counts = docs.agg(
        F.sum(F.when(~has_header, F.col("_lines"))).alias("line_without_header"),
        F.count_if(~has_lines).alias("header_without_lines"),
        F.sum("_unknown_company").alias("unknown_company"),
        F.sum("_unknown_account").alias("unknown_account"),
        F.sum("_invalid_dc").alias("invalid_dc"),
        F.sum("_line_repeats").alias("repeated_line_rows"),
        F.sum("_header_repeats").alias("repeated_header_rows"),
        F.count_if(has_lines & has_header & (F.col("_signed") != 0)).alias("unbalanced_document"),
    )
    return _rule_rows(counts, QUALITY_RULES)


MASTER_RULES = [
    "company_chart_missing",
    "account_without_english_text",
    "account_without_group",
    "text_without_account",
    "customer_without_name",
    "customer_name_shared",
]


def master_data_checks(
    companies: DataFrame, accounts: DataFrame, texts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Violation counts in company, account, account-text and customer master data."""
    charts = accounts.select("chart").distinct().withColumn("_has", F.lit(True))
    chart_missing = companies.join(charts, "chart", "left").agg(
        F.count_if(F.col("_has").isNull()).alias("company_chart_missing")
    )
    english = (
        texts.where(F.col("language") == "E").select("chart", "account").distinct().withColumn("_en", F.lit(True))
    )
    acc = accounts.join(english, ["chart", "account"], "left").agg(
        F.count_if(F.col("_en").isNull()).alias("account_without_english_text"),
        F.count_if(F.col("fs_group").isNull()).alias("account_without_group"),
    )
    keys = accounts.select("chart", "account").distinct().withColumn("_acc", F.lit(True))
    orphan_texts = texts.join(keys, ["chart", "account"], "left").agg(
        F.count_if(F.col("_acc").isNull()).alias("text_without_account")
    )
    normalized = F.lower(F.trim(F.col("name")))
    no_name = customers.agg(
        F.count_if(F.col("name").isNull() | (F.trim(F.col("name")) == "")).alias("customer_without_name")
    )
    shared = (
        customers.where(F.col("name").isNotNull())
        .groupBy(normalized.alias("_name"))
        .agg(F.countDistinct("customer").alias("_n"))
        .agg(F.sum(F.when(F.col("_n") > 1, F.col("_n"))).alias("customer_name_shared"))
    )
    parts = [
        (chart_missing, ["company_chart_missing"]),
        (acc, ["account_without_english_text", "account_without_group"]),
        (orphan_texts, ["text_without_account"]),
        (no_name, ["customer_without_name"]),
        (shared, ["customer_name_shared"]),
    ]
    out = None
    for counts, rules in parts:
        rows = _rule_rows(counts, rules)
        out = rows if out is None else out.unionByName(rows)
    return out
