"""Journal intake: line validation, document acceptance and keyed merges.

Validation is per line (header present, company known, account in the
company's chart, valid indicator, non-negative amount) and then per document
(every line valid and debits equal to credits). The document rule is a window
over the document key, on data already partitioned by that key, so it adds no
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ledgerloom.functions.amounts import credit_part, debit_part, valid_dc
from ledgerloom.operators import dimensions as dims
from ledgerloom.operators.journal import DOC_KEY, LINE_KEY, distinct_headers, distinct_lines, document_partitions

LINE_REASONS = ["no header", "unknown company", "unknown account", "invalid dc", "negative amount"]


def line_reason() -> F.Column:
    """First failing line check, null when the line passes.

    Expects the marker columns ``_header``, ``_company`` and ``_in_chart``.
    """
    return (
        F.when(F.col("_header").isNull(), F.lit(LINE_REASONS[0]))
        .when(F.col("_company").isNull(), F.lit(LINE_REASONS[1]))
        .when(F.col("_in_chart").isNull(), F.lit(LINE_REASONS[2]))
        .when(~F.coalesce(valid_dc(), F.lit(False)), F.lit(LINE_REASONS[3]))
        .when(F.col("amount") < 0, F.lit(LINE_REASONS[4]))
    )


def mark_lines(
    lines: DataFrame,
    headers: DataFrame,
    companies: DataFrame,
    accounts: DataFrame,
    header_cols=("doc_type", "posting_date", "period"),
    partitions: int | None = None,
) -> DataFrame:
    """Lines with their header columns and the first failing check as ``reason``."""
    h = distinct_headers(headers, list(header_cols), partitions).withColumn("_header", F.lit(True))
    known = dims.company_settings(companies).withColumn("_company", F.lit(True))
    marked = lines.join(h, DOC_KEY, "left").join(known, "company", "left")
    marked = dims.mark_listed_accounts(marked, companies, accounts, "_in_chart")
    return marked.withColumn("reason", line_reason()).drop("_header", "_company", "_in_chart")


def validate_journal(
    lines: DataFrame, headers: DataFrame, companies: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Each distinct line with ``reason``: null for a line of an accepted document.

    A document is accepted when all of its lines pass and its debits equal its
    credits. Lines of a rejected document keep their own reason; the others get
    ``unbalanced document`` when every line passed, else ``invalid document``.
    """
    partitions = document_partitions(lines, headers)
    marked = mark_lines(
        distinct_lines(lines, partitions=partitions), headers, companies, accounts, partitions=partitions
    )
    doc = Window.partitionBy(*DOC_KEY)
    failing = F.count_if(F.col("reason").isNotNull()).over(doc)
    balance = F.sum(debit_part()).over(doc) - F.sum(credit_part()).over(doc)
    doc_reason = F.when(failing > 0, F.lit("invalid document")).when(
        balance != 0, F.lit("unbalanced document")
    )
    return marked.withColumn("reason", F.coalesce(F.col("reason"), doc_reason))


def merge_latest(existing: DataFrame | None, changes: DataFrame, key=LINE_KEY, order="entered_at") -> DataFrame:
    """Keyed merge: per key the row with the latest ``order`` value wins.

    Applying the same changes twice gives the same table. Ties on the order
    value keep the greatest row, so the result does not depend on input order.
    """
    rows = changes if existing is None else existing.unionByName(changes)
    rest = [c for c in rows.columns if c not in key]
    latest = rows.groupBy(*key).agg(
        F.max(F.struct(F.col(order).alias("_o"), *[F.col(c) for c in rest])).alias("_r")
    )
    return latest.select(*key, *[F.col("_r")[c].alias(c) for c in rest])


def reversal_flags(ledger: DataFrame, headers: DataFrame) -> DataFrame:
    """Add ``reversal`` (the document reverses another) and ``reversed`` (another reverses it)."""
    named = (
        headers.where(F.col("reversal_of").isNotNull() & (F.col("reversal_of") != F.col("doc_no")))
        .select("company", "fiscal_year", F.col("reversal_of").alias("doc_no"))
        .unionByName(
            ledger.where(F.col("reversal_of").isNotNull() & (F.col("reversal_of") != F.col("doc_no")))
            .select("company", "fiscal_year", F.col("reversal_of").alias("doc_no"))
        )
        .distinct()
        .withColumn("reversed", F.lit(True))
    )
    out = ledger.join(named, DOC_KEY, "left")
    return out.withColumn("reversal", F.col("reversal_of").isNotNull()).withColumn(
        "reversed", F.coalesce(F.col("reversed"), F.lit(False))
    )
