"""Follow-up of documents that change what was posted before: reversals and late postings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import signed, sum_total, total, valid_dc
from ledgerloom.operators.journal import DOC_KEY, distinct_headers, distinct_lines, document_partitions


def reversal_check(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Reversals whose original is missing, was reversed before, or is not offset on every account.

    Of several reversals of one document the first by entry time, then number, is
    the valid one. Lines are summed per document and account before they meet the
    other document, so only sums travel.
    """
    partitions = document_partitions(lines, headers)
    h = distinct_headers(headers, ["reversal_of", "entered_at"], partitions)
    reversals = h.where(F.col("reversal_of").isNotNull())
    originals = h.select("company", "fiscal_year", F.col("doc_no").alias("reversal_of")).distinct()
    turn = F.struct("entered_at", "doc_no")
    named = ["company", "fiscal_year", "reversal_of"]
    first = reversals.groupBy(*named).agg(F.min(turn).alias("first"))

    sums = distinct_lines(lines, ["account", "dc", "amount"], partitions).groupBy(*DOC_KEY, "account").agg(
        sum_total(signed()).alias("amount")
    )
    pairs = reversals.select(
        "company", "fiscal_year", F.col("doc_no").alias("reversal"), F.explode(F.array("doc_no", "reversal_of")).alias("doc_no")
    )
    open_accounts = (
        sums.join(pairs, DOC_KEY)
        .groupBy("company", "fiscal_year", "reversal", "account").agg(F.sum("amount").alias("left"))
        .where(F.col("left") != 0)
        .groupBy("company", "fiscal_year", F.col("reversal").alias("doc_no"))
        .agg(F.count(F.lit(1)).alias("open_accounts"), F.sum(F.abs("left")).alias("open_amount"))
    )
    checked = (
        reversals.join(first, named)
        .join(originals.withColumn("found", F.lit(True)), named, "left")
        .join(open_accounts, DOC_KEY, "left")
    )
    found = F.col("found").isNotNull()
    return checked.select(
        *DOC_KEY,
        "reversal_of",
        (~found).alias("missing"),
        (turn != F.col("first")).alias("already_reversed"),
        F.when(found, F.coalesce("open_accounts", F.lit(0))).cast("bigint").alias("open_accounts"),
        F.when(found, F.coalesce("open_amount", F.lit(0))).cast("decimal(28,2)").alias("open_amount"),
    ).where("missing OR already_reversed OR open_accounts > 0")


def restated_balances(journal: DataFrame, reported_on: dt.date) -> DataFrame:
    """Period balances changed by documents entered after ``reported_on``: as reported, the late part, and now.

    ``journal`` has ``posting_date``, ``period`` and ``entered_at``. It is summed per
    document first, on the partitioning it has, which also counts the documents.
    """
    late = F.coalesce(F.to_date("entered_at") > F.lit(reported_on), F.lit(False)).alias("is_late")
    key = ["company", "fiscal_year", "account", "period"]
    documents = (
        journal.where((F.col("posting_date") <= F.lit(reported_on)) & valid_dc())
        .groupBy(*DOC_KEY, "account", "period", late).agg(F.sum(signed()).alias("amount"))
    )
    sums = documents.groupBy(*key).agg(
        sum_total(F.when(~F.col("is_late"), F.col("amount"))).alias("reported"),
        sum_total(F.when(F.col("is_late"), F.col("amount"))).alias("late"),
        F.count_if("is_late").alias("late_documents"),
    )
    return sums.where("late_documents > 0").select(
        *key, "reported", "late", total(F.col("reported") + F.col("late")).alias("restated"), "late_documents"
    )
