"""Nested journal entries: a header with an ordered list of postings.

Entries are the exchange format of the close steps (closing entries,
depreciation, accruals): each row is one entry whose ``postings`` array holds
``(account, name, debit, credit)`` in order. An entry is bounded by its
document, so building one collects the lines of a single document, and
flattening or totalling it is a per-row array operation without any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import credit_part, debit_part
from ledgerloom.operators import dimensions as dims
from ledgerloom.operators.journal import DOC_KEY, distinct_headers, distinct_lines, document_partitions
from ledgerloom.sources.schemas import MONEY, TOTAL


def entries_from_journal(
    lines: DataFrame,
    headers: DataFrame,
    companies: DataFrame,
    texts: DataFrame,
    doc_type: str = "SA",
    language: str = "E",
) -> DataFrame:
    """Documents of one type as nested entries, postings in line order.

    Each header of a known company becomes one entry; its distinct lines become
    postings named by the account's text in the company's chart. A header
    without lines gives an entry with an empty list.
    """
    partitions = document_partitions(lines, headers)
    h = distinct_headers(headers, ["doc_type", "header_text", "posting_date"], partitions).where(
        F.col("doc_type") == doc_type
    )
    h = dims.known_companies(h, companies)
    l = distinct_lines(lines, ["account", "dc", "amount"], partitions)
    chart = dims.company_settings(companies, "chart")
    names = dims.account_descriptions(texts, language).withColumnRenamed("description", "name")
    l = l.join(chart, "company").join(names, ["chart", "account"], "left")
    posting = F.struct(
        F.col("line_no"),
        F.col("account"),
        F.col("name"),
        debit_part().cast(MONEY).alias("debit"),
        credit_part().cast(MONEY).alias("credit"),
    )
    per_doc = l.groupBy(*DOC_KEY).agg(F.sort_array(F.collect_list(posting)).alias("_p"))
    out = h.join(per_doc, DOC_KEY, "left")
    return out.select(
        *DOC_KEY,
        F.col("header_text").alias("description"),
        F.col("posting_date").alias("entry_date"),
        F.transform(
            F.coalesce(F.col("_p"), F.array()),
            lambda p: F.struct(
                p["account"].alias("account"),
                p["name"].alias("name"),
                p["debit"].alias("debit"),
                p["credit"].alias("credit"),
            ),
        ).alias("postings"),
    )


def flatten_entries(entries: DataFrame) -> DataFrame:
    """One row per posting with its 1-based place in the entry; empty entries give nothing."""
    return entries.select(
        *DOC_KEY, "description", "entry_date", F.posexplode("postings").alias("pos", "p")
    ).select(
        *DOC_KEY,
        (F.col("pos") + 1).cast("int").alias("posting_no"),
        "description",
        "entry_date",
        F.col("p.account").alias("account"),
        F.col("p.name").alias("name"),
        F.col("p.debit").alias("debit"),
        F.col("p.credit").alias("credit"),
    )


def journal_listing(entries: DataFrame) -> DataFrame:
    """Each entry's postings in order, then its debit and credit total row.

    The total is added to the entry's own list before the list is flattened, so the
    entries are built once and nothing is aggregated across rows.
    """
    zero = F.lit(0).cast(TOTAL)

    def row(kind: str, account, name, debit, credit) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"), account.alias("account"), name.alias("name"),
            debit.cast(TOTAL).alias("debit"), credit.cast(TOTAL).alias("credit"),
        )

    def summed(side: str) -> Column:
        return F.aggregate("postings", zero, lambda acc, p: (acc + F.coalesce(p[side], zero)).cast(TOTAL))

    postings = F.transform("postings", lambda p: row("posting", p["account"], p["name"], p["debit"], p["credit"]))
    total = row("total", F.lit(None).cast("string"), F.lit("TOTAL"), summed("debit"), summed("credit"))
    return entries.where(F.size("postings") > 0).select(
        *DOC_KEY, F.posexplode(F.concat(postings, F.array(total))).alias("pos", "p")
    ).select(*DOC_KEY, (F.col("pos") + 1).cast("int").alias("posting_no"), "p.*")


def postings_of(entries: DataFrame) -> DataFrame:
    """Entries as ``(company, account, debit, credit)`` postings, e.g. to apply them."""
    return entries.select("company", F.explode("postings").alias("p")).select(
        "company", "p.account", "p.debit", "p.credit"
    )
