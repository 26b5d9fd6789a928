"""Journal documents whose headers and lines arrive as two streams, in any order.

One query reads both streams and keeps a single state row per document: its header data
and the set of its lines, so that a repeated row changes nothing, however late it comes.
Every batch stores the documents that it changed. The latest version of a document gives
its status and, once its header is there, its postings. State grows with the documents,
so use the RocksDB state store on large ledgers.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import credit_part, debit_part, signed, total, valid_dc
from ledgerloom.operators.journal import DOC_KEY
from ledgerloom.operators.ledger import ACTUAL
from ledgerloom.plans.common import output_path, tables
from ledgerloom.sources import schemas
from ledgerloom.sources.schemas import TOTAL
from ledgerloom.streaming.jobs import BALANCE_KEY, read_stream, run_available

VERSIONS = (
    "company string, fiscal_year int, doc_no string, posting_date date, period int, "
    "lines array<struct<line_no: int, account: string, dc: string, amount: decimal(18,2)>>, batch int"
)


def _write_batches(folder: str):
    """Write each micro-batch into a folder of its own; a repeated batch replaces its first try."""

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(posixpath.join(folder, f"batch={number}"))

    return write


def collected_documents(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Every document found in either stream with its header data and distinct lines, kept up to date."""
    of_lines = lines.select(*DOC_KEY, F.struct("line_no", "account", "dc", "amount").alias("line"))
    of_headers = headers.select(*DOC_KEY, "posting_date", "period")
    return of_lines.unionByName(of_headers, allowMissingColumns=True).groupBy(*DOC_KEY).agg(
        F.max("posting_date").alias("posting_date"), F.max("period").alias("period"), F.collect_set("line").alias("lines")
    )


def latest_documents(versions: DataFrame) -> DataFrame:
    """The version of each document that the last batch with a change to it stored."""
    return versions.groupBy(*DOC_KEY).agg(
        F.max_by(F.struct("posting_date", "period", "lines"), "batch").alias("now")
    ).select(*DOC_KEY, "now.*")


def document_status(documents: DataFrame) -> DataFrame:
    """Number of lines, debit, credit and status of each document."""

    def summed(part) -> Column:
        return F.aggregate(
            "lines", F.lit(0).cast(TOTAL),
            lambda so_far, line: (so_far + F.coalesce(part(line["amount"], line["dc"]), F.lit(0))).cast(TOTAL),
        )

    status = (
        F.when(F.col("posting_date").isNull(), "waiting for header")
        .when(F.col("lines") == 0, "waiting for lines")
        .when(F.col("debit") != F.col("credit"), "unbalanced")
        .otherwise("complete")
    )
    return documents.select(
        *DOC_KEY, "posting_date", "period", F.size("lines").cast("bigint").alias("lines"),
        summed(debit_part).alias("debit"), summed(credit_part).alias("credit"),
    ).withColumn("status", status)


def posted_balances(documents: DataFrame) -> DataFrame:
    """Period balances of all lines whose header has arrived."""
    lines = documents.where("posting_date IS NOT NULL OR period IS NOT NULL").select(
        "company", "fiscal_year", "period", F.inline("lines")
    )
    return lines.where(valid_dc()).groupBy(*BALANCE_KEY).agg(total(F.sum(signed())).alias("amount")).withColumn(
        "record_type", F.lit(ACTUAL)
    )


def run_document_posting(
    spark: SparkSession, lines_path: str, headers_path: str, out_dir: str, files_per_batch: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Consume what both streams hold now; returns the documents with their status, and the period balances.

    A later run over the same ``out_dir`` goes on where the last one stopped.
    """
    lines = read_stream(spark, lines_path, schemas.JOURNAL_LINES, files_per_batch)
    headers = read_stream(spark, headers_path, schemas.JOURNAL_HEADERS, files_per_batch)
    versions = posixpath.join(out_dir, "versions")
    writer = collected_documents(lines, headers).writeStream.outputMode("update").foreachBatch(_write_batches(versions))
    run_available(writer, posixpath.join(out_dir, "checkpoints", "versions"))
    documents = latest_documents(spark.read.schema(VERSIONS).parquet(versions))
    return document_status(documents), posted_balances(documents)


def stream_document_posting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every document after both streams are read; the posted balances are stored beside it."""
    t = tables(spark, data_dir)
    out = output_path(spark, "stream_document_posting", "state", data_dir)
    documents, balances = run_document_posting(spark, t.path("journal_lines"), t.path("journal_headers"), out)
    balances.write.mode("overwrite").parquet(posixpath.join(out, "period_balances"))
    return documents


STREAM_DOCUMENT_POSTING_SQL = """
WITH l AS (
  SELECT company, fiscal_year, doc_no, count(*) AS lines,
         coalesce(sum(amount) FILTER (dc = 'S'), 0) AS debit, coalesce(sum(amount) FILTER (dc = 'H'), 0) AS credit
  FROM (SELECT DISTINCT * FROM journal_lines) GROUP BY ALL
),
h AS (SELECT DISTINCT company, fiscal_year, doc_no, posting_date, period FROM journal_headers)
SELECT company, fiscal_year, doc_no, posting_date, period,
       coalesce(lines, 0) AS lines, coalesce(debit, 0) AS debit, coalesce(credit, 0) AS credit,
       CASE WHEN posting_date IS NULL THEN 'waiting for header' WHEN lines IS NULL THEN 'waiting for lines'
            WHEN debit <> credit THEN 'unbalanced' ELSE 'complete' END AS status
FROM l FULL JOIN h USING (company, fiscal_year, doc_no)
"""
