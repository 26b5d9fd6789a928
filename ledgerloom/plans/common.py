"""Shared pieces of the standard jobs: table access, output folders, journal views."""

from __future__ import annotations

import hashlib
import logging
import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.journal import journal
from ledgerloom.sources.tables import LedgerTables

log = logging.getLogger("ledgerloom")

OUTPUT_DIR_CONF = "spark.ledgerloom.outputDir"


def tables(spark: SparkSession, data_dir: str) -> LedgerTables:
    return LedgerTables(spark, data_dir)


def output_root(spark: SparkSession) -> str:
    """Folder for the tables the jobs write.

    ``spark.ledgerloom.outputDir`` when set, else a ``ledgerloom`` folder inside
    the shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured
    checkpoint = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not checkpoint:
        raise RuntimeError(
            f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a shared folder for job outputs"
        )
    return os.path.join(checkpoint, "ledgerloom")


def _qualified(folder: str) -> str:
    """The same text for a folder wherever the job starts; addresses with a scheme are whole already."""
    return folder.rstrip("/") if "://" in folder else os.path.abspath(folder)


def output_path(spark: SparkSession, job: str, dataset: str, source: str | None = None) -> str:
    """``<root>/<job>[/<source token>]/<dataset>``.

    The token names the input folder, so one job run over two sources keeps
    two sets of outputs, while a rerun over the same source replaces its own.
    """
    parts = [output_root(spark), job]
    if source is not None:
        parts.append("src-" + hashlib.sha1(_qualified(source).encode()).hexdigest()[:12])
    parts.append(dataset)
    return os.path.join(*parts)


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job (streaming checkpoints and sinks)."""
    return os.path.join(output_root(spark), job, "run-" + uuid.uuid4().hex[:12])


def ledger_journal(
    t: LedgerTables,
    line_cols=("account", "dc", "amount"),
    header_cols=("posting_date", "period"),
) -> DataFrame:
    """The de-duplicated journal of a table folder with the requested columns."""
    return journal(
        t.journal_lines,
        t.journal_headers,
        list(line_cols) if line_cols is not None else None,
        list(header_cols) if header_cols is not None else None,
    )


def warn_if_empty(df: DataFrame, what: str) -> DataFrame:
    """Log a warning when ``df`` has no rows (one short job that stops at the first row)."""
    if df.isEmpty():
        log.warning("%s: the selection returned no rows", what)
    return df


# The journal in SQL: distinct lines joined to distinct headers.
JOURNAL_SQL = """
SELECT l.*, h.doc_type, h.posting_date, h.period, h.entered_at, h.reversal_of, h.header_text
FROM (SELECT DISTINCT * FROM journal_lines) l
JOIN (SELECT DISTINCT * FROM journal_headers) h USING (company, fiscal_year, doc_no)
"""

# Signed amount in SQL: debits positive, credits negative, other indicators 0.
SIGNED_SQL = "CASE WHEN dc = 'S' THEN amount WHEN dc = 'H' THEN -amount ELSE 0 END"
DEBIT_SQL = "CASE WHEN dc = 'S' THEN amount ELSE 0 END"
CREDIT_SQL = "CASE WHEN dc = 'H' THEN amount ELSE 0 END"


def write_table(df: DataFrame, path: str, partition_by=(), fmt: str = "parquet") -> None:
    """Overwrite the dataset at ``path``; a rerun replaces it instead of adding to it.

    A partitioned write is preceded by a rebalance on the partition columns:
    adaptive execution clusters each partition value into few tasks (few files
    per folder) and splits a value that holds a large share of the rows (a hot
    company) over several tasks instead of writing it from one.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_back(spark: SparkSession, path: str, schema, columns) -> DataFrame:
    """Read a written dataset with its declared schema, columns in the given order."""
    return spark.read.schema(schema).parquet(path).select(*columns)


def run_concurrently(*steps) -> list:
    """Run independent job steps (functions of no arguments) at the same time.

    Each step submits its own Spark jobs from its own thread, so small steps
    share the executors instead of waiting for one another. Results come back
    in the order of ``steps``; the first failure is raised after all steps end.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        futures = [pool.submit(step) for step in steps]
    return [f.result() for f in futures]
