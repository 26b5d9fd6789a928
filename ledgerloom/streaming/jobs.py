"""Structured Streaming jobs: live balances, streaming intake and period lock.

Each job reads its fact table as a file stream with a declared schema, joins
static master data and headers, and writes every micro-batch through
``foreachBatch`` into a folder named by the batch id with mode overwrite. A
batch retried after a failure rewrites its own folder, so together with the
checkpoint (offsets and state) every input row reaches the outputs exactly once,
also across restarts.

Replays. Exact repeated rows are dropped by a streaming de-duplication on the
row key. By default the de-duplication state keeps every key seen (exact for
replays at any distance); with ``replay_window`` set, it keeps keys only for
that long after their arrival, which bounds the state at the price of counting a
copy re-sent later than the window twice. Back-dated lines need no watermark on
business dates: a line counts in its header's period whenever it arrives.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import signed, total, valid_dc
from ledgerloom.operators import checks, ingest
from ledgerloom.operators import dimensions as dims
from ledgerloom.operators.journal import DOC_KEY, LINE_KEY, distinct_headers
from ledgerloom.plans.common import output_path, tables
from ledgerloom.sources import schemas

BALANCE_KEY = ["company", "fiscal_year", "account", "period"]

CHANGE_SCHEMA = "company string, fiscal_year int, account string, period int, amount decimal(28,2), batch int"


def stream_source(path: str) -> str:
    """A path the file stream source accepts: a folder, or a pattern matching one file."""
    if os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_source(path))


def drop_replays(stream: DataFrame, key: list[str], replay_window: str | None) -> DataFrame:
    if replay_window is None:
        return stream.dropDuplicates(key)
    return (
        stream.withColumn("_arrived_at", F.current_timestamp())
        .withWatermark("_arrived_at", replay_window)
        .dropDuplicatesWithinWatermark(key)
        .drop("_arrived_at")
    )


def _batch_writer(outputs: dict[str, callable]):
    """``foreachBatch`` function writing each output into ``<folder>/batch=<id>``.

    For several outputs the batch is stored first and they are read from there, so it is
    computed once. It is not cached instead: a cached batch whose joins sort their rows
    can't be planned, as the order may name columns that the batch no longer has.
    """

    def write_outputs(batch: DataFrame, batch_id: int) -> None:
        for folder, select in outputs.items():
            select(batch).write.mode("overwrite").parquet(os.path.join(folder, f"batch={batch_id}"))

    def write(batch: DataFrame, batch_id: int) -> None:
        if len(outputs) == 1:
            write_outputs(batch, batch_id)
            return
        spark = batch.sparkSession
        stored = os.path.join(os.path.dirname(next(iter(outputs))), f"batch-{uuid.uuid4().hex}")
        batch.write.parquet(stored)
        try:
            write_outputs(spark.read.schema(batch.schema).parquet(stored), batch_id)
        finally:
            path = spark._jvm.org.apache.hadoop.fs.Path(stored)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)

    return write


def run_available(query_writer, checkpoint: str) -> None:
    """Run a stream over everything available now, then stop."""
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def balances_stream(lines: DataFrame, headers: DataFrame, replay_window: str | None = None) -> DataFrame:
    """Running actual balances per company, year, account and header period; each header stands once in ``headers``."""
    deduped = drop_replays(lines.select(*LINE_KEY, "account", "dc", "amount"), LINE_KEY, replay_window)
    joined = deduped.join(headers, DOC_KEY).where(valid_dc())
    return joined.groupBy(*BALANCE_KEY).agg(total(F.sum(signed())).alias("amount"))


def latest_balances(changes: DataFrame) -> DataFrame:
    """The current balance per key: the row of the latest batch that changed it."""
    latest = changes.groupBy(*BALANCE_KEY).agg(F.max_by("amount", "batch").alias("amount"))
    return latest.select(
        "company", "fiscal_year", "account", F.lit("0").alias("record_type"),
        F.col("period").cast("int").alias("period"), total(F.col("amount")).alias("amount"),
    )


def run_stream_balances(
    spark: SparkSession,
    lines_path: str,
    headers: DataFrame,
    out_dir: str,
    files_per_batch: int | None = None,
    replay_window: str | None = None,
) -> DataFrame:
    """Consume the journal-line stream into ``out_dir`` and return the current balances.

    Changed balances of each batch (update mode) go to ``out_dir/changes``; the
    checkpoint lives in ``out_dir/checkpoint`` so a rerun resumes where the last
    run stopped.
    """
    lines = read_stream(spark, lines_path, schemas.JOURNAL_LINES, files_per_batch)
    changes = os.path.join(out_dir, "changes")
    # Every micro-batch joins the headers, so they are de-duplicated once for all.
    headers = distinct_headers(headers, ["period"]).checkpoint()
    writer = balances_stream(lines, headers, replay_window).writeStream.outputMode("update").foreachBatch(
        _batch_writer({changes: lambda b: b})
    )
    run_available(writer, os.path.join(out_dir, "checkpoint"))
    if not _exists(spark, changes):
        return latest_balances(spark.createDataFrame([], CHANGE_SCHEMA))
    return latest_balances(spark.read.parquet(changes))


def stream_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period balances kept up to date from the journal-line stream."""
    t = tables(spark, data_dir)
    out = output_path(spark, "stream_balances", "state", data_dir)
    return run_stream_balances(spark, t.path("journal_lines"), t.journal_headers, out)


INGEST_COLUMNS = [
    "company", "fiscal_year", "doc_no", "line_no", "posting_date", "period", "account", "dc", "amount",
]


def run_stream_journal_ingest(
    spark: SparkSession,
    lines_path: str,
    headers: DataFrame,
    companies: DataFrame,
    accounts: DataFrame,
    out_dir: str,
    files_per_batch: int | None = None,
    replay_window: str | None = None,
) -> DataFrame:
    """Validate streamed lines one by one; accepted lines are appended once to the ledger.

    Rejected lines go to ``out_dir/quarantine`` with their reason. Returns the
    ledger lines accepted so far.
    """
    lines = read_stream(spark, lines_path, schemas.JOURNAL_LINES, files_per_batch)
    deduped = drop_replays(lines.select(*LINE_KEY, "account", "dc", "amount"), LINE_KEY, replay_window)
    marked = ingest.mark_lines(deduped, headers, companies, accounts, ("posting_date", "period"))
    ledger = os.path.join(out_dir, "ledger_lines")
    quarantine = os.path.join(out_dir, "quarantine")
    writer = marked.writeStream.outputMode("append").foreachBatch(
        _batch_writer(
            {
                ledger: lambda b: b.where(F.col("reason").isNull()).select(*INGEST_COLUMNS),
                quarantine: lambda b: b.where(F.col("reason").isNotNull()),
            }
        )
    )
    run_available(writer, os.path.join(out_dir, "checkpoint"))
    return spark.read.parquet(ledger).select(*INGEST_COLUMNS)


def stream_journal_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming intake of journal lines into the ledger with a quarantine."""
    t = tables(spark, data_dir)
    out = output_path(spark, "stream_journal_ingest", "state", data_dir)
    return run_stream_journal_ingest(
        spark, t.path("journal_lines"), t.journal_headers, t.dimension("companies"), t.dimension("accounts"), out
    )


LOCK_COLUMNS = ["company", "fiscal_year", "doc_no", "period", "status", "reason"]


def run_stream_period_lock(
    spark: SparkSession,
    headers_path: str,
    companies: DataFrame,
    out_dir: str,
    files_per_batch: int | None = None,
    replay_window: str | None = None,
) -> DataFrame:
    """Route streamed documents to accepted or rejected by the open posting windows."""
    headers = read_stream(spark, headers_path, schemas.JOURNAL_HEADERS, files_per_batch)
    deduped = drop_replays(headers.select(*DOC_KEY, "period"), DOC_KEY, replay_window)
    checked = checks.period_lock(deduped, companies, deduplicate=False)
    accepted = os.path.join(out_dir, "accepted")
    rejected = os.path.join(out_dir, "rejected")
    writer = checked.writeStream.outputMode("append").foreachBatch(
        _batch_writer(
            {
                accepted: lambda b: b.where(F.col("status") == "accepted"),
                rejected: lambda b: b.where(F.col("status") == "rejected"),
            }
        )
    )
    run_available(writer, os.path.join(out_dir, "checkpoint"))
    parts = [spark.read.parquet(p).select(*LOCK_COLUMNS) for p in (accepted, rejected) if _exists(spark, p)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException:
        return False


def stream_period_lock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming period-lock routing of journal documents."""
    t = tables(spark, data_dir)
    out = output_path(spark, "stream_period_lock", "state", data_dir)
    return run_stream_period_lock(spark, t.path("journal_headers"), t.dimension("companies"), out)


STREAM_JOURNAL_INGEST_SQL = """
WITH l AS (SELECT DISTINCT * FROM journal_lines),
h AS (SELECT DISTINCT company, fiscal_year, doc_no, posting_date, period FROM journal_headers),
ca AS (SELECT DISTINCT c.company, a.account FROM companies c JOIN accounts a ON a.chart = c.chart)
SELECT l.company, l.fiscal_year, l.doc_no, l.line_no, h.posting_date, h.period, l.account, l.dc, l.amount
FROM l JOIN h USING (company, fiscal_year, doc_no)
JOIN ca ON ca.company = l.company AND ca.account = l.account
WHERE l.dc IN ('S', 'H') AND l.amount >= 0
"""
