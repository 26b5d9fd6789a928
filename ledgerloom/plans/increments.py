"""Standard job that loads the journal into the ledger table month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import signed, total, valid_dc
from ledgerloom.operators.journal import DOC_KEY
from ledgerloom.operators.ledger import ACTUAL, BALANCE_KEY
from ledgerloom.plans.common import JOURNAL_SQL, ledger_journal, run_folder, tables
from ledgerloom.plans.ledger import balance_store
from ledgerloom.sources.store import PartitionStore

COMPANY_YEAR = ["company", "fiscal_year"]


def monthly_changes(journal: DataFrame) -> DataFrame:
    """Signed sum per month of entry and balance, with the documents that are counted first there.

    ``journal`` has ``period`` and ``entered_at``. A document counts at one of its
    accounts only, so the sum of ``documents`` is their number. Documents stay on
    the partitioning that the journal has.
    """
    places = (
        journal.where(valid_dc())
        .groupBy(*DOC_KEY, F.trunc("entered_at", "month").alias("load_month"), "account", "period")
        .agg(F.sum(signed()).alias("amount"))
    )
    first = F.row_number().over(Window.partitionBy(*DOC_KEY).orderBy("account", "period")) == 1
    return (
        places.withColumn("first", first)
        .groupBy("load_month", *COMPANY_YEAR, "account", "period")
        .agg(total(F.sum("amount")).alias("amount"), F.count_if("first").alias("documents"))
    )


def added(balances: DataFrame, changes: DataFrame) -> DataFrame:
    """Period balances with the changes added to them."""
    return (
        balances.unionByName(changes.select(balances.columns))
        .groupBy(*BALANCE_KEY).agg(total(F.sum("amount")).alias("amount"))
    )


def load_months(changes: DataFrame, ledger: PartitionStore) -> None:
    """Add each month's changes to the ledger, oldest first. A month that it holds already is passed over."""
    months = sorted(row.load_month for row in changes.select("load_month").distinct().collect())
    for month in months:
        of_month = changes.where(F.col("load_month") == F.lit(month)).withColumn("record_type", F.lit(ACTUAL))
        ledger.merge(of_month, added, load=month.isoformat())


def ledger_delta_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the journal into a new ledger table, one month of entry after the other.

    Returns what each load did: its documents and changed balances per company and
    year, and the balances that the ledger held there afterwards.
    """
    folder = run_folder(spark, "ledger_delta_load")
    changes = monthly_changes(ledger_journal(tables(spark, data_dir), header_cols=("period", "entered_at")))
    changes.write.partitionBy("load_month").parquet(f"{folder}/changes")
    changes = spark.read.schema(changes.schema).parquet(f"{folder}/changes")
    ledger = balance_store(spark, f"{folder}/ledger")
    load_months(changes, ledger)

    loads = ledger.manifest().loads
    if not loads:
        return spark.createDataFrame([], LOAD_SCHEMA)
    held = ledger.written().groupBy("write", *COMPANY_YEAR).agg(F.count(F.lit(1)).alias("balances"))
    months = spark.createDataFrame([(write, month) for month, write in loads.items()], "write string, load_month string")
    held = held.join(F.broadcast(months), "write").withColumn("load_month", F.col("load_month").cast("date"))
    done = changes.groupBy("load_month", *COMPANY_YEAR).agg(
        F.sum("documents").alias("documents"), F.count(F.lit(1)).alias("changed")
    )
    return done.join(held, ["load_month", *COMPANY_YEAR]).select(
        "load_month", *COMPANY_YEAR, "documents", "changed", "balances"
    )


LOAD_SCHEMA = "load_month date, company string, fiscal_year int, documents bigint, changed bigint, balances bigint"

LEDGER_DELTA_LOAD_SQL = f"""
WITH j AS (
  SELECT *, date_trunc('month', entered_at)::DATE AS load_month FROM ({JOURNAL_SQL}) WHERE dc IN ('S', 'H')
),
l AS (
  SELECT load_month, company, fiscal_year, count(DISTINCT doc_no) AS documents, count(DISTINCT (account, period)) AS changed
  FROM j GROUP BY ALL
),
f AS (SELECT company, fiscal_year, account, period, min(load_month) AS first_month FROM j GROUP BY ALL)
SELECT l.*, (SELECT count(*) FROM f WHERE f.company = l.company AND f.fiscal_year = l.fiscal_year
             AND f.first_month <= l.load_month) AS balances
FROM l
"""
