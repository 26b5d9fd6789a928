"""Loading table extracts that other systems deliver as CSV text."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans.common import write_table
from ledgerloom.sources import schemas
from ledgerloom.sources.tables import LedgerTables

#: The money column by which a load is compared with its source.
AMOUNTS = {"journal_lines": "amount", "open_items": "amount_local"}


def load_extracts(spark: SparkSession, extract_dir: str, names: Sequence[str], out_dir: str) -> DataFrame:
    """Load ``<name>.csv`` of ``extract_dir`` with the declared types into Parquet tables in ``out_dir``.

    A value that doesn't fit its type stops the load. Returns per table and company
    what was stored, to be compared with the sender's control totals: rows, values
    that aren't null, and the sum of the table's money column.
    """
    extracts = LedgerTables(spark, extract_dir, "csv")
    totals = []
    for name in names:
        path = posixpath.join(out_dir, name)
        write_table(extracts.table(name), path)
        stored = spark.read.schema(schemas.TABLES[name]).parquet(path)
        filled = sum(F.count(F.col(column)) for column in stored.columns)
        amount = F.sum(AMOUNTS[name]) if name in AMOUNTS else F.lit(None)
        totals.append(
            stored.groupBy("company").agg(
                F.count("*").alias("row_count"), filled.alias("filled"), amount.cast("decimal(28,2)").alias("amount")
            ).select(F.lit(name).alias("dataset"), "company", "row_count", "filled", "amount")
        )
    return reduce(DataFrame.unionAll, totals)
