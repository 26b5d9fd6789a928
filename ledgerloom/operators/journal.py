"""The journal: distinct journal lines joined to their distinct headers.

Most ledger jobs start from the same relation: each journal line once, paired
with its document header on ``(company, fiscal_year, doc_no)``; lines without a
header drop out. Both inputs may hold exact repeated rows.

Plan shape. Both sides are hash-partitioned on the document key *before* the
de-duplication. A hash partitioning on the document key satisfies the
clustering that ``distinct`` needs (the key is a subset of the row) and the one
the join needs, so each side is shuffled exactly once. Documents hold at most a
few dozen lines, so the document key does not skew even when one company or
account holds a large share of all lines. The number of partitions follows the
size of the stored tables, so a task needs no more memory on a larger journal.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.sources.tables import stored_bytes

DOC_KEY = ["company", "fiscal_year", "doc_no"]
LINE_KEY = DOC_KEY + ["line_no"]

#: Stored bytes per partition. Rows take some thirty times as much memory while they are sorted and summed.
PARTITION_BYTES = 8 << 20


def document_partitions(*frames: DataFrame) -> int | None:
    """Number of partitions for tables that are joined by document; None for small ones.

    Small tables are left to adaptive execution, which gives each core a partition.
    """
    spark = frames[0].sparkSession
    needed = math.ceil(sum(stored_bytes(df) for df in frames) / PARTITION_BYTES)
    if needed <= spark.sparkContext.defaultParallelism:
        return None
    return max(needed, int(spark.conf.get("spark.sql.shuffle.partitions")))


def by_document(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """``df`` partitioned by document; ``partitions`` as for the tables it is joined with, by default for itself."""
    partitions = partitions or document_partitions(df)
    return df.repartition(partitions, *DOC_KEY) if partitions else df.repartition(*DOC_KEY)


def _projection(cols: Sequence[str], key: Sequence[str]) -> list[str]:
    out = list(key)
    out.extend(c for c in cols if c not in out)
    return out


def distinct_lines(
    lines: DataFrame, cols: Sequence[str] | None = None, partitions: int | None = None
) -> DataFrame:
    """Each journal line once, partitioned by document.

    ``cols`` prunes the line before de-duplication; the line key is always kept.
    A line is identified by its key and the only repeats are exact copies, so
    de-duplicating the pruned rows gives the same lines as a whole-row distinct
    while shuffling only the needed columns.
    """
    if cols is not None:
        lines = lines.select(*_projection(cols, LINE_KEY))
    return by_document(lines, partitions).distinct()


def distinct_headers(
    headers: DataFrame, cols: Sequence[str] | None = None, partitions: int | None = None
) -> DataFrame:
    """Each document header once, partitioned by document."""
    if cols is not None:
        headers = headers.select(*_projection(cols, DOC_KEY))
    return by_document(headers, partitions).distinct()


def journal(
    lines: DataFrame,
    headers: DataFrame,
    line_cols: Sequence[str] | None = None,
    header_cols: Sequence[str] | None = ("posting_date", "period"),
    how: str = "inner",
) -> DataFrame:
    """Distinct lines joined to distinct headers on the document key.

    ``line_cols`` and ``header_cols`` name the columns each side contributes
    besides the keys (``None`` keeps all). ``how='left'`` keeps lines without a
    header, with null header columns.
    """
    partitions = document_partitions(lines, headers)
    l = distinct_lines(lines, line_cols, partitions)
    h = distinct_headers(headers, header_cols, partitions)
    return l.join(h, DOC_KEY, how)
