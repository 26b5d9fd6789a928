"""The chunked running sum against a plain per-group loop.

One account holds most of the rows (a hot group), so the range partitioning
cuts it into several chunks and the offsets between chunks are exercised.
"""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal as D

from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.operators.analysis import running_sum

SCHEMA = T.StructType(
    [
        T.StructField("company", T.StringType()),
        T.StructField("account", T.StringType()),
        T.StructField("posting_date", T.DateType()),
        T.StructField("doc_no", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("amount", T.DecimalType(28, 2)),
    ]
)


def _rows():
    rng = random.Random(7)
    rows = []
    day0 = dt.date(2025, 4, 1)
    for i in range(3000):
        # Nine rows in ten go to one account; the rest spread over a few.
        account = "100100" if rng.random() < 0.9 else rng.choice(["100000", "100200", "200000"])
        company = "KC01" if account == "100100" or rng.random() < 0.5 else "KC02"
        # Many rows share a day, so the order inside a day matters.
        day = day0 + dt.timedelta(days=rng.randrange(5))
        amount = D(rng.randrange(-100_000, 100_000)) / 100
        rows.append((company, account, day, f"D{rng.randrange(400):05d}", i, amount))
    # Odd rows: a zero amount and a negative amount on the first day.
    rows.append(("KC01", "100100", day0, "D00000", 90_001, D("0.00")))
    rows.append(("KC01", "100100", day0, "D00000", 90_002, D("-0.01")))
    return rows


def _brute_force(rows):
    ordered = sorted(rows, key=lambda r: (r[0], r[1], r[2], r[3], r[4]))
    running = defaultdict(lambda: D("0"))
    out = {}
    for company, account, day, doc, line, amount in ordered:
        running[(company, account)] += amount
        out[(company, account, doc, line)] = running[(company, account)]
    return out


def test_running_sum_matches_loop_across_chunks(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = running_sum(df, ["company", "account"], ["posting_date", "doc_no", "line_no"], "amount", "balance")
    # The hot account is cut into more than one chunk.
    chunks = (
        df.repartitionByRange(8, "company", "account", "posting_date", "doc_no", "line_no")
        .where(F.col("account") == "100100")
        .select(F.spark_partition_id().alias("p"))
        .distinct()
        .count()
    )
    assert chunks > 1
    result = {(r.company, r.account, r.doc_no, r.line_no): r.balance for r in got.collect()}
    assert len(result) == len(rows)
    assert result == _brute_force(rows)


def test_running_sum_single_row_group(spark):
    rows = [("KC01", "100000", dt.date(2025, 4, 1), "D1", 1, D("5.00"))]
    got = running_sum(
        spark.createDataFrame(rows, SCHEMA), ["company", "account"], ["posting_date", "doc_no", "line_no"], "amount", "balance"
    ).collect()
    assert [r.balance for r in got] == [D("5.00")]
