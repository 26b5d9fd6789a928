"""Alert limits that follow each account's usual amounts.

The amounts of every company, account and month are summed up in a quantile sketch.
Sketches can be merged, so the limit over any span of months comes from the stored
monthly ones without reading the lines again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCOUNT = ["company", "account"]
#: Size of the sketches; ranks are then off by about 0.1 per cent at most.
SKETCH_SIZE = 4000


def _months(column: str):
    return 12 * F.year(column) + F.month(column)


def monthly_sketches(journal: DataFrame) -> DataFrame:
    """``company, account, month, lines, sketch`` from lines with a ``posting_date``, amounts in cents."""
    return (
        journal.groupBy(*ACCOUNT, F.trunc("posting_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.kll_sketch_agg_bigint((100 * F.col("amount")).cast("bigint"), F.lit(SKETCH_SIZE)).alias("sketch"),
        )
    )


def account_limits(sketches: DataFrame, months: int = 12, share: float = 0.99) -> DataFrame:
    """For each month the amount that ``share`` of the account's lines in the ``months`` before didn't exceed.

    The limit is one of these amounts. It is null for accounts without earlier lines.
    """
    before = Window.partitionBy(*ACCOUNT).orderBy(_months("month")).rangeBetween(-months, -1)
    past = F.collect_list("sketch").over(before)
    merged = F.reduce(
        F.slice("past", 2, months), F.element_at("past", 1), F.kll_sketch_merge_bigint
    )
    cents = F.when(F.size("past") > 0, F.kll_sketch_get_quantile_bigint(merged, F.lit(share)))
    return sketches.select(
        *ACCOUNT, "month", "lines", F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("past_lines"), past.alias("past")
    ).select(
        *ACCOUNT, "month", "lines", "past_lines", (cents.cast("decimal(20,0)") / 100).cast("decimal(18,2)").alias("alert_limit")
    )


def lines_above(journal: DataFrame, limits: DataFrame) -> DataFrame:
    """Lines whose amount exceeds the limit of their account and month.

    ``limits`` must be a stored table: computed again, large sketches give slightly other limits.
    The limits are few, and busy accounts make this join uneven: adaptive execution
    broadcasts the limits or splits the busy ones.
    """
    month = F.trunc("posting_date", "month")
    return journal.withColumn("month", month).join(
        limits.select(*ACCOUNT, "month", "alert_limit"), [*ACCOUNT, "month"]
    ).where(F.col("amount") > F.col("alert_limit"))


def alerts_per_month(limits: DataFrame, alerts: DataFrame) -> DataFrame:
    """The limits with the number of lines above each."""
    counts = alerts.groupBy(*ACCOUNT, "month").agg(F.count(F.lit(1)).alias("alerts"))
    return limits.join(counts, [*ACCOUNT, "month"], "left").withColumn("alerts", F.coalesce("alerts", F.lit(0)))
