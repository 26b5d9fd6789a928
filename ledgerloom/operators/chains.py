"""Chains of reversals: a document that reverses another may be reversed itself."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.journal import DOC_KEY, distinct_headers

YEAR = ["company", "fiscal_year"]


def _origins(links: DataFrame) -> DataFrame:
    """Each reversing document's way to the end: ``target``, ``steps`` and whether it is ``done``.

    In every round each document skips to where its target has got, so ways of any
    length end after about log2(length) rounds. Those that never end have turned into
    circles; they stay undone after as many rounds as the longest way could need.
    """
    ways = links.select(*YEAR, "doc_no", F.col("reversal_of").alias("target"), F.lit(1).cast("long").alias("steps"), F.lit(False).alias("done"))
    ways = ways.checkpoint()
    longest, reached = ways.count(), 1
    while True:
        ahead = ways.select(
            *YEAR, F.col("doc_no").alias("target"), F.col("target").alias("next"), F.col("steps").alias("more"),
            F.col("done").alias("next_done"),
        )
        ways = ways.join(ahead, [*YEAR, "target"], "left").select(
            *YEAR, "doc_no",
            F.when(F.col("done") | F.col("next").isNull(), F.col("target")).otherwise(F.col("next")).alias("target"),
            F.when(F.col("done") | F.col("next").isNull(), F.col("steps")).otherwise(F.col("steps") + F.col("more")).alias("steps"),
            (F.col("done") | F.col("next").isNull() | F.col("next_done")).alias("done"),
        ).checkpoint()
        reached *= 2
        if reached > longest or ways.where("NOT done").isEmpty():
            return ways


def reversal_chains(headers: DataFrame) -> DataFrame:
    """Origin, distance and validity of every document that reverses another or is reversed.

    A document is in force unless one that is itself in force reverses it. This is settled
    from the last reversals backwards, all chains at once, so the rounds grow with the
    longest chain only. Documents on a way that never ends have a ``cycle`` and nothing else.
    """
    all_headers = distinct_headers(headers, ["reversal_of"])
    known = all_headers.select(*YEAR, F.col("doc_no").alias("reversal_of")).distinct()
    links = all_headers.where(F.col("reversal_of").isNotNull()).join(known, [*YEAR, "reversal_of"], "left_semi").checkpoint()
    ways = _origins(links)
    origins = (
        links.select(*YEAR, F.col("reversal_of").alias("doc_no")).distinct().join(links, DOC_KEY, "left_anti")
        .select(*DOC_KEY, F.col("doc_no").alias("target"), F.lit(0).cast("long").alias("steps"), F.lit(True).alias("done"))
    )
    places = ways.unionByName(origins)

    # Whatever nothing open reverses any more is settled in this round, and with it all that it reverses.
    open_links = links.join(ways.where("done"), DOC_KEY, "left_semi").select(*DOC_KEY, "reversal_of")
    waiting = places.where("done").select(*DOC_KEY).checkpoint()
    settled = None
    while not waiting.isEmpty():
        reversed_now = open_links.select(*YEAR, F.col("reversal_of").alias("doc_no")).distinct()
        valid = waiting.join(reversed_now, DOC_KEY, "left_anti").checkpoint()
        void = (
            open_links.join(valid, DOC_KEY, "left_semi").select(*YEAR, F.col("reversal_of").alias("doc_no")).distinct()
            .join(waiting, DOC_KEY, "left_semi").checkpoint()
        )
        now = valid.withColumn("in_force", F.lit(True)).unionByName(void.withColumn("in_force", F.lit(False)))
        settled = now if settled is None else settled.unionByName(now)
        done = now.select(*DOC_KEY)
        waiting = waiting.join(done, DOC_KEY, "left_anti").checkpoint()
        open_links = open_links.join(done, DOC_KEY, "left_anti").checkpoint()
    if settled is None:
        settled = waiting.withColumn("in_force", F.lit(True))
    return places.join(settled, DOC_KEY, "left").select(
        *DOC_KEY, F.when(F.col("done"), F.col("target")).alias("origin_doc"),
        F.when(F.col("done"), F.col("steps")).cast("int").alias("steps"), "in_force", (~F.col("done")).alias("cycle"),
    )
