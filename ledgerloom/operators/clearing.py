"""Clearing of open items against each other: a partner's oldest items, and the two sides of intercompany business."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import signed, sum_total, total, valid_dc
from ledgerloom.operators import dimensions as dims
from ledgerloom.operators.analysis import running_sum
from ledgerloom.operators.journal import DOC_KEY

PARTNER = ["company", "partner_type", "partner"]
ITEM = ["fiscal_year", "doc_no", "line_no"]
#: Where the endless item ends that takes what the other side leaves open; no sum of amounts gets there.
ENDLESS = "99999999999999999999999999.99"


def following(df: DataFrame, group: list[str], order: list[str], values: dict[str, Column]) -> DataFrame:
    """Add for each name in ``values`` the first non-null value at or after the row within its ``group``, in ``order``.

    Rows are cut into ordered chunks, so a group of any size spreads over many tasks.
    What a chunk can't see comes from the first values of the later chunks. Only the
    group at a chunk's edge goes on in another one, so that table has fewer rows than
    there are chunks and is broadcast.
    """
    chunks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(chunks, *group, *order).withColumn("_chunk", F.spark_partition_id()).checkpoint(eager=True)
    )
    ahead = Window.partitionBy("_chunk", *group).orderBy(*order).rowsBetween(0, Window.unboundedFollowing)
    later = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(1, Window.unboundedFollowing)
    heads = ranged.groupBy(*group, "_chunk").agg(
        *[F.min_by(value, F.when(value.isNotNull(), F.struct(*order))).alias(name) for name, value in values.items()]
    )
    rest = heads.select(
        *group, "_chunk", F.count(F.lit(1)).over(later).alias("_more"),
        *[F.first(name, ignorenulls=True).over(later).alias(f"_{name}") for name in values],
    ).where("_more > 0")
    inside = ranged.select("*", *[F.first(value, ignorenulls=True).over(ahead).alias(name) for name, value in values.items()])
    joined = inside.join(F.broadcast(rest), [*group, "_chunk"], "left")
    return joined.withColumns({name: F.coalesce(name, f"_{name}") for name in values}).drop(
        "_chunk", "_more", *[f"_{name}" for name in values]
    )


def partner_items(journal: DataFrame) -> DataFrame:
    """Customer and vendor lines with an amount, as debits (``side`` 1) and credits (-1) of positive size."""
    value = signed()
    return (
        journal.where(F.col("partner_type").isin("D", "K") & F.col("partner").isNotNull() & valid_dc() & (value != 0))
        .select(*PARTNER, "posting_date", *ITEM, F.signum(value).cast("int").alias("side"), total(F.abs(value)).alias("size"))
    )


def settle_oldest_first(items: DataFrame) -> DataFrame:
    """Settle each partner's debits with its credits, oldest first, and list what stays open.

    Each side's items lie one after another on a line of running totals. Where a debit
    and a credit overlap on it, they settle each other. The shorter side ends in an
    endless item without a name, which takes what stays open. So every item's end
    meets exactly one item of the other side, and no item is compared with others.
    """
    placed = running_sum(items, [*PARTNER, "side"], ["posting_date", *ITEM], "size", "end")
    placed = placed.select(
        *PARTNER, "side", F.struct(*ITEM).alias("item"),
        total(F.col("end") - F.col("size")).alias("start"), total(F.col("end")).alias("end"),
    )
    sums = items.groupBy(*PARTNER).agg(
        *[sum_total(F.when(F.col("side") == side, F.col("size"))).alias(name) for side, name in ((1, "debits"), (-1, "credits"))]
    )
    endless = sums.select(
        *PARTNER,
        F.inline(F.array(*[
            F.struct(
                F.lit(side).alias("side"), F.lit(None).cast(placed.schema["item"].dataType).alias("item"),
                F.col(name).alias("start"), F.lit(ENDLESS).cast("decimal(28,2)").alias("end"),
            )
            for side, name in ((1, "debits"), (-1, "credits"))
        ])),
    )
    here = F.struct("item", "start", "end")
    met = following(
        placed.unionByName(endless), PARTNER, ["end", "side"],
        {"debit": F.when(F.col("side") == 1, here), "credit": F.when(F.col("side") == -1, here)},
    )
    amount = F.least("debit.end", "credit.end") - F.greatest("debit.start", "credit.start")
    named = F.col("debit.item").isNotNull() | F.col("credit.item").isNotNull()
    sides = [
        F.col(f"{side}.item.{column}").alias(f"{side}_{name}")
        for side in ("debit", "credit") for column, name in zip(ITEM, ("year", "doc", "line"))
    ]
    return met.where(named & (amount > 0)).select(*PARTNER, *sides, total(amount).alias("amount"))


ENTRY_ORDER = ["seller_year", "seller_doc", "buyer_year", "buyer_doc"]


def intercompany_entries(journal: DataFrame, companies: DataFrame, accounts: DataFrame) -> DataFrame:
    """Receivables and payables between companies per document and trading partner, as ``seller``, ``buyer`` and ``size``.

    Lines count as in ``reconcile.intercompany_match``. A sum of zero is no entry.
    """
    partners = dims.company_settings(companies).select(F.col("company").alias("trading_partner"))
    lines = journal.where(valid_dc() & (F.col("trading_partner") != F.col("company")))
    lines = dims.in_listed_accounts(lines, companies, accounts, F.col("account_type").isin("D", "K")).join(
        partners, "trading_partner", "left_semi"
    )
    entries = lines.groupBy(*DOC_KEY, "trading_partner", "posting_date").agg(F.sum(signed()).alias("value"))
    receivable = F.col("value") > 0
    return entries.where("value <> 0").select(
        receivable.alias("receivable"),
        F.when(receivable, F.col("company")).otherwise(F.col("trading_partner")).alias("seller"),
        F.when(receivable, F.col("trading_partner")).otherwise(F.col("company")).alias("buyer"),
        F.col("fiscal_year").alias("year"), F.col("doc_no").alias("doc"),
        F.col("posting_date").alias("day"), total(F.abs("value")).alias("size"),
    )


def _side(entries: DataFrame, side: str) -> DataFrame:
    """One side's entries with their columns named after it."""
    named = {"year": f"{side}_year", "doc": f"{side}_doc", "day": f"{side}_day", "size": f"{side}_amount"}
    return entries.where(F.col("receivable") == (side == "seller")).drop("receivable").withColumnsRenamed(named)


def _taken(candidates: DataFrame) -> DataFrame:
    """Pairs in order of ``rank``, each entry once.

    In every round all pairs are taken that rank first for both of their entries, as no
    earlier pair can use either. What remains without a used entry goes into the next round.
    """
    sides = [["seller", "buyer", f"{side}_year", f"{side}_doc"] for side in ("seller", "buyer")]
    left, taken = candidates.checkpoint(), None
    while not left.isEmpty():
        best = left
        for number, side in enumerate(sides):
            best = best.join(left.groupBy(*side).agg(F.min("rank").alias(f"first_{number}")), side)
        found = best.where("rank = first_0 AND rank = first_1").select(left.columns).checkpoint()
        taken = found if taken is None else taken.unionByName(found)
        for side in sides:
            left = left.join(found.select(*side), side, "left_anti")
        left = left.checkpoint()
    return candidates.limit(0) if taken is None else taken


def match_documents(entries: DataFrame, companies: DataFrame, days: int = 31, percent: int = 5) -> DataFrame:
    """Pair receivables with the partner's payables, closest amounts first, and list the rest alone.

    Only companies with the same currency pair. Amounts may differ by ``percent`` of the
    receivable and posting dates by ``days``. Equal amounts rank before all others, so
    they are matched first, by a join on the amount itself. Only what is left meets
    its neighbours in a second join, in bands of time and of relative size.
    """
    entries = entries.checkpoint()
    sellers, buyers = (
        _side(entries, side).join(dims.company_settings(companies, "currency").withColumnRenamed("company", side), side)
        for side in ("seller", "buyer")
    )
    apart = F.abs(F.datediff("seller_day", "buyer_day"))
    difference = F.abs(F.col("seller_amount") - F.col("buyer_amount"))
    rank = F.struct(difference.alias("difference"), apart.alias("days"), *ENTRY_ORDER).alias("rank")
    near = (apart <= days) & (100 * difference <= percent * F.col("seller_amount"))
    columns = ["seller", "buyer", *ENTRY_ORDER, "seller_amount", "buyer_amount"]

    equal = sellers.join(
        buyers.withColumn("seller_amount", F.col("buyer_amount")), ["seller", "buyer", "currency", "seller_amount"]
    ).where(near)
    exact = _taken(equal.select(*columns, rank))

    def rest(side: DataFrame, name: str, taken: DataFrame) -> DataFrame:
        key = ["seller", "buyer", f"{name}_year", f"{name}_doc"]
        return side.join(taken.select(*key), key, "left_anti")

    def bands(value: Column, width: float) -> Column:
        return F.floor(value / width)

    # A partner lies in the entry's own band or in one beside it.
    width = abs(math.log(1 - percent / 100)) if percent else 1.0
    time, size = F.unix_date("buyer_day"), F.ln(F.col("buyer_amount").cast("double"))
    beside = F.array(F.lit(-1), F.lit(0), F.lit(1))
    open_sellers = rest(sellers, "seller", exact).select(
        "*", bands(F.unix_date("seller_day"), days + 1).alias("time_band"),
        bands(F.ln(F.col("seller_amount").cast("double")), 1.01 * width).alias("size_band"),
    )
    open_buyers = (
        rest(buyers, "buyer", exact)
        .withColumn("time_band", F.explode(F.transform(beside, lambda step: bands(time, days + 1) + step)))
        .withColumn("size_band", F.explode(F.transform(beside, lambda step: bands(size, 1.01 * width) + step)))
    )
    close = open_sellers.join(open_buyers, ["seller", "buyer", "currency", "time_band", "size_band"]).where(near)
    taken = exact.unionByName(_taken(close.select(*columns, rank))).drop("rank")
    alone = [rest(side, name, taken) for side, name in ((sellers, "seller"), (buyers, "buyer"))]
    every = taken.unionByName(alone[0], allowMissingColumns=True).unionByName(alone[1], allowMissingColumns=True)
    return every.select(*columns, total(F.col("seller_amount") - F.col("buyer_amount")).alias("difference"))
