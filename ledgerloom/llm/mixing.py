"""Mix overlapping sources to target weights with few repeated documents.

Documents are summed up by membership pattern, the set of sources that hold them.
A min-cost flow then sends words from patterns to sources: a word's first use is
free, its second costs one, its third more, so that nothing is repeated while
fresh text is left. At last each pattern's share becomes whole documents, drawn
in an order that depends on nothing but a seed and the document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.llm.storage import saved

#: The draw order is cut into this many parts; only the part in which a share ends is sorted.
PARTS = 4096


def capped_targets(sizes: Mapping[str | None, int], weights: Mapping[str | None, int], uses: int) -> dict:
    """Words wanted from each source: all words shared out by weight, none above ``uses`` times its size.

    What a capped source can't take goes to the others by weight, until none is above.
    """
    left, open_sources, targets = Fraction(sum(sizes.values())), set(sizes), {}
    while open_sources:
        total = sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if left * weights[s] > uses * sizes[s] * total}
        if not full:
            return targets | {s: left * weights[s] / total for s in open_sources}
        targets |= {s: Fraction(uses * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_sources -= full
    return targets


def cheapest_flow(patterns: Mapping[tuple, int], targets: Mapping[str | None, int], uses: int) -> dict[tuple, int]:
    """Words that each pattern gives in all, by successive cheapest paths.

    Each pattern offers its words ``uses`` times; use ``i`` costs ``i * i``. Sources
    take up to their target. A path may take words from a source that has them and
    refill it from another pattern, which is what makes the whole flow cheapest.
    """
    given = dict.fromkeys(patterns, 0)
    sent: dict[tuple, dict] = {p: {} for p in patterns}
    open_targets = dict(targets)
    holders: dict = {}
    for pattern in patterns:
        for source in pattern:
            holders.setdefault(source, []).append(pattern)
    while True:
        # Cheapest way to each pattern's next free words, then on through sources that could be refilled.
        starts = sorted((given[p] // patterns[p], i, p) for i, p in enumerate(patterns) if given[p] < uses * patterns[p])
        came_from: dict[tuple, tuple | None] = {}
        path = None
        for _, _, first in starts:
            if first in came_from:
                continue
            came_from[first] = None
            queue = [first]
            for pattern in queue:
                wanting = [s for s in pattern if open_targets.get(s, 0) > 0]
                if wanting:
                    path = [(pattern, wanting[0])]
                    break
                for source in pattern:
                    for other in holders[source]:
                        if other not in came_from and sent[other].get(source, 0) > 0:
                            came_from[other] = (pattern, source)
                            queue.append(other)
            if path:
                break
        if not path:
            return given
        pattern = path[0][0]
        while came_from[pattern]:
            path.append(came_from[pattern])
            pattern = came_from[pattern][0]
        room = patterns[pattern] - given[pattern] % patterns[pattern]
        amount = min([room, open_targets[path[0][1]],
                      *(sent[taker][source] for (taker, _), (_, source) in zip(path, path[1:]))])
        given[pattern] += amount
        open_targets[path[0][1]] -= amount
        for giver, source in path:
            sent[giver][source] = sent[giver].get(source, 0) + amount
        for (taker, _), (_, source) in zip(path, path[1:]):
            sent[taker][source] -= amount


def mixed(
    documents: DataFrame,
    sources_col: str = "sources",
    size_col: str = "size",
    weights: Sequence[int] = (1, 2, 3),
    uses: int = 3,
    seed: int = 0,
    key_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add ``times``, how often the mix takes each document, and ``target``, the words wanted from its first source.

    ``sources_col`` is an array: all sources that hold the document (it may hold
    null). ``size_col`` is its number of words. Sources in code-point order, null
    last, have the given weights in turn; together they ask for as many words as
    there are. A document is taken whole, 0 to ``uses`` times, and reruns agree.
    Which of several rows with the same key is drawn first is not defined. Sources and patterns of sources must fit on the driver,
    documents need not. A document without sources is never taken; its target is null.
    """
    # Internal names can't clash with columns of the input, which travel in a struct.
    rows = documents.select(
        F.struct("*").alias("document"),
        F.array_sort(F.array_distinct(F.coalesce(F.col(sources_col), F.array().cast("array<string>")))).alias("pattern"),
        F.coalesce(F.col(size_col), F.lit(0)).cast("long").alias("words"),
        F.xxhash64(F.lit(seed), *key_cols).alias("draw"),
    )
    part = F.pmod("draw", F.lit(PARTS)).cast("int")
    sums = saved(rows.groupBy("pattern", part.alias("part")).agg(F.sum("words").alias("words")), "mixing")
    patterns = {tuple(r.pattern): r.words for r in sums.groupBy("pattern").agg(F.sum("words").alias("words")).collect()}
    order = sorted({s for p in patterns for s in p}, key=lambda s: (s is None, s or ""))
    # A document in several sources counts for the first when sizes are shared out.
    sizes = dict.fromkeys(order, 0)
    for pattern, words in patterns.items():
        for source in pattern[:1]:
            sizes[source] += words
    targets = capped_targets(sizes, {s: weights[i % len(weights)] for i, s in enumerate(order)}, uses)
    flow = cheapest_flow(
        {p: w for p, w in patterns.items() if p and w}, {s: round(t) for s, t in targets.items()}, uses
    )
    spark = documents.sparkSession
    shares = spark.createDataFrame(
        [
            (list(p), flow.get(p, 0) // w if w else 0, flow.get(p, 0) % w if w else 0,
             float(targets[p[0]]) if p else None)
            for p, w in patterns.items()
        ],
        "pattern array<string>, whole long, rest long, target double",
    )
    # The part in which each pattern's last words lie, and what the parts before it hold.
    before = F.sum("words").over(Window.partitionBy("pattern").orderBy("part")) - F.col("words")
    last = (
        sums.withColumn("before", before).join(shares, "pattern")
        .where("before <= rest")
        .groupBy("pattern", "whole", "rest", "target")
        .agg(F.max(F.struct("part", "before")).alias("last"))
        .select("pattern", "whole", "rest", "target", "last.*")
    )
    dealt = rows.withColumn("own_part", part).join(F.broadcast(last), "pattern")
    upto = F.sum("words").over(
        Window.partitionBy("pattern").orderBy("draw").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sure = dealt.where("own_part <> part").withColumn("more", F.col("own_part") < F.col("part"))
    border = dealt.where("own_part = part").withColumn("more", upto + F.col("before") <= F.col("rest"))
    columns = ["document", "pattern", "words", "draw", "whole", "rest", "target", "more"]
    drawn = saved(
        sure.select(columns).unionAll(border.select(columns)).withColumn("row", F.monotonically_increasing_id()), "mixing"
    )
    # The share ends inside a document: of those not drawn, the one whose size fits the gap best fills it.
    gaps = drawn.groupBy("pattern").agg((F.max("rest") - F.sum(F.when(F.col("more"), F.col("words")).otherwise(0))).alias("gap"))
    fit = F.abs(F.col("words") - F.col("gap"))
    fillers = (
        drawn.where("NOT more").join(F.broadcast(gaps), "pattern").where(fit < F.col("gap"))
        .groupBy("pattern").agg(F.min(F.struct(fit.alias("fit"), "draw", "row")).getField("row").alias("filler"))
    )
    extra = F.col("more") | F.coalesce(F.col("row") == F.col("filler"), F.lit(False))
    return drawn.join(F.broadcast(fillers), "pattern", "left").select(
        "document.*", "target", F.least(F.col("whole") + extra.cast("long"), F.lit(uses)).alias("times")
    )
