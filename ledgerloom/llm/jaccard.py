"""Exact Jaccard join of documents on their word shingles, given as groups of linked documents.

Documents with equal shingle sets count as one set. A set's shingles are put in
one global order, rare ones first; two similar enough sets then share one of
their first few shingles. These first shingles form the index: a list of sets
per shingle. Most lists hold a single set and are dropped at once.

* Lists are read in blocks of sets of like size. From the first shingle that two
  sets have in common they share at most the smaller rest of the two, and of each
  class of shingles at most the smaller count. Pairs that can't reach the threshold
  by these bounds are skipped.
* Each list has a leader, the set with the fewest shingles of its own. All sets
  are compared with the leader first. Sets that link with it have answered for
  one another: they are in one group, and no pair among them is looked at again.
  Only pairs of sets from different groups remain, and these are compared too.

So a group of near copies costs about one comparison per copy, not one per pair,
and no link between different texts is lost.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.components import connected_components
from ledgerloom.llm.membership import split_by_keys
from ledgerloom.llm.shingles import mix, shingle_sets
from ledgerloom.llm.storage import saved, scratch

#: Shingle frequencies are counted in 2**20 cells, whatever the size of the corpus: 4 MB to broadcast.
CELL_BITS = 20
_CELL_SHIFT = np.uint64(64 - CELL_BITS)
_BLOCK_CELLS = 1 << 16
#: Shingles are also counted in this many classes; two sets share at most the smaller count of each.
#: A count is one byte, so counts from 255 on are equal.
CLASSES = 32
_PACKED = CLASSES // 8


def _set_id(shingles: np.ndarray) -> int:
    """Identity of a shingle set: a hash that doesn't depend on order."""
    return int(mix(np.atleast_1d(np.sum(mix(shingles ^ np.uint64(len(shingles)))))).view(np.int64)[0])


def _scan(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows of documents (id, size and identity of the set), then the task's shingle counts in blocks of cells."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << CELL_BITS, np.uint32)
        seen: set[int] = set()
        for batch in batches:
            sizes, ids = [], []
            for shingles in shingle_sets(batch.column(1), width):
                sizes.append(len(shingles))
                ids.append(_set_id(shingles))
                if ids[-1] not in seen:
                    seen.add(ids[-1])
                    np.add.at(counts, (shingles >> _CELL_SHIFT).astype(np.int64), np.uint32(1))
            none = pa.nulls(len(ids))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                 none.cast(pa.int32()), none.cast(pa.binary())],
                ["doc_id", "n_shingles", "set_id", "block", "counts"],
            )
        if counts.any():
            blocks = counts.reshape(-1, _BLOCK_CELLS)
            none = pa.nulls(len(blocks), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [none, none, none, pa.array(range(len(blocks)), pa.int32()),
                 pa.array([b.tobytes() for b in blocks], pa.binary())],
                ["doc_id", "n_shingles", "set_id", "block", "counts"],
            )

    return run


def _add_counts(table: pa.Table) -> pa.Table:
    total = np.zeros(_BLOCK_CELLS, np.uint64)
    for counts in table.column("counts"):
        total += np.frombuffer(counts.as_buffer(), np.uint32)
    clipped = np.minimum(total, np.uint64(0xFFFFFFFF)).astype(np.uint32)
    return pa.table({"block": table.column("block")[:1], "counts": pa.array([clipped.tobytes()], pa.binary())})


def _frequencies(counts: DataFrame) -> np.ndarray:
    """Counts of all cells; always 2**20 numbers."""
    cells = np.zeros(1 << CELL_BITS, np.uint32)
    for row in counts.groupBy("block").applyInArrow(_add_counts, "block int, counts binary").toLocalIterator():
        cells[row.block * _BLOCK_CELLS : (row.block + 1) * _BLOCK_CELLS] = np.frombuffer(row.counts, np.uint32)
    return cells


def _index(width: int, percent: int, frequencies) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Index entries ``(shingle, set_id, place)`` of each set's first shingles, and per set a row with its size and classes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = frequencies.value
        seen: set[int] = set()
        for batch in batches:
            first, owners, sizes, classes, repeats = [], [], [], [], []
            for shingles in shingle_sets(batch.column(0), width):
                n = len(shingles)
                set_id = _set_id(shingles)
                if not n or set_id in seen:
                    continue
                seen.add(set_id)
                order = np.argsort(cells[(shingles >> _CELL_SHIFT).astype(np.int64)], kind="stable")
                indexed = n - (percent * n + 99) // 100 + 1
                first.append(shingles[order[:indexed]])
                owners.append(set_id)
                sizes.append(n)
                repeats.append(indexed)
                counts = np.bincount((shingles % np.uint64(CLASSES)).astype(np.int64), minlength=CLASSES)
                classes.append(np.minimum(counts, 255).astype(np.uint8).view("<i8"))
            if not owners:
                continue
            entries = np.concatenate(first).view(np.int64)
            ids = np.array(owners, np.int64)
            n_sets, n_entries = len(owners), len(entries)
            places = np.concatenate([np.arange(n) for n in repeats])
            counts = pa.ListArray.from_arrays(
                pa.array(np.arange(0, (n_sets + 1) * _PACKED, _PACKED), pa.int32()),
                pa.array(np.concatenate(classes), pa.int64()),
            )
            names = ["shingle", "set_id", "place", "size", "classes"]
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(n_sets, pa.int64()), pa.array(ids), pa.nulls(n_sets, pa.int32()), pa.array(sizes, pa.int64()),
                 counts],
                names,
            )
            yield pa.RecordBatch.from_arrays(
                [pa.array(entries), pa.array(np.repeat(ids, repeats)), pa.array(places, pa.int32()),
                 pa.nulls(n_entries, pa.int64()), pa.nulls(n_entries, pa.list_(pa.int64()))],
                names,
            )

    return run


def _whole_sets(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for shingles in shingle_sets(batch.column(0), width):
                set_id = _set_id(shingles)
                if len(shingles) and set_id not in seen:
                    seen.add(set_id)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([set_id], pa.int64()), pa.array([shingles.view(np.int64)], pa.list_(pa.int64()))],
                        ["set_id", "shingles"],
                    )

    return run


def _similar(shared: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    return 100 * shared >= percent * (size_a + size_b - shared)


def _similar_classes(percent: int) -> Column:
    """Whether the sets ``l`` and ``r`` can be similar by their counts in each class."""

    def count(side: str, number: int) -> Column:
        return F.shiftrightunsigned(f"{side}.c{number // 8}", 8 * (number % 8)).bitwiseAND(F.lit(255))

    shared = sum(F.least(count("l", i), count("r", i)) for i in range(CLASSES))
    # In two large sets the counts may be higher than a byte tells.
    large = (F.col("l.size") > 255 * CLASSES) & (F.col("r.size") > 255 * CLASSES)
    return large | _similar(shared, F.col("l.size"), F.col("r.size"), percent)


def linked_documents(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """Per document its number of distinct shingles and the smallest document reachable by links.

    Words end at ASCII white space and A-Z count as a-z. A text's set holds its
    distinct runs of ``width`` words; with fewer words, the whole text as one; a
    null or empty text or one of white space has an empty set and no links. Two documents link when
    their sets share at least ``percent`` per cent of their union.

    Returns ``doc_id, n_shingles, component_id``, one row for every input row;
    other columns are ignored. Rows that repeat a ``doc_id`` each have their own
    set and row. A row without an id takes part in the links but can't name a
    group; its component is null if no row with an id is in its group.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    scanned = saved(
        texts.mapInArrow(
            _scan(width), "doc_id long, n_shingles long, set_id long, block int, counts binary"
        ),
        "jaccard",
    )
    rows = scanned.where("block is null").select("doc_id", "n_shingles", "set_id")
    spark = texts.sparkSession
    frequencies = spark.sparkContext.broadcast(_frequencies(scanned.where("block is not null")))
    with scratch(spark) as keep:
        groups = keep(_groups(texts, rows, frequencies, width, percent), "jaccard")
    rows = rows.join(groups.toDF("set_id", "group"), "set_id", "left").withColumn(
        "group", F.coalesce("group", "set_id")
    )
    names = rows.where("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("first_id"))
    return rows.join(names, "group", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("first_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def _index_tables(texts: DataFrame, frequencies, width: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """The index entries of shingles that several sets index, with their sets' sizes, and the sets that have such entries."""
    spark = texts.sparkSession
    with scratch(spark) as keep:
        index = saved(
            texts.select("text").mapInArrow(
                _index(width, percent, frequencies), "shingle long, set_id long, place int, size long, classes array<long>"
            ),
            "jaccard",
        )
        entries = index.where("shingle is not null").select("shingle", "set_id", "place")
        # The index is the largest table here; a window shuffles it once, an aggregate joined to it twice.
        of_shingle = Window.partitionBy("shingle")
        several = F.min("set_id").over(of_shingle) < F.max("set_id").over(of_shingle)
        shared = saved(
            entries.withColumn("several", several).where("several").select(entries.columns).distinct(), "jaccard"
        )
        sizes = index.where("shingle is null").groupBy("set_id").agg(
            F.max("size").alias("size"), F.max("classes").alias("classes")
        )
        indexed = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1
        sets = keep(
            shared.groupBy("set_id").agg(F.count("*").alias("n_shared")).join(sizes, "set_id").select(
                "set_id", "size", (indexed - F.col("n_shared")).alias("own"),
                *(F.col("classes")[i].alias(f"c{i}") for i in range(_PACKED)),
            ),
            "jaccard",
        )
        postings = keep(shared.join(sets.select("set_id", "size", "own"), "set_id"), "jaccard")
    return postings, sets


def _groups(texts: DataFrame, rows: DataFrame, frequencies, width: int, percent: int) -> DataFrame:
    """Groups ``(node, component)`` of linked shingle sets, for the sets that have links."""
    spark = texts.sparkSession
    postings, sets = _index_tables(texts, frequencies, width, percent)

    leaders = postings.groupBy("shingle").agg(
        F.min(F.struct("own", F.xxhash64("set_id", "shingle").alias("tie"), "set_id", "size", "place")).alias("leader")
    )
    # The listed shingle needn't be the first that the two share, so those before it count as well.
    most = F.least("place", "leader.place") + F.least(
        F.col("size") - F.col("place"), F.col("leader.size") - F.col("leader.place")
    )
    led = (
        postings.join(leaders, "shingle")
        .where("set_id <> leader.set_id")
        .where(_similar(most, F.col("size"), F.col("leader.size"), percent))
        .select(F.least("set_id", "leader.set_id").alias("a"), F.greatest("set_id", "leader.set_id").alias("b"))
        .distinct()
    )
    led = (
        led.join(sets.alias("l"), F.col("a") == F.col("l.set_id"))
        .join(sets.alias("r"), F.col("b") == F.col("r.set_id"))
        .where(_similar_classes(percent))
        .select("a", "b")
    )
    with scratch(spark) as keep:
        links = keep(_verified(texts, rows, led, width, percent), "jaccard")
    with scratch(spark) as keep:
        groups = keep(connected_components(links), "jaccard")

    grouped = postings.join(groups.toDF("set_id", "group"), "set_id", "left").withColumn(
        "group", F.coalesce("group", "set_id")
    )
    mixed = grouped.groupBy("shingle").agg(
        F.min("group").alias("low"), F.max("group").alias("high"),
        F.min(F.struct("own", F.xxhash64("set_id", "shingle").alias("tie"), "group")).getField("group").alias("main"),
    )
    # A block holds a list's sets of like size: the sizes of two similar sets lie in one block or in neighbouring ones.
    step = math.log(100 / percent) * 1.001 if percent < 100 else 1e-9
    open_lists = saved(
        grouped.select("shingle", "set_id", "place", "group")
        .join(mixed.where("low < high").select("shingle", "main"), "shingle")
        .join(sets.drop("own"), "set_id")
        .withColumn("block", F.floor(F.log("size") / step)),
        "jaccard",
    )
    # Every set outside the leader's group meets the whole list; the sets inside it never meet one another.
    outside = open_lists.where("group <> main").withColumn(
        "block", F.explode(F.array(F.col("block") - 1, F.col("block"), F.col("block") + 1))
    ).alias("l")
    whole = open_lists.alias("r")
    # Two similar sets meet in the list of the first shingle that they share: there, only what follows it counts.
    rest = F.least(F.col("l.size") - F.col("l.place"), F.col("r.size") - F.col("r.place"))
    across = (
        outside.join(
            whole,
            (F.col("l.shingle") == F.col("r.shingle"))
            & (F.col("l.block") == F.col("r.block"))
            & (F.col("l.group") != F.col("r.group"))
            & ((F.col("r.group") == F.col("r.main")) | (F.col("l.set_id") < F.col("r.set_id")))
            & _similar(rest, F.col("l.size"), F.col("r.size"), percent)
            & _similar_classes(percent),
        )
        .select(F.least("l.set_id", "r.set_id").alias("a"), F.greatest("l.set_id", "r.set_id").alias("b"))
        .distinct()
    )
    with scratch(spark) as keep:
        more = keep(_verified(texts, rows, across, width, percent), "jaccard")
    return connected_components(links.unionAll(more))


def _verified(texts: DataFrame, rows: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the pairs ``(a, b)`` whose whole shingle sets are similar enough."""
    pairs = saved(pairs, "jaccard")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    # The first document with an id stands for its set; documents without one are all read.
    holders = rows.join(wanted, "set_id").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    # Texts and whole sets are wide: only the texts that are likely wanted are shuffled.
    holders = holders.where("doc_id is not null").select("doc_id")
    _, likely = split_by_keys(texts.where("doc_id is not null"), holders, "doc_id")
    named = likely.join(holders, "doc_id", "left_semi")
    unnamed = texts.where("doc_id is null")
    sets = saved(
        named.select("text").unionAll(unnamed.select("text")).mapInArrow(
            _whole_sets(width), "set_id long, shingles array<long>"
        ),
        "jaccard",
    )
    # Only where ids repeat or are missing can a set be there twice.
    if not sets.groupBy("set_id").count().where("count > 1").isEmpty():
        sets = saved(sets.dropDuplicates(["set_id"]), "jaccard")
    shared = F.size(F.array_intersect("x", "y"))
    return (
        pairs.join(sets.toDF("a", "x"), "a")
        .join(sets.toDF("b", "y"), "b")
        .where(_similar(shared, F.size("x"), F.size("y"), percent))
        .select("a", "b")
    )
