"""Benchmark passages in documents, also reordered ones, by greedy string tiling.

Runs of a few words that a document shares with a test item are the seeds. From
them the longest common passages are found with a running Karp-Rabin hash, marked,
and left out of the next search, until no common passage of the least length is
left. The share of the item's words that lie in marked passages is its coverage:
it doesn't matter in which order the passages stand in the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.shingles import NO_LETTERS, RunningHash, shingle_hashes, word_hashes

#: Items are broadcast in blocks of at most about this many characters.
BLOCK_CHARACTERS = 8_000_000

SCHEMA = "doc_id long, item_id long, coverage double, n_passages int, first_word long"


@dataclass
class Items:
    """A block of test items with the index of their seeds."""

    ids: list[int | None]
    words: list[np.ndarray]
    seeds: np.ndarray
    owners: np.ndarray
    least: int

    @classmethod
    def of(cls, ids: list[int | None], texts: list[str | None], least: int) -> Items:
        words = list(word_hashes(pa.array(texts, pa.string()), NO_LETTERS))
        seeds = [np.unique(shingle_hashes(w, least)) for w in words]
        joined = np.concatenate([np.zeros(0, np.uint64), *seeds])
        owners = np.repeat(np.arange(len(words)), [len(s) for s in seeds])
        order = np.argsort(joined, kind="stable")
        return cls(ids, words, joined[order], owners[order], least)


class _FreeWords:
    """Words of a text that no passage has taken yet, with a running hash of their windows."""

    def __init__(self, words: np.ndarray) -> None:
        self.hashes = RunningHash(words)
        self.free = np.ones(len(words), bool)

    def take(self, start: int, width: int) -> None:
        self.free[start : start + width] = False

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the windows of ``width`` free words."""
        taken = np.zeros(len(self.free) + 1, np.int64)
        np.cumsum(~self.free, out=taken[1:])
        starts = np.flatnonzero(taken[width:] == taken[:-width])
        return starts, self.hashes.windows(starts, width)


def _shared(left: _FreeWords, right: _FreeWords, width: int) -> np.ndarray:
    """Which of the windows on the left are also on the right."""
    values, sought = left.windows(width)[1], np.sort(right.windows(width)[1])
    if not len(sought):
        return np.zeros(len(values), bool)
    return sought[np.minimum(np.searchsorted(sought, values), len(sought) - 1)] == values


def tiles(document: np.ndarray, item: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling of two word sequences: ``(start in document, start in item, words)``, longest first.

    Passages don't overlap in either sequence. Of equally long ones the first in the
    document is taken. Items shorter than ``least`` words match as a whole. A running
    hash finds the greatest length at which the free words have a window in common, so
    memory grows with the two lengths even where every word matches every other.
    """
    least = min(least, len(item))
    if not least or len(document) < least:
        return []
    left, right = _FreeWords(document), _FreeWords(item)
    found = []
    longest = min(len(document), len(item))
    while longest >= least and _shared(left, right, least).any():
        # A common window of some length holds common windows of all smaller ones.
        low, high = least, longest
        while low < high:
            middle = (low + high + 1) // 2
            if _shared(left, right, middle).any():
                low = middle
            else:
                high = middle - 1
        starts, values = left.windows(low)
        places: dict[int, list[int]] = {}
        for j, value in zip(*(x[::-1].tolist() for x in right.windows(low))):
            places.setdefault(value, []).append(j)
        common = _shared(left, right, low)
        unused = len(np.unique(values[common]))
        after = 0
        for i, value in zip(starts[common].tolist(), values[common].tolist()):
            if i < after or not places[value]:
                continue
            while places[value] and not right.free[places[value][-1] :][:low].all():
                places[value].pop()
            if places[value]:
                j = places[value].pop()
                left.take(i, low)
                right.take(j, low)
                found.append((i, j, low))
                after = i + low
            if not places[value]:
                unused -= 1
                if not unused:
                    break
        longest = low - 1
    return found


def find_items(words: np.ndarray, items: Items, threshold: float) -> list[tuple[int, float, int, int]]:
    """Items covered to at least ``threshold``: number in the block, coverage, passages, first word in the document."""
    found = []
    for width in {items.least, *(len(w) for w in items.words if len(w) < items.least)} - {0}:
        if len(words) < width:
            continue
        seeds = shingle_hashes(words, width)
        low = np.searchsorted(items.seeds, seeds, "left")
        hits = np.flatnonzero(items.seeds[np.minimum(low, len(items.seeds) - 1)] == seeds)
        if not len(hits):
            continue
        high = np.searchsorted(items.seeds, seeds[hits], "right")
        owners = np.concatenate([items.owners[a:b] for a, b in zip(low[hits], high)])
        at = np.repeat(hits, high - low[hits])
        for number in np.unique(owners).tolist():
            item = items.words[number]
            if min(len(item), items.least) != width:
                continue
            starts = np.unique(at[owners == number])
            # Passages cover only words of the item that lie under a matching seed, wherever it occurs in the item.
            matching = np.flatnonzero(np.isin(shingle_hashes(item, width), seeds[starts]))
            under = np.zeros(len(item), bool)
            for step in range(width):
                under[matching + step] = True
            if np.count_nonzero(under) < threshold * len(item):
                continue
            # Only the words under seeds can match; a word that occurs nowhere else keeps the parts between them apart.
            inside = np.zeros(len(words) + 1, bool)
            for step in range(width):
                inside[starts + step] = True
            kept = np.flatnonzero(inside)
            gaps = np.flatnonzero(np.diff(kept) > 1) + 1
            part = np.insert(words[kept], gaps, np.uint64(0))
            origin = np.insert(kept, gaps, -1)
            passages = tiles(part, item, width)
            coverage = sum(length for _, _, length in passages) / len(item)
            if coverage >= threshold:
                found.append((number, coverage, len(passages), int(min(origin[i] for i, _, _ in passages))))
    return sorted(found)


def leaked_items(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.5,
    least: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds to at least ``threshold`` of the item's words.

    Returns ``doc_id, item_id, coverage, n_passages, first_word``; documents without
    a leak have no row. Words are runs of letters, digits and characters outside
    ASCII, without regard to the case of A-Z. Common passages have ``least`` words
    or more; a shorter item must occur as a whole. Null and empty texts match
    nothing. Repeated documents and items each have their own rows, and other
    columns are ignored. A benchmark of any size is worked off in blocks that are
    small enough to broadcast.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    tests = benchmark.select(F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text"))
    characters = tests.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = characters // BLOCK_CHARACTERS + 1
    found = spark.createDataFrame([], SCHEMA)
    for block in range(blocks):
        rows = tests.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).where("text <> ''").collect()
        items = Items.of([r.item_id for r in rows], [r.text for r in rows], least)
        if len(items.seeds):
            found = found.unionAll(texts.mapInArrow(_search(spark.sparkContext.broadcast(items), threshold), SCHEMA))
    return found


def _search(shared, threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        for batch in batches:
            rows = []
            for place, words in enumerate(word_hashes(batch.column(1), NO_LETTERS)):
                for number, coverage, passages, first in find_items(words, items, threshold):
                    rows.append((batch.column(0)[place].as_py(), items.ids[number], coverage, passages, first))
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.int64()]
            names = ["doc_id", "item_id", "coverage", "n_passages", "first_word"]
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return run
