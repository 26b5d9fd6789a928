"""Ranked search of many queries over all documents by pipelined term partitioning.

The terms of the queries are dealt out to a few owners, rare terms to the first. Each
owner holds the postings of its terms, cut into segments of documents. For each
segment a bundle travels from owner to owner with the scores that the queries have
given its documents so far; every owner adds what its own terms contribute. As the
terms still to come can add only so much, documents that can't reach their segment's
best any more are left behind. All scores are whole numbers, so neither the order of
the owners nor the segments change a result.
"""

from __future__ import annotations

import math
import posixpath
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.shingles import NO_LETTERS, word_hashes
from ledgerloom.plans.common import run_folder

#: Queries are worked off in blocks of at most about this many characters.
BLOCK_CHARACTERS = 1_000_000
OWNERS = 4
#: Documents of a segment, and postings after which a segment is closed early.
SEGMENT_DOCUMENTS = 4096
SEGMENT_POSTINGS = 4_000_000
#: A term's contribution is below its weight times this number.
MOST_GAIN = 1_000_000

STATISTICS = "term int, documents long, words long"
POSTINGS = (
    "segment long, owner int, terms array<int>, places array<int>, times array<int>,"
    " doc_ids array<long>, lengths array<long>"
)
BUNDLES = "segment long, queries array<int>, places array<int>, scores array<long>"


@dataclass
class Queries:
    """A block of queries: their distinct terms, and each query's terms as numbers."""

    ids: list[int | None]
    terms: np.ndarray
    of: list[np.ndarray]

    @classmethod
    def read(cls, ids: list[int | None], texts: list[str | None]) -> Queries:
        words = [np.unique(found) for found in word_hashes(pa.array(texts, pa.string()), NO_LETTERS)]
        terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *words]))
        return cls(ids, terms, [np.searchsorted(terms, found) for found in words])

    def count(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each text its number of words, the terms that it holds and how often."""
        for words in word_hashes(texts, NO_LETTERS):
            at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
            terms, times = np.unique(at[self.terms[at] == words], return_counts=True)
            yield len(words), terms, times


@dataclass
class Ranking:
    """What the owners need to know of all documents: their number and words, each term's weight and owner."""

    n_documents: int
    n_words: int
    weights: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, n_documents: int, n_words: int, holding: np.ndarray) -> Ranking:
        """``holding`` is the number of documents that hold each term. All owners get about as many postings."""
        weights = [math.floor(1000 * math.log((2 * n_documents + 2) / (2 * h + 1))) for h in holding.tolist()]
        order = np.argsort(holding, kind="stable")
        before = np.cumsum(holding[order]) - holding[order]
        owners = np.zeros(len(holding), np.int64)
        owners[order] = OWNERS * before // max(1, int(holding.sum()))
        return cls(n_documents, n_words, np.array(weights, np.int64), owners)

    def gains(self, terms: np.ndarray, times: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What each posting adds to a document's score. ``lengths`` are the words of its document."""
        known, which = np.unique(lengths, return_inverse=True)
        norms = np.array([10 + 90 * n * self.n_documents // self.n_words for n in known.tolist()], np.int64)[which]
        times = times.astype(np.int64)
        return self.weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * norms))


def _statistics(shared) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries: Queries = shared.value
        holding = np.zeros(len(queries.terms), np.int64)
        documents = words = 0
        for batch in batches:
            for length, terms, _ in queries.count(batch.column(1)):
                documents += length > 0
                words += length
                holding[terms] += 1
        held = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([None, *held.tolist()], pa.int32()),
                pa.array([documents, *holding[held].tolist()], pa.int64()),
                pa.array([words, *[0] * len(held)], pa.int64()),
            ],
            ["term", "documents", "words"],
        )

    return run


def _postings(shared, ranking) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries: Queries = shared.value
        owner_of = ranking.value.owners
        segment = TaskContext.get().partitionId() << 32
        found: list[tuple[int | None, int, np.ndarray, np.ndarray]] = []
        postings = 0
        for batch in batches:
            for key, (length, terms, times) in zip(batch.column(0), queries.count(batch.column(1))):
                if len(terms):
                    found.append((key.as_py(), length, terms, times))
                    postings += len(terms)
                if len(found) >= SEGMENT_DOCUMENTS or postings >= SEGMENT_POSTINGS:
                    yield packed(segment, found, owner_of)
                    segment, found, postings = segment + 1, [], 0
        if found:
            yield packed(segment, found, owner_of)

    def packed(segment: int, found: list[tuple], owner_of: np.ndarray) -> pa.RecordBatch:
        keys, lengths, terms, times = zip(*found)
        places = np.repeat(np.arange(len(found)), [len(t) for t in terms])
        terms, times = np.concatenate(terms), np.concatenate(times)
        order = np.argsort(terms, kind="stable")
        places, terms, times = places[order], terms[order], times[order]
        parts = [np.flatnonzero(owner_of[terms] == owner) for owner in range(OWNERS)]
        columns = [
            pa.array([segment] * OWNERS, pa.int64()),
            pa.array(range(OWNERS), pa.int32()),
            *(pa.array([values[part] for part in parts], pa.list_(pa.int32())) for values in (terms, places, times)),
            *(pa.array([values] * OWNERS, pa.list_(pa.int64())) for values in (keys, lengths)),
        ]
        return pa.RecordBatch.from_arrays(
            columns, ["segment", "owner", "terms", "places", "times", "doc_ids", "lengths"]
        )

    return run


def _values(table: pa.Table, name: str) -> np.ndarray:
    """The list in the only row of a table; empty without a row."""
    return table[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _best(scores: np.ndarray, top: int) -> int:
    """The ``top``-th highest score; 0 if there are fewer."""
    return int(np.partition(scores, -top)[-top]) if len(scores) >= top else 0


def _owner(shared, ranking, owner: int, top: int) -> Callable:
    """One owner's stage: it adds its terms' contributions to a segment's bundle."""

    def run(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        queries: Queries = shared.value
        known: Ranking = ranking.value
        terms, places, lengths = (_values(postings, name) for name in ("terms", "places", "lengths"))
        gains = known.gains(terms, _values(postings, "times"), lengths[places])
        begins = np.searchsorted(terms, np.arange(len(queries.terms) + 1))
        asked, reached, scores = (_values(bundle, name) for name in ("queries", "places", "scores"))
        cuts = np.searchsorted(asked, np.arange(len(queries.of) + 1))
        kept = []
        for number, wanted in enumerate(queries.of):
            total = np.zeros(len(lengths), np.int64)
            carried = slice(cuts[number], cuts[number + 1])
            total[reached[carried]] = scores[carried]
            for term in wanted[known.owners[wanted] == owner].tolist():
                part = slice(begins[term], begins[term + 1])
                total[places[part]] += gains[part]
            to_come = MOST_GAIN * int(known.weights[wanted[known.owners[wanted] > owner]].sum())
            left = np.flatnonzero((total > 0) & (total + to_come >= _best(total, top)))
            kept.append((np.full(len(left), number), left, total[left]))
        asked, reached, scores = (np.concatenate(column) for column in zip(*kept))
        if owner == OWNERS - 1:
            reached = postings["doc_ids"].combine_chunks().flatten().take(pa.array(reached))
        return pa.table({
            "segment": postings["segment"],
            "queries": pa.array([asked], pa.list_(pa.int32())),
            "places": pa.array([reached], pa.list_(pa.int64() if owner == OWNERS - 1 else pa.int32())),
            "scores": pa.array([scores], pa.list_(pa.int64())),
        })

    return run


def best_documents(
    documents: DataFrame,
    queries: DataFrame,
    top: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_col: str = "item_id",
    query_text_col: str = "text",
) -> DataFrame:
    """The ``top`` documents with the highest scores for each query: ``item_id, rank, doc_id, score``.

    Terms are runs of ASCII letters, digits and characters outside ASCII, without regard
    to the case of A-Z, and are compared by 64-bit hashes. Rare terms weigh more, repeated
    ones add less each time, and long documents count less. Only documents with a score
    above 0 are listed; equal scores stand in order of ``doc_id``, rows without one last.
    Null and empty texts match nothing. Repeated documents and queries each have their
    own rows, and other columns are ignored. Queries of any number are worked off in
    blocks, each with its own pass over the documents.
    """
    spark = documents.sparkSession
    share = spark.sparkContext.broadcast
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    asked = queries.select(F.col(query_col).cast("long").alias("item_id"), F.col(query_text_col).alias("text"))
    blocks = (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARACTERS + 1
    ranked = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).where("text <> ''").collect()
        wanted = Queries.read([r.item_id for r in rows], [r.text for r in rows])
        if not len(wanted.terms):
            continue
        shared = share(wanted)
        counts = texts.mapInArrow(_statistics(shared), STATISTICS).groupBy("term").agg(
            F.sum("documents").alias("documents"), F.sum("words").alias("words")
        ).collect()
        total = next((r for r in counts if r.term is None), None)
        if total is None or not total.words:
            continue
        holding = np.zeros(len(wanted.terms), np.int64)
        for row in counts:
            if row.term is not None:
                holding[row.term] = row.documents
        ranking = share(Ranking.of(total.documents, total.words, holding))

        index = posixpath.join(run_folder(spark, "search_postings"), "index")
        texts.mapInArrow(_postings(shared, ranking), POSTINGS).write.partitionBy("owner").parquet(index)
        postings = spark.read.schema(POSTINGS).parquet(index)
        bundles = spark.createDataFrame([], BUNDLES)
        for owner in range(OWNERS):
            schema = BUNDLES.replace("places array<int>", "places array<long>") if owner == OWNERS - 1 else BUNDLES
            bundles = bundles.groupBy("segment").cogroup(
                postings.where(F.col("owner") == owner).groupBy("segment")
            ).applyInArrow(_owner(shared, ranking, owner, top), schema)
        found = bundles.select(F.explode(F.arrays_zip("queries", "places", "scores")).alias("x")).select(
            F.col("x.queries").alias("query"), F.col("x.places").alias("doc_id"), F.col("x.scores").alias("score")
        )
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
        names = spark.createDataFrame(list(enumerate(wanted.ids)), "query int, item_id long")
        ranked = ranked.unionAll(
            found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
        )
    return ranked
