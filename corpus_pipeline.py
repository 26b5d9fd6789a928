"""Prepare a corpus for training: filter, de-duplicate, decontaminate, mix and write token ids.

Each stage takes ``(spark, docs, data_dir)`` and returns a table that the next stage
reads. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.decontamination import leaked_items
from ledgerloom.llm.jaccard import linked_documents
from ledgerloom.llm.membership import split_by_keys
from ledgerloom.llm.mixing import mixed
from ledgerloom.llm.quality import NOT_SPACE, Rule, ordered_rules, passed, standard_rules
from ledgerloom.llm.storage import scratch
from ledgerloom.llm.token_shards import read_token_shards, write_token_shards
from ledgerloom.plans.common import run_folder


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules. Short texts may be good ones; texts without words go.

    From 50 words on, at most half of the words may lie in repeated windows; in shorter texts nine tenths.
    """
    repeats = Rule("over half of the words of a longer text repeat", F.expr("n_words >= 50 AND 2 * n_repeat_words > n_words"))
    rules = ordered_rules(docs, [*standard_rules(), repeats])
    return passed(docs, rules=rules, min_words=1, max_repeat_percent=90)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group linked by similar shingles.

    Of rows that repeat an id and its text one stays. Rows without an id all stay.
    """
    with scratch(spark) as keep:
        groups = keep(linked_documents(docs), "near_copies")
    others = groups.where("doc_id <> component_id").select("doc_id").distinct()
    repeated = groups.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id")
    # Most documents are neither copies nor repeated; they are not shuffled.
    alone, open_docs = split_by_keys(docs.where("doc_id IS NOT NULL"), others.unionAll(repeated), "doc_id")
    left = open_docs.join(others, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])
    return docs.where("doc_id IS NULL").unionAll(alone).unionAll(left.select(docs.columns))


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that don't hold a benchmark item. Rows without an id all stay."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    with scratch(spark) as keep:
        leaks = keep(leaked_items(docs, benchmark).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: sources weigh 1, 2, 3 in turn, no document comes more than three times."""
    sized = docs.select(
        F.struct("*").alias("taken"),
        "doc_id",
        F.array(F.col("source").cast("string")).alias("sources"),
        F.coalesce(F.regexp_count("text", F.lit(f"{NOT_SPACE}+")), F.lit(0)).alias("size"),
    )
    return mixed(sized).select("taken", F.explode(F.array_repeat(F.lit(1), F.col("times").cast("int")))).select("taken.*")


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token shards and list their documents: place among all ids, number of ids and checksum."""
    folder = run_folder(spark, "corpus_tokens")
    write_token_shards(docs, folder)
    return read_token_shards(spark, folder)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("source mix", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is a Parquet table in the shared folder.

    What a stage stores on its way is deleted once its result is written.
    """
    folder = run_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES):
        path = posixpath.join(folder, f"{number}-{name.replace(' ', '-')}")
        with scratch(spark):
            stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
