import os

import pytest
from corpus import SCHEMA, documents, odd_rows, prose
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, good_documents, mixed_sources, one_of_each_group, run, token_ids, without_benchmark
from ledgerloom.llm.membership import split_by_keys


def benchmark_folder(spark, tmp_path, texts):
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_longer_texts_may_repeat_half_of_their_words(spark):
    rows = [
        (1, f"{prose(20, 1)} {prose(20, 1)} {prose(20, 2)}", "60 words, 40 in repeated windows"),
        (2, f"{prose(12, 1)} {prose(12, 1)} {prose(12, 2)}", "36 words, 24 in repeated windows"),
        (3, f"{prose(12, 1)} {prose(12, 1)} {prose(36, 2)}", "60 words, 24 in repeated windows"),
        (4, "", "no words"),
    ]
    kept = good_documents(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3]


def test_one_document_of_each_group_stays(spark):
    text = prose(100, 1)
    rows = [(3, text, "a"), (2, text + " more", "b"), (7, prose(100, 2), "a"), (8, "", "a"), (9, "", "a"), (7, prose(100, 2), "a")]
    kept = one_of_each_group(spark, documents(spark, rows), "")
    assert sorted(r.doc_id for r in kept.collect()) == [2, 7, 8, 9]
    assert kept.columns == documents(spark, rows).columns


def test_documents_without_copies_are_not_shuffled(spark):
    """The sources name the slices in which the documents lie; without a shuffle no slice mixes with another."""
    rows = [(n, prose(100, n), f"slice {n // 6}") for n in range(24)]
    rows[11] = (11, rows[10][1] + " more", "slice 1")
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 4), SCHEMA)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = one_of_each_group(spark, docs, "").select("doc_id", "source", F.spark_partition_id().alias("part")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sorted(r.doc_id for r in kept) == [n for n in range(24) if n != 11]
    assert len({(r.part, r.source) for r in kept}) == len({r.part for r in kept}) == 4


def test_keys_are_never_taken_for_absent(spark):
    rows = spark.range(-3000, 3000).selectExpr("IF(id = 0, NULL, id) AS key", "id AS value")
    keys = spark.range(-3000, 3000, 7).selectExpr("IF(id = 1, NULL, id) AS key")
    absent, others = split_by_keys(rows, keys, "key")
    assert absent.count() + others.count() == 6000 and others.count() < 1200
    assert absent.join(keys, "key").isEmpty()
    assert absent.columns == others.columns == rows.columns


def test_documents_with_benchmark_items_go(spark, tmp_path):
    item = prose(40, 5).split()
    turned = " ".join([*item[20:], "between", *item[:20]])
    folder = benchmark_folder(spark, tmp_path, [" ".join(item), None, ""])
    rows = [(1, f"{prose(50, 6)} {turned}", "a"), (2, prose(200, 7), "a"), (3, None, "a"), (4, " ".join(item[:10]), "a")]
    assert sorted(r.doc_id for r in without_benchmark(spark, spark.createDataFrame(rows, SCHEMA), folder).collect()) == [2, 3, 4]


def test_mix_repeats_small_sources_at_most_three_times(spark):
    rows = [(i, prose(10, i), "ab"[i >= 90]) for i in range(100)]
    taken = mixed_sources(spark, spark.createDataFrame(rows, SCHEMA), "").groupBy("source", "doc_id").count().collect()
    assert {r["count"] for r in taken if r.source == "b"} == {3}
    assert sum(r["count"] for r in taken) == 100


def test_tokens_follow_one_another(spark):
    rows = token_ids(spark, spark.createDataFrame([(5, "one two", "a"), (1, None, "a"), (3, "three", "b")], SCHEMA), "").collect()
    rows.sort(key=lambda r: r.doc_id)
    assert [r.doc_id for r in rows] == [1, 3, 5]
    assert rows[0].n_tokens == 1
    assert [r.start for r in rows] == [0, rows[0].n_tokens, rows[0].n_tokens + rows[1].n_tokens]


@pytest.mark.parametrize("name, stage", STAGES[:-1])
def test_stages_take_odd_rows_and_empty_tables(spark, tmp_path, name, stage):
    folder = benchmark_folder(spark, tmp_path, [prose(30, 1), None])
    df = documents(spark, odd_rows())
    result = stage(spark, df, folder)
    assert result.columns == df.columns
    assert {r.doc_id for r in result.collect()} <= {r[0] for r in odd_rows()}
    assert stage(spark, df.limit(0), folder).collect() == []


def test_whole_pipeline(spark, tmp_path):
    folder = benchmark_folder(spark, tmp_path, [prose(30, 1)])
    rows = [(i, prose(100, 100 + i), "ab"[i % 2]) for i in range(20)]
    rows += [(50, prose(100, 100), "a"), (51, f"{prose(30, 1)} {prose(60, 2)}", "b"), (52, "", "a")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(folder, "documents.parquet"))
    assert {r.doc_id for r in run(spark, folder).collect()} <= set(range(20))
