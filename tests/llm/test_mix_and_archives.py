import base64
import hashlib
from itertools import product

import pytest
from corpus import SCHEMA, documents, odd_rows, prose
from pyspark.sql import functions as F

from ledgerloom.llm.mixing import capped_targets, cheapest_flow, mixed
from ledgerloom.llm.warc import read_archives, read_manifest, write_archives


def test_targets_stop_at_three_times_the_size():
    targets = capped_targets({"a": 10, "b": 1000, None: 90}, {"a": 1, "b": 2, None: 3}, 3)
    assert targets == {"a": 30, "b": 800, None: 270}
    assert capped_targets({}, {}, 3) == {}


def cost_of(given, sizes):
    return sum((use // sizes[p]) ** 2 for p, words in given.items() for use in range(words))


@pytest.mark.parametrize("targets", [{"a": 4, "b": 3, "c": 2}, {"a": 0, "b": 9, "c": 1}, {"a": 12, "b": 1, "c": 9}])
def test_flow_is_as_cheap_as_the_best_of_all(targets):
    sizes = {("a",): 2, ("a", "b"): 2, ("b", "c"): 2}
    given = cheapest_flow(sizes, targets, 3)
    best = None
    for counts in product(range(7), repeat=3):
        a, ab, bc = counts
        for ab_a, bc_b in product(range(ab + 1), range(bc + 1)):
            sent = {"a": a + ab_a, "b": ab - ab_a + bc_b, "c": bc - bc_b}
            if all(sent[s] <= targets[s] for s in sent):
                key = (-sum(counts), cost_of(dict(zip(sizes, counts)), sizes))
                best = min(best or key, key)
    assert (-sum(given.values()), cost_of(given, sizes)) == best


def test_mix_meets_its_targets_and_repeats_itself(spark):
    rows = [(i, prose(20 + i % 60, i), "ab"[i % 7 == 0]) for i in range(700)] + odd_rows()
    df = documents(spark, rows).withColumn("sources", F.array("source")).withColumn(
        "size", F.when(F.trim("text") != "", F.size(F.split("text", " ")))
    ).where("doc_id IS NULL OR doc_id <> 5")
    got = mixed(df).collect()
    assert len(got) == len(rows) - 2
    assert all(0 <= r.times <= 3 for r in got)
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert abs(sum((r.size or 0) * r.times for r in own) - own[0].target) <= 10
    again = mixed(df.repartition(5)).collect()
    assert sorted((str(r.doc_id), r.source or "", r.times) for r in got) == sorted((str(r.doc_id), r.source or "", r.times) for r in again)
    assert mixed(df.limit(0)).collect() == []


def test_archives_give_back_every_page(spark, tmp_path):
    rows = [(1, "http://a/é x", "same"), (2, None, "same"), (3, "http://b", "same"), (4, "u", None), (5, "u", ""),
            (6, "u", prose(30_000, 6)), (None, "u", "same"), (7, "u", "own"), (7, "u", "own"), (8, "u\r\nWARC-Type: x", "é")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS key", "2 AS digest")
    folder = f"file://{tmp_path}/archives"
    write_archives(df, folder, file_bytes=200)
    assert read_manifest(spark, folder).agg(F.sum("n_records")).first()[0] == len(rows)
    targets = {1: 3, 2: 3, 4: 5}
    expected = []
    for key, _, text in rows:
        payload = (text or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((key, len(payload), digest, "revisit" if key in targets else "response", targets.get(key)))
    assert sorted((tuple(r) for r in read_archives(spark, folder).collect()), key=str) == sorted(expected, key=str)


def test_small_payloads_and_empty_tables(spark, tmp_path):
    df = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab")], "page_id long, url string, html string")
    write_archives(df, f"file://{tmp_path}/small", least_revisit_bytes=3)
    assert {r.record_type for r in read_archives(spark, f"file://{tmp_path}/small").collect()} == {"response"}
    write_archives(df.limit(0), f"file://{tmp_path}/none")
    assert read_archives(spark, f"file://{tmp_path}/none").collect() == []
