import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
from corpus import SCHEMA, documents, odd_rows, prose
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm import search
from ledgerloom.llm.fill_in_middle import SkipList, fill_in_middle, rearranged, restored, unit_widths
from ledgerloom.llm.lexicon import Lexicon
from ledgerloom.llm.search import best_documents
from ledgerloom.llm.word_bpe import Decoder, WordEncoder, decoded, default_tokenizer, encoded, frequent_words, word_counts

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def ranked_plainly(docs, items, top):
    """The same ranking by scoring each document for each item."""
    terms = [(key, TERMS.findall(lowered(text))) for key, text in docs]
    n_documents = sum(bool(found) for _, found in terms)
    n_words = sum(len(found) for _, found in terms)
    holding = Counter(term for _, found in terms for term in set(found))
    rows = []
    for item, text in items:
        scores = []
        for key, found in terms:
            times, score = Counter(found), 0
            for term in set(TERMS.findall(lowered(text))) & set(found):
                weight = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holding[term] + 1)))
                norm = 10 + 90 * len(found) * n_documents // n_words
                score += weight * (1_000_000_000 * times[term] // (1000 * times[term] + 8 * norm))
            if score > 0:
                scores.append((-score, key is None, key or 0, key))
        rows += [(item, rank, key, -score) for rank, (score, _, _, key) in enumerate(sorted(scores)[:top], 1)]
    return sorted(rows, key=str)


def test_search_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(search, "SEGMENT_DOCUMENTS", 7)
    rows = odd_rows() + [(100 + i, prose(5 + i % 40, i % 90), "s") for i in range(150)]
    rows += [(1000 + i, "the Common wörd " * (i % 3 + 1) + prose(3, i), "s") for i in range(60)]
    items = [(1, prose(12, 3)), (2, "COMMON the"), (2, "COMMON the"), (3, None), (4, " .,"), (None, "wörd " + prose(40, 7)), (5, "unheard-of")]
    table = spark.createDataFrame(items, "item_id long, text string").withColumn("score", F.lit(1))
    got = [tuple(r) for r in best_documents(documents(spark, rows).repartition(5), table, top=4).collect()]
    assert sorted(got, key=str) == ranked_plainly([r[:2] for r in rows], items, 4)


def test_search_of_many_queries_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_CHARACTERS", 300)
    rows = [(i, prose(30, i), "s") for i in range(40)]
    items = [(i, prose(10, i)) for i in range(20)]
    got = best_documents(documents(spark, rows), spark.createDataFrame(items, "item_id long, text string"), top=3)
    assert sorted((tuple(r) for r in got.collect()), key=str) == ranked_plainly([r[:2] for r in rows], items, 3)


def test_search_in_empty_tables(spark):
    empty = spark.createDataFrame([], "item_id long, doc_id long, text string")
    full = spark.createDataFrame([(1, 1, "a b")], "item_id long, doc_id long, text string")
    for docs, items in ((empty, full), (full, empty), (empty, empty)):
        assert best_documents(docs, items).collect() == []


@settings(max_examples=300, deadline=None)
@given(st.text("ab \t\n\x1c é漢😀", max_size=60), st.integers(0, 2**40))
def test_units_and_cuts_are_those_of_the_pattern(text, key):
    units = UNITS.findall(text)
    assert unit_widths(text).tolist() == [len(u) for u in units]
    _, n, form, out, prefix, middle = rearranged(key, text, 42, 100, 50)
    numbers = hashlib.sha256(f"42:{key}".encode()).hexdigest()
    a, b = sorted(int(numbers[i : i + 8], 16) % (n + 1) for i in (0, 8))
    assert n == len(units)
    if form != "plain":
        parts = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        assert (prefix, middle) == (len(parts[0]), len(parts[1]))
        expected = "<P>{0}<S>{2}<M>{1}" if form == "psm" else "<S>{2}<P>{0}<M>{1}"
        assert out == expected.format(*parts)


def test_every_rank_of_a_long_skip_list():
    widths = np.random.default_rng(3).integers(1, 9, 5000)
    units = SkipList(widths)
    assert len(units.lanes) == 4
    assert [units.offset(rank) for rank in range(5001)] == [0, *np.cumsum(widths).tolist()]


def test_rearranged_texts_can_be_restored(spark):
    rows = odd_rows() + [(50 + i, f" {prose(i, i)} <x>\n", "s") for i in range(40)] + [(99, "has <S> in it", "s")]
    out = fill_in_middle(documents(spark, rows), rate=100).withColumn("back", restored(F.col("text"), F.col("form")))
    found = out.collect()
    assert sorted((r.doc_id or 0, r.back) for r in found) == sorted((r[0] or 0, r[1] or "") for r in rows)
    assert {r.form for r in found} == {"psm", "spm", "plain"}
    assert {r.doc_id for r in found if r.form == "plain"} == {2, 3, 99}
    assert fill_in_middle(spark.createDataFrame([], SCHEMA)).collect() == []


@settings(max_examples=200, deadline=None)
@given(st.sets(st.text("abé", max_size=6)), st.lists(st.text("abéc", max_size=7)))
def test_lexicon_gives_each_word_its_own_ids(words, others):
    lexicon = Lexicon.of((word, list(range(len(word)))) for word in words)
    asked = [*words, *others]
    found = lexicon.outputs(lexicon.places([word.encode() for word in asked]))
    expected = [np.arange(len(w), dtype="<u4").tobytes() if w in words else None for w in asked]
    assert found == expected


def test_words_that_end_alike_share_states():
    lexicon = Lexicon.of((start + "ation", [1]) for start in ("form", "st", "n", "rel"))
    assert len(lexicon.final) == 13


@settings(max_examples=400, deadline=None)
@given(
    st.text("abAB'sİßÉé., \t\x1c\x85　1９漢😀<|>", max_size=25)
    | st.lists(st.sampled_from(["<|endoftext|>", "It's", "the", "The,", "a.b", "ÉCOLE.", " ", "'LL", "12"])).map("".join)
)
def test_words_are_encoded_like_whole_texts(text):
    tokenizer, encoder, decoder = CODERS
    ids = tokenizer.encode(text, add_special_tokens=False).ids
    [got] = encoder.encode([text])
    assert np.frombuffer(got, "<u4").tolist() == ids
    assert decoder.decode(got) == tokenizer.decode(ids, skip_special_tokens=False)


def coders():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    known = ["the", "The", "a", "ab", "It's", ".,"]
    lexicon = Lexicon.of((w, tokenizer.encode(w, add_special_tokens=False).ids) for w in known)
    return tokenizer, WordEncoder(lexicon, tokenizer), Decoder(tokenizer)


CODERS = coders()


def test_tokens_of_a_table(spark):
    rows = [*odd_rows(), (8, "x" * 3_000_000, "s"), (9, "<|endoftext|> The END<|endoftext|>", "s")]
    found = decoded(encoded(documents(spark, rows))).collect()
    expected = []
    for key, text, _ in rows:
        ids = CODERS[0].encode(text or "", add_special_tokens=False).ids
        expected.append((key or 0, np.array(ids, "<u4").tobytes(), CODERS[0].decode(ids, skip_special_tokens=False)))
    assert sorted((r.doc_id or 0, bytes(r.ids), r.text) for r in found) == sorted(expected)
    assert decoded(encoded(spark.createDataFrame([], SCHEMA))).collect() == []


def test_most_frequent_words_within_the_bound(spark):
    text = " ".join(f"w{i} " * (2**i) for i in range(8))
    counts = word_counts(spark.createDataFrame([(text,), (None,)], "text string"))
    assert {r.word: r.times for r in counts.collect()} == {f"w{i}": 2**i for i in range(8)}
    assert sorted(frequent_words(counts, most=3)) == ["w5", "w6", "w7"]
    assert frequent_words(counts, most=0) == []
