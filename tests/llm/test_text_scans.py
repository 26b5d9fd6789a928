import random
import re
import time
import tracemalloc
from collections import Counter

import pytest
from corpus import SCHEMA, documents, odd_rows, prose
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm.decontamination import leaked_items, tiles
from ledgerloom.llm.licenses import NOTICES, PHRASES, license_evidence, scan_text
from ledgerloom.llm.main_text import DEFAULT_WEIGHTS, fitted_weights, main_text, main_texts
from ledgerloom.llm.quality import assessed, ordered_rules, standard_rules
from ledgerloom.llm.secrets import secrets
from ledgerloom.llm.shingles import word_hashes

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F


def statistics(text):
    """Word count, word characters, symbols, repeated lines and repeated words, computed plainly."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_quality_statistics_and_verdicts(spark):
    rows = [
        *odd_rows(),
        (20, prose(100, 20), "clean"),
        (21, " ".join(w + "%%" for w in prose(100, 21).split()), "symbols"),
        (22, prose(100, 22).upper(), "capitals"),
        (23, "\n".join([prose(8, 23)] * 9 + [prose(60, 24)]), "lines"),
        (24, "a b a b c a b c a b 😀 x", "windows"),
    ]
    got = assessed(documents(spark, rows)).selectExpr(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    ).collect()
    assert sorted((r[:6] for r in got), key=str) == sorted(((r[0], *statistics(r[1])) for r in rows), key=str)
    kept = {r.doc_id for r in got if r.kept}
    assert kept == {None, 1, 5, 20}
    assert all(not r.kept for r in got if r.base_failed)


def test_order_of_rules_keeps_verdicts(spark):
    docs = spark.createDataFrame([(i, prose(60 + i, i) + " %%%" * i, "s") for i in range(20)], SCHEMA)
    rules = standard_rules()
    assert {r.name for r in ordered_rules(docs, rules)} == {r.name for r in rules}
    one, other = (
        sorted(tuple(r) for r in assessed(docs, rules=x).select("document.doc_id", "kept").collect())
        for x in (rules, rules[::-1])
    )
    assert one == other
    assert ordered_rules(docs.limit(0), rules) == rules


def test_license_phrases_and_notices_with_errors(spark):
    rows = [
        *odd_rows(),
        (20, "x, MIT-License y. mit license", "exact"),
        (21, prose(30, 21) + " Lisensed under the Apache Licence, Version 2.0. " + prose(30, 22), "misspelt"),
        (22, "submit license", "inside a word"),
        (23, "CC BY", "whole text"),
    ]
    got = {r.doc_id: r for r in license_evidence(documents(spark, rows)).collect()}
    assert (got[20].n_words, got[20].n_base, got[20].first_word, got[20].last_word) == (6, 2, 1, 4)
    assert (got[20].base_labels, got[20].labels, got[20].score) == ("mit", "mit", 1.0)
    assert (got[21].n_base, got[21].labels, got[21].first_word) == (0, "apache", None)
    assert [(n.first_word, n.last_word, n.errors) for n in got[21].notices] == [(30, 37, 2)]
    assert (got[22].labels, got[22].score) == ("", 0.0)
    assert (got[23].base_labels, got[23].first_word) == ("cc-by", 0)
    assert (got[2].n_words, got[3].n_words, got[4].n_words, got[5].n_words) == (0, 0, 0, 30_000)
    assert license_evidence(spark.createDataFrame([], SCHEMA)).collect() == []


def test_secrets_are_told_apart_by_owner(spark):
    # All credentials here are made up for the test.
    example, own = "ghp_" + "Ex4mple0" * 5, "ghp_" + "0wn" * 13
    rows = [
        *odd_rows(),
        (20, f"é {example}", "owner1"), (21, f"{example} x", "owner2"), (22, f"see {own} {own}", "owner3"),
        (23, "TOKEN = 'abcdef1' token=abc hex " + "0f" * 12 + " AKIA" + "A" * 16, "owner4"),
        (24, "token=token : abcdefgh", "owner5"),
    ]
    df = secrets(documents(spark, rows), F.lit("repository"), F.col("source"))
    got = {r.doc_id: r for r in df.collect()}
    assert len(df.collect()) == len(rows)
    assert [got[i].spans for i in (1, 2, 3, 5, 20, 21)] == [[]] * 6
    assert [(s.kind, s.start, s.end) for s in got[22].spans] == [("github", 4, 47), ("github", 48, 91)]
    assert (got[20].n_copied, got[22].n_live) == (1, 2)
    assert [(s.kind, s.start, s.end) for s in got[23].certain] == [("assign", 0, 16), ("hex", 32, 56), ("access", 57, 77)]
    assert got[24].certain == []
    assert secrets(spark.createDataFrame([], SCHEMA), F.lit("r"), F.col("source")).collect() == []


def words(text):
    return next(iter(word_hashes(pa.array([text]))))


def test_tiles_mark_the_longest_passages_first():
    found = tiles(words("c d e f x a b c d y a b c"), words("a b c d e f"), 2)
    assert found == [(0, 2, 4), (5, 0, 2)]
    assert tiles(words("a b"), words("a b c"), 3) == []
    assert tiles(np.zeros(0, np.uint64), words("a"), 3) == []


def plain_tiles(document, item, least):
    """Mark the longest common passage of unmarked words, one at a time."""
    document, item, found = list(document), list(item), []
    while True:
        best = (least - 1, 0, 0)
        for i in range(len(document)):
            for j in range(len(item)):
                n = 0
                while i + n < len(document) and j + n < len(item) and document[i + n] == item[j + n] is not None:
                    n += 1
                if n > best[0]:
                    best = (n, i, j)
        n, i, j = best
        if n < least:
            return found
        found.append((i, j, n))
        document[i : i + n] = item[j : j + n] = [None] * n


def test_tiles_equal_a_plain_search():
    draw = random.Random(4)
    for _ in range(200):
        document, item = draw.choices("abc", k=30), draw.choices("abc", k=20)
        assert tiles(words(" ".join(document)), words(" ".join(item)), 2) == plain_tiles(document, item, 2)


def test_reordered_passages_leak(spark):
    item = prose(24, 7).split()
    moved = " ".join(item[12:]) + ". " + prose(40, 8) + " " + " ".join(item[:12]).upper().replace("É", "é").replace("Ñ", "ñ").replace("SS", "ß")
    rows = [*odd_rows(), (20, prose(50, 9) + " " + " ".join(item), "whole"), (21, moved, "moved"), (22, " ".join(item[:8]), "third")]
    tests = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (4, "one two"), (5, prose(30, 77))], "item_id long, text string")
    got = sorted((r.doc_id, r.item_id, r.n_passages) for r in leaked_items(documents(spark, rows), tests).collect())
    assert got == [(6, 4, 1), (6, 4, 1), (20, 1, 1), (21, 1, 2)]
    assert leaked_items(documents(spark, rows), tests.limit(0)).collect() == []


def test_repetitive_items_leak(spark):
    items = [(1, "la " * 40), (2, "0 1 1 0 " * 15), (3, "never " * 30 + prose(40, 3))]
    rows = [(10 + i, f"{prose(30, i)} {text} {prose(30, 50 + i)}", "s") for i, text in items] + [(20, prose(90, 9) + " la la la la", "s")]
    found = leaked_items(documents(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.coverage) for r in found) == [(11, 1, 1.0), (12, 2, 1.0), (13, 3, 1.0)]


PAGE = """<!doctype html><html><head><title>T</title><script>var a = "</p>";</script></head><body>
<header><h2>Site</h2></header><nav><a href=/>Home</a></nav><div class="ad">Buy this now</div>
<article><header><h1>Title &amp; more</h1></header><p>First  block<br>with <b>bold</b> words.<aside>Side</aside>
<p>Second block &lt;b&gt; with <a href='x>y'>a link</a> in it.</p><div class="comments"><p>Nice text!</p></div></article>
<form><input name=q> Search</form><footer>&copy; Site</footer></body></html>"""


def test_main_text_without_page_furniture(spark):
    expected = "Title & more\nFirst block with bold words.\nSecond block <b> with a link in it."
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "just text"), (5, "u", "<p>open <b>tag"), (None, "u", PAGE), (1, "u", PAGE),
            (6, "u", "<nav>only a menu</nav>"), (7, "u", "<p>" + prose(20_000, 1) + "</p>"), (8, "u", "a < b <!-- open")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS text", "2 AS n_chars")
    got = [(r.page_id, r.text) for r in main_texts(df).collect()]
    assert sorted(got, key=str) == sorted(
        [(1, expected), (2, ""), (3, ""), (4, "just text"), (5, "open tag"), (None, expected), (1, expected), (6, ""),
         (7, prose(20_000, 1)), (8, "a < b")], key=str
    )
    assert fitted_weights(df.limit(0)) == DEFAULT_WEIGHTS
    assert main_text(PAGE, DEFAULT_WEIGHTS) == expected


def test_layout_marks_around_the_article_keep_it():
    expected = main_text(PAGE, DEFAULT_WEIGHTS)
    side = "<div class='sidebar'><p>Other things to read on this site</p></div>"
    teasers = "<div class='related'><article><p>A teaser of another text</p></article></div>"
    for about in ("class='layout has-sidebar'", "class='site-content no-sidebar'", "id='page' class='menu-closed'", "class=fixed-header"):
        page = PAGE.replace("<article>", f"<div {about}><main><div {about}><article>")
        page = page.replace("</article>", f"</article></div>{side}{teasers}</main></div>")
        assert main_text(page, DEFAULT_WEIGHTS) == expected
    page = PAGE.replace("<article>", "<div class='has-sidebar'><main>").replace("</article>", "</main></div>")
    assert main_text(page, DEFAULT_WEIGHTS) == expected


ARTICLE = "<p>{0}</p><p>{1}</p>".format(" ".join(["First words of the text."] * 9), " ".join(["More of the same story."] * 9))
STORY = "\n".join([" ".join(["First words of the text."] * 9), " ".join(["More of the same story."] * 9)])


@pytest.mark.parametrize("page", [
    f"<body><form action='/page'><nav><a>Home</a></nav><div>{ARTICLE}</div></form></body>",
    f"<body><div class='layout has-sidebar'><div>{ARTICLE}</div><aside>Other</aside></div></body>",
    f"<body><div id='page' class='no-sidebar'>{ARTICLE}<div class='sidebar'>Other</div></div></body>",
    f"<body><p class=ad>Buy this now<div>{ARTICLE}</div></body>",
    f"<body><article>{ARTICLE}<div class='related-posts'>Other story</div></article></body>",
])
def test_layout_around_the_text_does_not_hide_it(page):
    assert STORY in main_text(page, DEFAULT_WEIGHTS)
    assert "Other" not in main_text(page, DEFAULT_WEIGHTS)


def test_a_section_on_related_work_is_text():
    page = f"<article>{ARTICLE}<section class='related-work'><p>Others did this before us in many ways.</p></section></article>"
    assert main_text(page, DEFAULT_WEIGHTS) == f"{STORY}\nOthers did this before us in many ways."


def test_unclosed_tags_take_linear_time():
    start = time.process_time()
    for part in ("<a ", "<a '", "<script ", "<p class=ad>x"):
        main_text(part * 50_000, DEFAULT_WEIGHTS)
    assert time.process_time() - start < 20


@pytest.mark.parametrize("text, labels", [
    ("Licensed under CC BY-ND.", "cc-by,cc-by-nd"), ("licensed under CC BY-NC", "cc-by,cc-by-nc"),
    ("licensed under CC BY-NC-SA", "cc-by,cc-by-nc-sa"), ("Lisensed under CC BY-SA", "cc-by,cc-by-sa"),
    ("released under the MS license", ""), ("releasd under the MIT license", "mit"), ("released under the WTF license", ""),
])
def test_words_that_tell_licenses_apart_must_be_exact(text, labels):
    assert scan_text(text, PHRASES, tuple(NOTICES.items()))["labels"] == labels


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(["MIT", "license", "CC", "by", "apache", "Licensé", "gnu general public", "x"])).map("-".join))
def test_phrases_equal_comparing_every_place(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    starts = [(i, label) for i in range(len(words)) for phrase, label in PHRASES.items() if words[i : i + len(phrase.split())] == phrase.split()]
    got = scan_text(text, PHRASES, ())
    assert (got["n_words"], got["n_base"]) == (len(words), len(starts))
    assert (got["first_word"], got["last_word"]) == (min(starts)[0], max(starts)[0]) if starts else (None, None)
    assert got["base_labels"] == ",".join(sorted({label for _, label in starts}))


def test_a_long_text_of_equal_words_is_tiled_in_little_memory():
    tracemalloc.start()
    found = tiles(np.ones(200_000, np.uint64), np.ones(60, np.uint64), 4)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [(0, 0, 60)]
    assert peak < 50_000_000


def test_a_value_in_many_repositories_of_one_owner_is_an_example(spark):
    # Made up for the test: neither value is a credential.
    texts = [(i, f"ghp_{'aB3' * 12} {'ghp_' + 'Zz9' * 12 if i == 0 else ''}", "owner") for i in range(7)]
    df = secrets(spark.createDataFrame(texts, SCHEMA), F.concat(F.lit("repository"), "doc_id"), F.col("source"))
    assert {r.doc_id: (len(r.spans), r.n_live, r.n_copied) for r in df.collect()} == {
        i: (1, 1, 1) if i == 0 else (0, 0, 1) for i in range(7)
    }
