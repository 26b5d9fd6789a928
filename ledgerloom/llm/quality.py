"""Quality rules for documents as a short-circuit cascade of native column expressions.

Text statistics are computed once per document. The rules then run one after
another and stop at the first that rejects, so their order decides what they
cost. ``ordered_rules`` measures each rule's time and rejection rate on a sample
and puts the rules with the most rejections per second first. The order never
changes a verdict.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are separated by ASCII white space.
SPACES = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"
NO_SYMBOLS = r"[^#*$%&|<>]+"


@dataclass(frozen=True)
class Rule:
    """A reason to reject a document; ``rejects`` may use the statistics, the ``text`` and its ``words``."""

    name: str
    rejects: Column


def standard_rules() -> list[Rule]:
    """Rules for web prose; they take effect after the base rule of ``assessed``."""
    return [
        Rule("more than one symbol per ten words", F.expr("10 * n_symbols > n_words")),
        Rule("over two fifths of the lines repeat", F.expr("5 * n_dup_lines > 2 * n_lines")),
        Rule("over a fifth of the words repeat the word before them",
             F.expr("5 * size(filter(words, (word, i) -> word = get(words, i + 1))) > n_words")),
        Rule("words of under 2 or over 20 characters on average",
             F.expr("word_chars < 2 * n_words OR word_chars > 20 * n_words")),
        Rule("over two fifths capital letters",
             F.expr(r"5 * length(regexp_replace(text, '[^\\p{Lu}]+', '')) > 2 * length(text)")),
        Rule("over nine tenths of the lines are bullet points",
             F.expr(r"(contains(text, '-') OR contains(text, '\u2022'))"
                    r" AND 10 * regexp_count(text, '(?m)^[ \\t]*[-\u2022]') > 9 * n_lines")),
        Rule("over three tenths of the lines break off",
             F.expr(r"(contains(text, '...') OR contains(text, '\u2026'))"
                    r" AND 10 * regexp_count(text, '(?m)(\\.\\.\\.|\u2026)[ \\t]*$') > 3 * n_lines")),
    ]


def _repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside 3-word windows that occur twice or more in the text.

    Each window becomes one long: hash bits above, position below. Sorting the
    longs brings equal windows together without a shuffle.
    """
    windows = F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)),
    )
    high = lambda value: F.call_function("shiftright", value, F.col("bits"))
    low = lambda value: value - F.call_function("shiftleft", high(value), F.col("bits"))
    df = df.withColumn("windows", windows).withColumn("bits", F.length(F.bin(F.size("words"))))
    df = df.withColumn(
        "places",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda value, i: value - low(value) + i)),
        ),
    )
    twice = F.filter(
        "places",
        lambda value, i: (high(value) == high(F.get("places", i - 1))) | (high(value) == high(F.get("places", i + 1))),
    )
    covered = F.flatten(F.transform(twice, lambda value: F.array(low(value), low(value) + 1, low(value) + 2)))
    return df.withColumn(
        "n_repeat_words", F.when(F.col("places").isNull(), 0).otherwise(F.size(F.array_distinct(covered))).cast("long")
    )


def measured(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Text statistics beside each whole input row, which becomes the struct ``document``.

    A null text counts as empty. Columns of the input can have any names. ``place`` numbers the rows.
    """
    df = documents.select(F.struct("*").alias("document"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    df = df.withColumn("words", F.array_remove(F.split("text", SPACES), ""))
    df = df.withColumn("lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(NOT_SPACE)))
    df = _repeated_words(df)
    return df.select(
        "document",
        "text",
        "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", NO_SYMBOLS, "")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.monotonically_increasing_id().alias("place"),
    )


def ordered_rules(
    documents: DataFrame, rules: Sequence[Rule], text_col: str = "text", sample_rows: int = 200, readings: int = 50
) -> list[Rule]:
    """The rules by rejections per second, most first, measured on about ``sample_rows`` documents from all parts of the table.

    Each of these is judged ``readings`` times, so that a rule's time stands out from a job's.
    """
    n_rows = documents.count() if len(rules) > 1 else 0
    if not n_rows:
        return list(rules)
    texts = documents.select(F.col(text_col).cast("string").alias("text"))
    texts = texts.sample(min(1.0, sample_rows / n_rows), seed=0).collect()
    if not texts:
        return list(rules)
    sample = measured(documents.sparkSession.createDataFrame(texts, "text string")).drop("document").cache()
    again = sample.withColumn("reading", F.explode(F.array_repeat(F.lit(1), readings)))
    again.count()
    gains = {}
    for rule in rules:
        began = time.perf_counter()
        rejected = again.agg(F.count(F.when(rule.rejects, True))).first()[0]
        gains[rule.name] = (rejected + 1) / (time.perf_counter() - began)
    sample.unpersist()
    return sorted(rules, key=lambda rule: -gains[rule.name])


def assessed(
    documents: DataFrame,
    text_col: str = "text",
    rules: Sequence[Rule] | None = None,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Statistics and verdict for every row: the columns of ``measured`` without the text and its words, ``base_failed`` and ``kept``.

    The base rule rejects texts of under ``min_words`` words and texts where more
    than ``max_repeat_percent`` per cent of the words lie in repeated 3-word
    windows. ``rules`` then run in the given order; by default the standard rules
    in the order that a sample suggests. An empty or null text fails the base rule.
    """
    if rules is None:
        rules = ordered_rules(documents, standard_rules(), text_col)
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    df = measured(documents, text_col).withColumn("base_failed", failed)
    kept = F.when(F.col("base_failed"), False)
    for rule in rules:
        kept = kept.when(rule.rejects, False)
    return df.withColumn("kept", kept.otherwise(True)).drop("text", "words")


def passed(documents: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The input rows that ``assessed`` keeps, with their own columns; ``options`` go to ``assessed``.

    The condition on ``place`` holds for every row. It keeps the planner from moving
    the filter below the statistics, where it would compute each of them many times.
    """
    return assessed(documents, text_col, **options).where("kept AND place >= 0").select("document.*")
