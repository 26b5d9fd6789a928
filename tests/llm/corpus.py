"""Small made-up texts for the corpus tests; no credential in them is real."""

import random

SYLLABLES = ["ba", "ke", "lo", "mi", "ru", "sta", "tor", "vé", "ñu", "ß", "don", "pre"]


def prose(n_words: int, seed: int) -> str:
    draw = random.Random(seed)
    words = ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(n_words)]
    return " ".join(words)


def odd_rows() -> list[tuple]:
    """Documents with nulls, empty and very long texts, repeated rows and odd white space."""
    return [
        (1, prose(80, 1), "a"),
        (2, None, "a"),
        (3, "", None),
        (4, " \t\n ", "b"),
        (5, prose(30_000, 5), "b"),
        (6, "one two", "b"),
        (6, "one two", "b"),
        (7, "  Zwei Wörter \n\n und mehr   ▁x ", "c"),
        (None, prose(80, 1), "c"),
    ]


SCHEMA = "doc_id long, text string, source string"


def documents(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    df = spark.createDataFrame(rows, SCHEMA)
    return df.selectExpr("*", "'x' AS words", "1 AS row", "'y' AS document", "2 AS set_id", "3 AS times_drawn")
