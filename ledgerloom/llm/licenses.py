"""License notices in whole texts: exact phrases, and short notices found in spite of small errors.

Texts are reduced to lower-case words joined by single spaces. A notice that may
hold ``k`` errors is cut into ``k + 1`` pieces, so one piece must occur unchanged
wherever the notice does. One pass of an Aho-Corasick automaton finds the pieces;
only around them is the whole notice matched with a bounded number of errors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that name a license by themselves, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Short notices by which works are licensed, in normalized words, and their labels.
NOTICES = {
    "licensed under the gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "licensed under the apache license version 2 0": "apache",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
    "licensed under cc by nd": "cc-by-nd",
    "licensed under cc by nc sa": "cc-by-nc-sa",
    "licensed under cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution": "cc-by",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}

#: Words that tell licenses apart. Where a notice has them, they must stand in the text without an error.
TELLING_WORDS = frozenset("gnu lesser general apache mit mozilla cc by nc nd sa attribution domain binary".split())

#: One error is allowed for this many characters of a notice.
CHARACTERS_PER_ERROR = 15

SCHEMA = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
    "score double, notices array<struct<label:string,first_word:long,last_word:long,errors:int>>"
)


def _word_bytes() -> bytes:
    """Digits, a-z and all bytes outside ASCII make words; A-Z count as a-z; the rest separates."""
    return bytes(
        b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
    )


_WORD_BYTES = _word_bytes()


@cache
def _search(notices: tuple[tuple[str, str], ...]) -> tuple[ahocorasick.Automaton, list]:
    """The automaton over all pieces, and each notice's pattern, label, length, allowed errors and telling words."""
    pieces: dict[str, list[tuple[int, int]]] = {}
    patterns = []
    for number, (notice, label) in enumerate(notices):
        notice = notice.encode().decode("latin-1")
        errors = len(notice) // CHARACTERS_PER_ERROR
        cuts = [i * len(notice) // (errors + 1) for i in range(errors + 2)]
        for start, stop in zip(cuts, cuts[1:]):
            pieces.setdefault(notice[start:stop], []).append((number, start))
        pattern = regex.compile(f"(?b)(?<= )(?:{regex.escape(notice, literal_spaces=True)}){{e<={errors}}}(?= )")
        patterns.append((pattern, label, len(notice), errors, TELLING_WORDS.intersection(notice.split())))
    automaton = ahocorasick.Automaton()
    for piece, places in pieces.items():
        automaton.add_word(piece, (len(piece), places))
    if pieces:
        automaton.make_automaton()
    return automaton, patterns


def _word_numbers(line: str, offsets: Iterable[int]) -> dict[int, int]:
    """For offsets of spaces, how many words end before each; the text is read once."""
    numbers, at, count = {}, 0, 0
    for offset in sorted(set(offsets)):
        count += line.count(" ", at, offset)
        numbers[offset], at = count, offset
    return numbers


def _fuzzy(line: str, notices: tuple[tuple[str, str], ...]) -> list[dict]:
    """Notices in a normalized text, with the words they span and their number of errors.

    Of notices that lie within one another only the longest counts.
    """
    automaton, patterns = _search(notices)
    found = {}
    if not patterns:
        return []
    for end, (size, places) in automaton.iter(line):
        for number, offset in places:
            pattern, label, length, errors, telling = patterns[number]
            start = end + 1 - size - offset
            match = pattern.search(line, max(0, start - errors - 1), start + length + errors + 1)
            if match and telling.issubset(match[0].split()):
                found[number, match.start()] = (match.start(), match.end(), label, sum(match.fuzzy_counts))
    kept: list[tuple[int, int, str, int]] = []
    for notice in sorted(found.values(), key=lambda x: (x[0], -x[1], x[3], x[2])):
        if not kept or notice[1] > kept[-1][1]:
            kept.append(notice)
    words = _word_numbers(line, [place - side for notice in kept for side, place in ((1, notice[0]), (0, notice[1]))])
    return [
        {"label": label, "first_word": words[start - 1], "last_word": words[stop] - 1, "errors": errors}
        for start, stop, label, errors in kept
    ]


def scan_text(text: str | None, phrases: Mapping[str, str], notices: tuple[tuple[str, str], ...]) -> dict:
    """The license evidence in one text; see ``license_evidence``."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()
    line = (b" " + b" ".join(words) + b" ").decode("latin-1")
    starts, base = [], set()
    for phrase, label in phrases.items():
        wanted = f" {phrase} ".encode().decode("latin-1")
        at = line.find(wanted)
        while at >= 0:
            starts.append(at)
            base.add(label)
            at = line.find(wanted, at + 1)
    words_before = _word_numbers(line, starts)
    found = _fuzzy(line, notices)
    sure = [1.0] * bool(base) + [1 - x["errors"] / CHARACTERS_PER_ERROR for x in found]
    return {
        "n_words": len(words),
        "n_base": len(starts),
        "first_word": min(words_before.values(), default=None),
        "last_word": max(words_before.values(), default=None),
        "base_labels": ",".join(sorted(base)),
        "labels": ",".join(sorted(base | {x["label"] for x in found})),
        "score": max([0.0, *sure]),
        "notices": found,
    }


def license_evidence(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: Mapping[str, str] = PHRASES,
    notices: Mapping[str, str] = NOTICES,
) -> DataFrame:
    """One row per input row with its license phrases and notices.

    ``n_base`` counts the places where a phrase's words stand one after another;
    ``first_word`` and ``last_word`` are the smallest and largest start, in words
    from 0. ``notices`` lists the short notices with their first and last word and
    the edits they need. ``labels`` joins the labels of both. ``score`` is 1 for an
    exact phrase or notice and falls with the edits; 0 means no evidence. A null or
    empty text has no words and no evidence; other columns are ignored.
    """
    listed = tuple(notices.items())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [scan_text(text.as_py(), phrases, listed) for text in batch.column(1)]
            kinds = {"n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
                     "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64(),
                     "notices": pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()),
                                                    ("last_word", pa.int64()), ("errors", pa.int32())]))}
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([row[name] for row in rows], kind) for name, kind in kinds.items())],
                ["doc_id", *kinds],
            )

    return documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, SCHEMA
    )
