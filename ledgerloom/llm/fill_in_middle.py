"""Fill-in-the-middle training texts: the middle of a text moves to its end, behind marks.

A text is a list of units: words with the white space before them. Where a cut after
so many units lies in the text is read from an indexable skip list. Each link of its
lanes carries how many units and how many code points it passes; going down from the
fastest lane leads to the place in a few steps for each lane.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Links of a lane that one link of the next faster lane passes.
SPAN = 16
#: A batch of results is handed on once its texts have this many characters.
BATCH_CHARACTERS = 8_000_000

SCHEMA = "doc_id long, n_units long, form string, text string, prefix_chars long, middle_chars long"


def unit_widths(text: str) -> np.ndarray:
    """Code points of each unit: a word with the ASCII white space before it, or the white space that ends the text."""
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    word = (points != 0x20) & ((points < 0x09) | (points > 0x0D))
    ends = np.flatnonzero(word[:-1] & ~word[1:]) + 1
    return np.diff(ends, prepend=0, append=len(points)) if len(points) else ends


class SkipList:
    """Widths in a row with express lanes above them. As nothing is inserted later, links have equal spans in place of random ones."""

    def __init__(self, widths: np.ndarray) -> None:
        self.lanes = [(np.ones(len(widths), np.int64), widths)]
        while len(self.lanes[-1][0]) > SPAN:
            units, points = self.lanes[-1]
            starts = np.arange(0, len(units), SPAN)
            self.lanes.append((np.add.reduceat(units, starts), np.add.reduceat(points, starts)))

    def offset(self, rank: int) -> int:
        """Code points of the first ``rank`` units."""
        at = passed = 0
        for units, points in reversed(self.lanes):
            at *= SPAN
            while at < len(units) and units[at] <= rank:
                rank -= int(units[at])
                passed += int(points[at])
                at += 1
        return passed


def draws(key: int | None, seed: int) -> list[int]:
    """Four numbers below 2**32 that depend on the seed and the document's key alone."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def rearranged(key: int | None, text: str | None, seed: int, rate: int, spm_rate: int) -> tuple:
    """One row of ``SCHEMA`` for a document."""
    text = text or ""
    first, second, chosen, order = draws(key, seed)
    widths = unit_widths(text)
    n = len(widths)
    if not text or chosen % 100 >= rate or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return key, n, "plain", text, None, None
    units = SkipList(widths)
    start, end = (units.offset(rank) for rank in sorted((first % (n + 1), second % (n + 1))))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if order % 100 < spm_rate:
        form, text = "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    else:
        form, text = "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return key, n, form, text, start, end - start


def fill_in_middle(
    documents: DataFrame,
    seed: int = 42,
    rate: int = 50,
    spm_rate: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Rearrange ``rate`` per cent of the documents, ``spm_rate`` per cent of them with the suffix first.

    Returns for every input row ``doc_id``, ``n_units``, ``form`` (``psm``, ``spm`` or
    ``plain``), the new ``text``, and ``prefix_chars`` and ``middle_chars`` in code
    points, null for plain texts. Empty texts and texts that hold one of the marks
    stay plain; a null text counts as empty. The cuts depend on the seed and the key
    alone, so repeated rows come out equal, and all rows without a key share their
    draws. Other columns are ignored.
    """
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64()]
    names = ["doc_id", "n_units", "form", "text", "prefix_chars", "middle_chars"]

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size = [], 0
            for key, text in zip(batch.column(0), batch.column(1)):
                rows.append(rearranged(key.as_py(), text.as_py(), seed, rate, spm_rate))
                size += len(rows[-1][3])
                if size >= BATCH_CHARACTERS:
                    yield packed(rows)
                    rows, size = [], 0
            if rows:
                yield packed(rows)

    return documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, SCHEMA)


def restored(text: Column, form: Column) -> Column:
    """The original text behind a rearranged one."""
    parts = F.split(text, "<[PSM]>", -1)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(text)
    )
