"""Tell rows whose key surely isn't among given keys from the others, without moving any row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys are marked in 2**18 words of 64 bits, whatever their number: a few MB to broadcast.
_WORDS = 1 << 18


def split_by_keys(rows: DataFrame, keys: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``column`` is surely not in ``keys``, and all others.

    Only the second part needs an exact join, so wide rows that match nothing are
    not shuffled. It holds some rows without a match too, more of them the more keys
    there are. ``keys`` has the same column; its nulls match nothing.
    """
    place = F.xxhash64(column)
    word = F.pmod(F.shiftright(place, 6), F.lit(_WORDS)).alias("_word")
    bit = F.pmod(place, F.lit(64)).cast("int").alias("_bit")
    marks = (
        keys.where(F.col(column).isNotNull()).select(word, bit)
        .groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_marks"))
    )
    marked = rows.select("*", word, bit).join(F.broadcast(marks), "_word", "left")
    maybe = F.coalesce(F.getbit("_marks", F.col("_bit")), F.lit(0)) == 1
    return marked.where(~maybe).select(rows.columns), marked.where(maybe).select(rows.columns)
