"""Comparison of two stored versions of a table without reading what is equal.

Rows lie in buckets by a hash of their key, and each bucket has a checksum. Only the
buckets whose checksums differ are read and compared row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET = "key_bucket"


def in_buckets(df: DataFrame, key: list[str], buckets: int) -> DataFrame:
    """Add the bucket of each row; write the result partitioned by ``BUCKET``."""
    return df.withColumn(BUCKET, F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int"))


def bucket_checksums(df: DataFrame) -> DataFrame:
    """``BUCKET, checksum``: equal for equal sets of rows in any order. Nulls differ from every value."""
    columns = [c for c in df.columns if c != BUCKET]
    row = F.xxhash64(*columns, F.concat(*[F.col(c).isNull().cast("string") for c in columns]))
    return df.groupBy(BUCKET).agg(F.struct(F.count(F.lit(1)), F.sum(row.cast("decimal(38,0)"))).alias("checksum"))


def differing_buckets(old: DataFrame, new: DataFrame) -> list[int]:
    """Buckets whose checksums differ or that only one version has."""
    both = old.withColumnRenamed("checksum", "old").join(new.withColumnRenamed("checksum", "new"), BUCKET, "full_outer")
    return [row[BUCKET] for row in both.where(~F.col("old").eqNullSafe(F.col("new"))).select(BUCKET).collect()]


def changed_rows(old: DataFrame, new: DataFrame, key: list[str], buckets: list[int]) -> DataFrame:
    """Rows of these buckets that were added, removed or changed: the key, ``change``, and both rows as ``old`` and ``new``."""
    columns = [c for c in new.columns if c not in (*key, BUCKET)]

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.where(F.col(BUCKET).isin(buckets)).select(*key, F.struct(*columns).alias(name))

    both = side(old, "old").join(side(new, "new"), key, "full_outer")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(*key, change.alias("change"), "old", "new")
