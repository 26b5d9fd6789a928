"""Intermediate tables and files of the corpus operators, in the folder that all executors share."""

from __future__ import annotations

import os
import posixpath
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, Token
from urllib.parse import urlparse

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans.common import run_folder


#: Folders that ``saved`` has made since the innermost ``scratch`` began; None outside of it.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Delete at the end what ``saved`` writes inside, but for the results written with the function that this gives."""
    folders: list[str] = []
    before = _made.set(folders)

    def keep(df: DataFrame, job: str) -> DataFrame:
        inside = _made.set(before.old_value if before.old_value is not Token.MISSING else None)
        try:
            return saved(df, job)
        finally:
            _made.reset(inside)

    try:
        yield keep
    finally:
        _made.reset(before)
        for folder in folders:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back: later steps neither recompute it nor need its lineage."""
    folder = run_folder(df.sparkSession, job)
    if (made := _made.get()) is not None:
        made.append(folder)
    path = posixpath.join(folder, "table")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system behind a folder's address (``file:``, ``hdfs:``, ``s3:`` ...) and the path inside it."""
    if urlparse(folder).scheme:
        return fs.FileSystem.from_uri(folder)
    return fs.LocalFileSystem(), os.path.abspath(folder)
