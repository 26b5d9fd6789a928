"""Reading the ledger tables with declared schemas.

``LedgerTables`` is the single entry point of every job: it points at a folder
holding one dataset per table (``<name>.parquet`` by default, or ``<name>.csv`` /
``<name>.json``) and hands out DataFrames read with the schemas of
``schemas.py``. Master tables of bounded size are handed out as broadcast
candidates only after their row count has been checked against a limit; beyond
the limit the plain DataFrame is returned and Spark picks a shuffle join.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.sources import schemas

_SUFFIX = {"parquet": ".parquet", "csv": ".csv", "json": ".json"}


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
) -> DataFrame:
    """Read one dataset with a declared schema (no inference)."""
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        # CSV has no lists: such columns hold JSON text.
        lists = {f.name: f.dataType for f in schema.fields if isinstance(f.dataType, T.ArrayType)}
        flat = T.StructType([T.StructField(f.name, T.StringType()) if f.name in lists else f for f in schema.fields])
        # Texts may hold line breaks of any kind; only a newline outside quotes ends a row. Nothing between two
        # commas is null and "" an empty text: the mark for nulls must differ from both.
        rows = spark.read.schema(flat).csv(
            path, header=True, mode="FAILFAST", escape='"', multiLine=True, lineSep="\n", nullValue="\0"
        )
        return rows.withColumns({name: F.from_json(name, kind) for name, kind in lists.items()})
    if fmt == "json":
        return reader.option("mode", "FAILFAST").json(path)
    raise ValueError(f"unsupported format {fmt!r}")


def within_rows(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def stored_bytes(df: DataFrame) -> int:
    """Size of the files that ``df`` reads; 0 for rows that come from none."""
    spark = df.sparkSession
    paths = [spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(name)) for name in df.inputFiles()]
    if not paths:
        return 0
    files = paths[0].getFileSystem(spark._jsc.hadoopConfiguration())
    return sum(files.getFileStatus(path).getLen() for path in paths)


# Size checks already made in this process, by (session, dataset path, limit).
_SIZE_CHECKS: dict[tuple[str, str, int], bool] = {}


class LedgerTables:
    """The ledger's source tables in one folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, base_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.base_dir = base_dir
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = {}
        self._dimensions: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return os.path.join(self.base_dir, name + _SUFFIX[self.fmt])

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(
                self.spark, self.path(name), schemas.TABLES[name], self.fmt
            )
        return self._frames[name]

    def dimension(self, name: str) -> DataFrame:
        """A fixed-size master table, broadcast after its size has been checked.

        The check runs once per session and dataset; master tables of bounded
        size are not expected to outgrow their limit between two jobs.
        """
        if name not in self._dimensions:
            limit = schemas.FIXED_SIZE[name]
            key = (self.spark.sparkContext.applicationId, self.path(name), limit)
            if key not in _SIZE_CHECKS:
                _SIZE_CHECKS[key] = within_rows(self.table(name), limit)
            df = self.table(name)
            self._dimensions[name] = F.broadcast(df) if _SIZE_CHECKS[key] else df
        return self._dimensions[name]

    def replacing(self, **frames: DataFrame) -> LedgerTables:
        """The same tables with the given ones in place of the stored ones."""
        other = LedgerTables(self.spark, self.base_dir, self.fmt)
        other._frames = self._frames | frames
        return other

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return self.table(name)
        raise AttributeError(name)
