"""A ledger table that is changed partition by partition.

The rows lie in partition folders below ``data/write=<id>``. A manifest names the
folder that is current for each partition. A merge writes the partitions it touches
into a new folder and then a new manifest; all others stay as they are, byte by byte.
Readers take the newest manifest, so they see a merge either whole or not at all, and
one that stops halfway leaves nothing but an unused folder. Folders of earlier
manifests are kept; remove them with the storage's own rules for old files.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Spark's folder name for a null or empty partition value.
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass
class Manifest:
    """``partitions`` maps a partition's folder name to its write; ``loads`` the names of the loads to theirs."""

    version: int = 0
    partitions: dict[str, str] = field(default_factory=dict)
    loads: dict[str, str] = field(default_factory=dict)


def _values(partition: str) -> tuple[str, ...]:
    return tuple(unquote(part.partition("=")[2]) for part in partition.split("/"))


class PartitionStore:
    """The table at ``path`` with the given schema, partitioned by columns whose values are few."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, partition_by: Iterable[str]) -> None:
        self.spark, self.path, self.schema, self.partition_by = spark, path, schema, list(partition_by)
        self.files = self._path("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}" if name else self.path)

    def manifest(self) -> Manifest:
        """The newest manifest; an empty one if nothing was written yet."""
        folder = self._path("manifests")
        if not self.files.exists(folder):
            return Manifest()
        names = [status.getPath().getName() for status in self.files.listStatus(folder)]
        versions = [int(name[:-5]) for name in names if name.endswith(".json") and name[:-5].isdigit()]
        if not versions:
            return Manifest()
        stream = self.files.open(self._path(f"manifests/{max(versions)}.json"))
        try:
            return Manifest(**json.loads(bytes(stream.readAllBytes())))
        finally:
            stream.close()

    def _commit(self, manifest: Manifest) -> None:
        """Put a manifest in force. It appears under its name only when whole; of two writers of one version one fails."""
        draft = self._path(f"manifests/{uuid.uuid4().hex}.draft")
        stream = self.files.create(draft, False)
        stream.write(json.dumps(vars(manifest)).encode())
        stream.close()
        name = self._path(f"manifests/{manifest.version}.json")
        if self.files.exists(name) or not self.files.rename(draft, name):
            raise RuntimeError(f"{self.path} was changed by another writer; merge again")

    def _frame(self, partitions: dict[str, str]) -> DataFrame:
        if not partitions:
            return self.spark.createDataFrame([], self.schema)
        paths = [f"{self.path}/data/write={write}/{partition}" for partition, write in partitions.items()]
        table = self.spark.read.schema(self.schema).option("basePath", f"{self.path}/data").parquet(*paths)
        return table.select(*self.schema.names)

    def read(self) -> DataFrame:
        """The table as of the newest manifest."""
        return self._frame(self.manifest().partitions)

    def _write(self, rows: DataFrame) -> tuple[str, dict[str, str]]:
        """Write rows into a new folder; returns its id and the partitions it holds."""
        write, depth = uuid.uuid4().hex, len(self.partition_by)
        rows.select(*self.schema.names).hint("rebalance", *self.partition_by).write.partitionBy(
            *self.partition_by
        ).parquet(f"{self.path}/data/write={write}")
        found = self.files.globStatus(self._path("/".join([f"data/write={write}", *["*=*"] * depth]))) or []
        return write, {"/".join(status.getPath().toString().split("/")[-depth:]): write for status in found}

    def replace(self, rows: DataFrame) -> None:
        """Make ``rows`` the whole table."""
        version = self.manifest().version
        _, partitions = self._write(rows)
        self._commit(Manifest(version + 1, partitions))

    def merge(self, changes: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame], load: str | None = None) -> bool:
        """Replace each partition in which ``changes`` has rows by ``combine(its rows, its changes)``.

        A named ``load`` that was merged before changes nothing; returns whether the
        table changed.
        """
        manifest = self.manifest()
        if load is not None and load in manifest.loads:
            return False
        changes = changes.persist()
        try:
            touched = {
                tuple(_NO_VALUE if value in (None, "") else str(value) for value in row)
                for row in changes.select(*self.partition_by).distinct().collect()
            }
            old = {name: write for name, write in manifest.partitions.items() if _values(name) in touched}
            write, new = self._write(combine(self._frame(old), changes))
        finally:
            changes.unpersist()
        kept = {name: at for name, at in manifest.partitions.items() if name not in old}
        loads = manifest.loads if load is None else {**manifest.loads, load: write}
        self._commit(Manifest(manifest.version + 1, kept | new, loads))
        return True

    def written(self) -> DataFrame:
        """All rows that merges have written so far, also replaced ones, with the ``write`` that each belongs to."""
        schema = T.StructType([*self.schema.fields, T.StructField("write", T.StringType())])
        return self.spark.read.schema(schema).option("basePath", f"{self.path}/data").parquet(f"{self.path}/data")
