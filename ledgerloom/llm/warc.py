"""WARC archives of web pages: written in key order in shards, and read back.

Pages are range-sorted by key. Each task rolls its archive files by compressed
size, under temporary names that become final when a file is whole; the manifest
lists the files that belong to the output. Headers, digests and record ids are made
anew from the page alone, so equal input gives equal records. Of pages with equal
payloads one keeps the payload; the others are revisit records that name it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import posixpath
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.storage import filesystem, saved

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: An archive file is closed once it holds this many compressed bytes.
FILE_BYTES = 256_000_000

MANIFEST = "file string, n_records long, n_bytes long, low long, high long"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(key: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{key}:{digest}')}>"


def record(key: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip member with the WARC record of a page; a revisit if ``refers_to`` names another page."""
    digest = payload_digest(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    headers = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", _record_id(key, digest)),
        ("WARC-Date", date),
        ("WARC-Target-URI", quote(url or f"urn:page:{key}", safe="%/:=&?~#+!$,;'@()*[]")),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("WARC-Block-Digest", f"sha1:{payload_digest(block)}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if key is not None:
        headers.append(("Page-Key", str(key)))
    if revisit:
        headers += [("WARC-Profile", PROFILE), ("WARC-Refers-To", _record_id(refers_to, digest)),
                    ("Refers-To-Page-Key", str(refers_to))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an archive; raises ValueError where a block doesn't match its digest."""
    with gzip.GzipFile(fileobj=stream) as lines:
        while version := lines.readline():
            if not version.startswith(b"WARC/"):
                raise ValueError("not a WARC record")
            headers = {}
            while line := lines.readline().rstrip(b"\r\n"):
                name, _, value = line.decode().partition(": ")
                headers[name] = value
            block = lines.read(int(headers["Content-Length"]))
            if f"sha1:{payload_digest(block)}" != headers["WARC-Block-Digest"]:
                raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
            lines.read(4)
            yield headers, block


class ArchiveWriter:
    """Archive files of one task, each closed by size."""

    def __init__(self, folder: str, attempt: str, file_bytes: int) -> None:
        self.files, self.root = filesystem(folder)
        self.files.create_dir(self.root, recursive=True)
        self.attempt, self.file_bytes = attempt, file_bytes
        self.written: list[dict] = []
        self.out = None

    def add(self, key: int | None, packed: bytes) -> None:
        if self.out is None:
            self.line = {"file": f"{self.attempt}-{len(self.written):05d}.warc.gz", "n_records": 0, "n_bytes": 0,
                         "low": key, "high": key}
            self.out = self.files.open_output_stream(posixpath.join(self.root, self.line["file"] + ".tmp"), compression=None)
        self.out.write(packed)
        self.line["n_records"] += 1
        self.line["n_bytes"] += len(packed)
        self.line["low"], self.line["high"] = key if self.line["low"] is None else self.line["low"], key
        if self.line["n_bytes"] >= self.file_bytes:
            self.close()

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            path = posixpath.join(self.root, self.line["file"])
            self.files.move(path + ".tmp", path)
            self.written.append(self.line)
            self.out = None


def write_archives(
    pages: DataFrame,
    folder: str,
    date: str = "2000-01-01T00:00:00Z",
    least_revisit_bytes: int = 0,
    file_bytes: int = FILE_BYTES,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one record per page to new archives in ``folder``, in ascending key order; return the manifest.

    The payload is the page in UTF-8; a null page is empty. Of pages with equal
    payloads of at least ``least_revisit_bytes``, the one with the largest key is the
    response and the others revisit it; smaller ones are all responses. Pages
    without a key come first and are always responses. Rows that repeat the key and payload of a
    response are responses too. A page without an address gets one made from its key. ``folder`` must be
    reachable from all executors; files that the manifest doesn't list are leftovers
    of repeated tasks.
    """
    rows = pages.select(
        F.col(id_col).cast("long").alias("key"), F.col(url_col).cast("string").alias("url"),
        F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"),
    )
    digests = saved(
        rows.where(F.col("key").isNotNull() & (F.length("payload") >= least_revisit_bytes))
        .select("key", F.sha1("payload").alias("digest")),
        "archives",
    )
    kept = digests.groupBy("digest").agg(F.max("key").alias("refers_to"), F.min("key").alias("least"))
    revisits = digests.join(kept.where("least < refers_to"), "digest").where("key <> refers_to").distinct()
    # A revisit's note travels to its page by the same range of keys, so pages are shuffled once only.
    notes = revisits.select(
        "key", F.lit(None).cast("string").alias("url"), F.unhex("digest").alias("payload"), "refers_to"
    )
    both = rows.withColumn("refers_to", F.lit(None).cast("long")).unionAll(notes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = ArchiveWriter(folder, uuid.uuid4().hex[:12], file_bytes)
        noted: dict[bytes, int] = {}
        noted_key = None
        for batch in batches:
            for key, url, payload, refers_to in zip(*(column for column in batch.columns)):
                key, payload, refers_to = key.as_py(), payload.as_py(), refers_to.as_py()
                if key != noted_key:
                    noted, noted_key = {}, key
                if refers_to is not None:
                    noted[payload] = refers_to
                    continue
                target = noted.get(hashlib.sha1(payload).digest()) if noted else None
                writer.add(key, record(key, url.as_py(), payload, target, date))
        writer.close()
        if writer.written:
            yield pa.RecordBatch.from_pylist(
                [{"part": number, **line} for number, line in enumerate(writer.written)],
                pa.schema([("part", pa.int32()), ("file", pa.string()), ("n_records", pa.int64()),
                           ("n_bytes", pa.int64()), ("low", pa.int64()), ("high", pa.int64())]),
            )

    lines = (
        both.repartitionByRange("key")
        .sortWithinPartitions("key", F.col("refers_to").desc_nulls_last(), "url")
        .mapInArrow(run, f"part int, {MANIFEST}")
        .withColumn("task", F.spark_partition_id())
    )
    manifest = saved(lines, "archives").orderBy("task", "part").drop("task", "part")
    manifest.write.json(posixpath.join(folder, "manifest"))
    return read_manifest(pages.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(MANIFEST).json(posixpath.join(folder, "manifest"))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Per record of the archives in ``folder``: key, size and digest of the full payload, type and the page it refers to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = filesystem(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows = []
                with files.open_input_stream(posixpath.join(root, name), compression=None) as stream:
                    for headers, block in records(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        size = int(http.rpartition(b"Content-Length: ")[2])
                        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                        kind = headers["WARC-Type"]
                        if kind == "response" and (len(payload) != size or payload_digest(payload) != digest):
                            raise ValueError(f"damaged payload in {headers['WARC-Record-ID']}")
                        rows.append((headers.get("Page-Key"), size, digest, kind, headers.get("Refers-To-Page-Key")))
                keys, sizes, digests, kinds, targets = zip(*rows)
                number = lambda values: pa.array([None if v is None else int(v) for v in values], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [number(keys), pa.array(sizes, pa.int64()), pa.array(digests), pa.array(kinds), number(targets)],
                    ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"],
                )

    files = read_manifest(spark, folder).select("file")
    return files.repartition(min(max(1, files.count()), 10_000), "file").mapInArrow(
        run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )
