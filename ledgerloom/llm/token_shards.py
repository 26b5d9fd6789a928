"""Token ids of documents in binary shards with constant-time access by document key.

A shard is one file: the ids of its documents one after another, then an index.
The index is a minimal perfect hash of the document keys: a key leads to its slot
by a few bit tests, without a search and without storing the keys' order. The slot
holds the key's fingerprint, which turns away keys that the shard doesn't hold, the
key itself, and where the document's ids begin and end.

Layout (little-endian): ids, 2 or 4 bytes each | index arrays as one Arrow record
batch in IPC format | length of the index (8 bytes) | bytes per id (8 bytes) |
``TOKSHARD``.
"""

from __future__ import annotations

import json
import os
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm.shingles import mix
from ledgerloom.llm.storage import filesystem

MAGIC = b"TOKSHARD"
#: A shard is closed once it holds this many ids.
SHARD_IDS = 16_000_000
#: Chunks of text whose ids a Python worker remembers.
REMEMBERED_CHUNKS = 1_000_000
#: Longer chunks, such as paragraphs without spaces, are encoded each time.
LONGEST_REMEMBERED = 64

#: Unicode white space. Byte-level BPE never merges across it, except that a word keeps the one space before it.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNKS = re.compile(f" ?[^{_WHITE}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")
_RARE_WHITE = re.compile(f"[{_WHITE}]".replace(r"\t-\r ", r"\t\v\f\r"))


class _Remembered(dict):
    """Ids of chunks by their text, encoded when first asked for; ``before`` is put in front of each chunk."""

    def __init__(self, tokenizer: Tokenizer, kind: np.dtype, before: str) -> None:
        self.tokenizer, self.kind, self.before = tokenizer, kind, before

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= REMEMBERED_CHUNKS:
            self.clear()
        ids = np.array(self.tokenizer.encode(self.before + chunk, add_special_tokens=False).ids, self.kind).tobytes()
        if len(chunk) <= LONGEST_REMEMBERED:
            self[chunk] = ids
        return ids


class ChunkEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct chunk between white space only once."""

    def __init__(self, tokenizer_file: str) -> None:
        tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer = tokenizer
        added = [re.escape(token.content) for token in tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(added) if added else "(?!)")
        self.kind = np.dtype("<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.chunks = _Remembered(tokenizer, self.kind, "")
        self.after_space = _Remembered(tokenizer, self.kind, " ")

    def encode(self, text: str) -> bytes:
        """The ids of a text as bytes of ``kind``. Texts with special tokens in them are encoded whole."""
        if self.added.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()
        # Where all spaces are single ones between words, each begins a chunk, whatever line ends the chunk holds.
        plain = text and text[0] != " " != text[-1] and not (
            "  " in text or "\n " in text or " \n" in text or _RARE_WHITE.search(text)
        )
        if plain:
            first, *others = text.split(" ")
            return self.chunks[first] + b"".join(map(self.after_space.__getitem__, others))
        return b"".join(map(self.chunks.__getitem__, _CHUNKS.findall(text)))


@cache
def _encoder(tokenizer_file: str) -> ChunkEncoder:
    """One encoder per Python worker, so that its memory serves all tasks of the worker."""
    return ChunkEncoder(tokenizer_file)


def _level_bits(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys ^ mix(np.full(1, level + 1, np.uint64))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Minimal perfect hash of distinct 64-bit keys.

    Each level has a bit array. Keys that fall alone on a bit set it; the others go
    on to the next level. A key's slot is the number of bits set before its own.
    """

    def __init__(self, levels: list[np.ndarray]) -> None:
        self.levels = levels
        totals = np.cumsum([0, *(int(level.sum()) for level in levels)])
        self.before = [total + np.cumsum(level) - level for total, level in zip(totals, levels)]

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        keys = keys.astype(np.int64).view(np.uint64)
        while len(keys):
            size = len(keys) + len(keys) // 2 + 1
            bits = _level_bits(keys, len(levels), size)
            alone = np.bincount(bits, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[bits]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot; -1, or the slot of another key, for keys it wasn't built from."""
        keys = keys.astype(np.int64).view(np.uint64)
        slots = np.full(len(keys), -1, np.int64)
        for number, level in enumerate(self.levels):
            open_keys = np.flatnonzero(slots < 0)
            bits = _level_bits(keys[open_keys], number, len(level))
            hit = level[bits]
            slots[open_keys[hit]] = self.before[number][bits[hit]]
        return slots


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.astype(np.int64).view(np.uint64) + np.uint64(0x5BD1E995)) >> np.uint64(48)).astype(np.uint16)


class ShardWriter:
    """Writes one shard under a temporary name and gives it its final name when it is whole."""

    def __init__(self, folder: str, name: str, kind: np.dtype) -> None:
        self.files, root = filesystem(folder)
        self.files.create_dir(root, recursive=True)
        self.path, self.name, self.kind = posixpath.join(root, name), name, kind
        self.temporary = f"{self.path}.{uuid.uuid4().hex}.tmp"
        self.out = self.files.open_output_stream(self.temporary)
        self.keys: list[int | None] = []
        self.ends: list[int] = []
        self.n_ids = 0

    def add(self, key: int | None, ids: bytes) -> None:
        self.out.write(ids)
        self.n_ids += len(ids) // self.kind.itemsize
        self.keys.append(key)
        self.ends.append(self.n_ids)

    def close(self) -> dict:
        """Write the index and return the shard's line of the manifest."""
        ends = np.array(self.ends, np.int64)
        starts = np.concatenate([np.zeros(1, np.int64), ends[:-1]])
        # The hash covers each key's first document; repeats and documents without a key follow behind the slots.
        first: dict[int, int] = {}
        rest = []
        for place, key in enumerate(self.keys):
            if key is None or key in first:
                rest.append(place)
            else:
                first[key] = place
        keys = np.array(list(first), np.int64)
        hashed = PerfectHash.of(keys)
        order = np.empty(len(keys), np.int64)
        order[hashed.slots(keys)] = np.array(list(first.values()), np.int64)
        order = np.concatenate([order, np.array(rest, np.int64)])
        stored = pa.array(self.keys, pa.int64()).take(pa.array(order))
        index = pa.RecordBatch.from_arrays(
            [
                stored,
                pa.array(fingerprints(np.asarray(stored.fill_null(0)))),
                pa.array(starts[order]),
                pa.array(ends[order]),
            ],
            schema=pa.schema(
                [("key", pa.int64()), ("fingerprint", pa.uint16()), ("start", pa.int64()), ("end", pa.int64())],
                {"hashed": str(len(keys)), "levels": json.dumps([len(level) for level in hashed.levels])},
            ),
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, index.schema) as stream:
            stream.write_batch(index)
        bits = b"".join(np.packbits(level, bitorder="little").tobytes() for level in hashed.levels)
        body = len(bits).to_bytes(8, "little") + bits + sink.getvalue().to_pybytes()
        self.out.write(body)
        self.out.write(len(body).to_bytes(8, "little") + self.kind.itemsize.to_bytes(8, "little") + MAGIC)
        self.out.close()
        self.files.move(self.temporary, self.path)
        known = [key for key in self.keys if key is not None]
        return {"shard": self.name, "n_documents": len(self.keys), "n_ids": self.n_ids,
                "low": min(known, default=None), "high": max(known, default=None)}


class Shard:
    """A shard opened for reading; the ids stay in the file until they are asked for."""

    def __init__(self, folder: str, name: str) -> None:
        files, root = filesystem(folder)
        self.file = files.open_input_file(posixpath.join(root, name))
        size = self.file.size()
        tail = self.file.read_at(24, size - 24)
        if tail[16:] != MAGIC:
            raise ValueError(f"{name} is no token shard")
        length, width = int.from_bytes(tail[:8], "little"), int.from_bytes(tail[8:16], "little")
        self.kind = np.dtype(f"<u{width}")
        body = self.file.read_at(length, size - 24 - length)
        n_bits = int.from_bytes(body[:8], "little")
        with pa.ipc.open_stream(pa.py_buffer(body[8 + n_bits :])) as stream:
            self.index = stream.read_next_batch()
        about = self.index.schema.metadata
        self.hashed, levels, at = int(about[b"hashed"]), [], 8
        for n in json.loads(about[b"levels"]):
            packed = np.frombuffer(body, np.uint8, (n + 7) // 8, at)
            levels.append(np.unpackbits(packed, count=n, bitorder="little").astype(bool))
            at += len(packed)
        self.slots = PerfectHash(levels).slots

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Rows of ``index`` that hold the keys; -1 for keys that the shard doesn't hold."""
        slots = self.slots(keys)
        if self.hashed:
            stored = np.asarray(self.index.column("fingerprint"))[slots]
            maybe = (slots >= 0) & (stored == fingerprints(keys))
            held = np.asarray(self.index.column("key").fill_null(0))[slots]
            slots = np.where(maybe & (held == keys), slots, -1)
        return slots

    def ids(self, row: int) -> np.ndarray:
        """Token ids of the document in a row of ``index``."""
        start, end = self.index.column("start")[row].as_py(), self.index.column("end")[row].as_py()
        width = self.kind.itemsize
        return np.frombuffer(self.file.read_at((end - start) * width, start * width), self.kind)


def write_token_shards(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str | None = None,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write all documents in ascending key order to new shards in ``folder``; return the manifest.

    ``folder`` must be reachable from all executors. Documents without a key come
    first. A null or empty text holds ``end_id`` alone, which ends every document.
    A manifest row has the shard's name, its documents, ids and range of keys, and
    ``first_id``, the ids in all shards before it. Only shards listed there are
    part of the output: a task that is repeated leaves its earlier files unlisted.
    The tokenizer is a byte-level BPE file of the ``tokenizers`` library, by default
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(path)
        end = np.array([end_id], encoder.kind).tobytes()
        attempt, written, writer = uuid.uuid4().hex[:12], [], None
        for batch in batches:
            for key, text in zip(*batch.columns):
                writer = writer or ShardWriter(folder, f"{attempt}-{len(written):05d}.tokens", encoder.kind)
                writer.add(key.as_py(), encoder.encode(text.as_py() or "") + end)
                if writer.n_ids >= SHARD_IDS:
                    written.append(writer.close())
                    writer = None
        if writer:
            written.append(writer.close())
        if written:
            yield pa.RecordBatch.from_pylist(
                [{"part": number, **line} for number, line in enumerate(written)],
                pa.schema([("part", pa.int32()), ("shard", pa.string()), ("n_documents", pa.int64()),
                           ("n_ids", pa.int64()), ("low", pa.int64()), ("high", pa.int64())]),
            )

    spark = documents.sparkSession
    tables = (
        documents.select(F.col(id_col).cast("long").alias("key"), F.col(text_col).alias("text"))
        .repartitionByRange("key")
        .sortWithinPartitions("key")
        .mapInArrow(run, "part int, shard string, n_documents long, n_ids long, low long, high long")
        .withColumn("task", F.spark_partition_id())
    )
    # One line per shard: small enough to number on the driver.
    lines = sorted(tables.collect(), key=lambda line: (line.task, line.part))
    rows, first = [], 0
    for line in lines:
        rows.append((line.shard, line.n_documents, line.n_ids, line.low, line.high, first))
        first += line.n_ids
    manifest = spark.createDataFrame(
        rows, "shard string, n_documents long, n_ids long, low long, high long, first_id long"
    )
    manifest.coalesce(1).write.json(posixpath.join(folder, "manifest"))
    return manifest


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(
        "shard string, n_documents long, n_ids long, low long, high long, first_id long"
    ).json(posixpath.join(folder, "manifest"))


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the shards in ``folder``: key, place among all ids, number of ids and their CRC-32.

    Every key is found again through the index. ``ids_crc32`` covers the ids as
    little-endian unsigned 32-bit numbers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, first in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                shard = Shard(folder, name)
                keys = shard.index.column("key")
                found = shard.lookup(np.asarray(keys.slice(0, shard.hashed)))
                rows = np.concatenate([found, np.arange(shard.hashed, len(keys))])
                if (found < 0).any() or len(np.unique(rows)) != len(keys):
                    raise ValueError(f"the index of {name} is damaged")
                rows = rows[np.argsort(np.asarray(shard.index.column("start"))[rows])]
                index = shard.index.take(pa.array(rows))
                crc = [zlib.crc32(shard.ids(row).astype("<u4").tobytes()) for row in rows.tolist()]
                starts, ends = (np.asarray(index.column(x)) for x in ("start", "end"))
                yield pa.RecordBatch.from_arrays(
                    [index.column("key"), pa.array(starts + first), pa.array(ends - starts), pa.array(crc, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    shards = read_manifest(spark, folder).select("shard", "first_id")
    count = max(1, shards.count())
    return shards.repartition(min(count, 10_000), "shard").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
