"""Secrets in whole texts, told apart by how many owners and repositories publish them.

Credentials pasted from manuals turn up with many owners, and placeholders of a
template in many repositories of one owner; a live one belongs to one owner and few repositories. All candidates of the corpus are therefore counted by their distinct
repositories and owners before the looser kinds of candidates are reported.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.storage import saved

#: Kinds that are always reported: pattern, group that holds the value, least length.
CERTAIN = {
    "assign": (
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        ), 2, 6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}

#: Kinds that are reported only where few owners and repositories publish the value.
OWNED = {
    "github": re.compile(r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    "slack": re.compile(r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    "google": re.compile(r"\bAIza[A-Za-z0-9_-]{35}"),
    "jwt": re.compile(r"\beyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    "key": re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----"),
    "login": re.compile(r"\b[a-z][a-z0-9+.-]{1,20}://[^\s/:@]{1,64}:[^\s/:@]{6,64}@"),
}

KINDS = [*CERTAIN, *OWNED]

_SPAN = "struct<start:long,place:int,end:long,kind:string,value:long>"


def find_candidates(text: str | None) -> list[dict]:
    """All candidates of a text by start, then kind; code points, ``end`` exclusive.

    Matches of one kind don't overlap: the leftmost comes first. Those shorter than
    the kind demands are dropped after matching. ``value`` is a hash of the secret.
    """
    text = text or ""
    found = []
    for place, kind in enumerate(KINDS):
        pattern, group, least = CERTAIN[kind] if kind in CERTAIN else (OWNED[kind], 0, 0)
        for match in pattern.finditer(text):
            value = match[group]
            if len(value) >= least:
                digest = hashlib.blake2b(value.encode("utf-8", "surrogatepass"), digest_size=8).digest()
                found.append({"start": match.start(), "place": place, "end": match.end(), "kind": kind,
                              "value": int.from_bytes(digest, "little", signed=True)})
    return sorted(found, key=lambda x: (x["start"], x["place"]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans = pa.list_(pa.struct([("start", pa.int64()), ("place", pa.int32()), ("end", pa.int64()),
                                ("kind", pa.string()), ("value", pa.int64())]))
    for batch in batches:
        found = pa.array([find_candidates(text.as_py()) for text in batch.column(3)], spans)
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], found], ["doc_id", "repository", "owner", "found"])


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ","
    )


def secrets(
    documents: DataFrame,
    repository: Column,
    owner: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    most_owners: int = 1,
    most_repositories: int = 5,
) -> DataFrame:
    """Per input row its secrets and how widely their values are published.

    Returns ``doc_id``, ``certain`` (spans of the kinds in ``CERTAIN``), ``spans``
    (those and the spans of the kinds in ``OWNED`` whose value at most ``most_owners``
    owners publish in at most ``most_repositories`` repositories), ``n_live`` (spans of
    either sort that are so rare) and ``n_copied`` (all others: published examples).
    Each span has start, end, kind and a hash of its value. A null or empty text
    has none; a null repository or owner counts as one of its own.
    """
    scanned = saved(
        documents.select(
            F.col(id_col).cast("long").alias("doc_id"), repository.cast("string").alias("repository"),
            owner.cast("string").alias("owner"), F.col(text_col).alias("text"),
        )
        .mapInArrow(_scan, f"doc_id long, repository string, owner string, found array<{_SPAN}>")
        .withColumn("row", F.monotonically_increasing_id()),
        "secrets",
    )
    each = scanned.where(F.size("found") > 0).select("row", "repository", "owner", F.explode("found").alias("span"))
    # One row per value and publisher first: a value in a third of all texts then weighs no more than its publishers.
    publishers = each.groupBy(F.col("span.value").alias("value"), "repository", "owner").agg(F.lit(1).alias("one"))
    owners = publishers.groupBy("value").agg(
        F.count_distinct(F.struct("owner")).alias("owners"), F.count("*").alias("repositories")
    )
    live = (F.col("owners") <= most_owners) & (F.col("repositories") <= most_repositories)
    judged = (
        each.withColumn("value", F.col("span.value")).join(owners, "value").groupBy("row").agg(
            F.array_sort(F.collect_list(F.when(live | F.col("span.kind").isin(*CERTAIN), F.col("span")))).alias("spans"),
            F.count(F.when(live, True)).alias("n_live"),
            F.count(F.when(~live, True)).alias("n_copied"),
        )
    )
    return scanned.join(judged, "row", "left").select(
        "doc_id",
        F.filter("found", lambda x: x["kind"].isin(*CERTAIN)).alias("certain"),
        F.coalesce("spans", F.array().cast(f"array<{_SPAN}>")).alias("spans"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"),
        F.coalesce("n_copied", F.lit(0)).alias("n_copied"),
    )
