"""Standard jobs over the tables of a corpus folder: ``documents``, ``pages`` and ``benchmark``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.decontamination import leaked_items
from ledgerloom.llm.fill_in_middle import fill_in_middle, restored
from ledgerloom.llm.jaccard import linked_documents
from ledgerloom.llm.licenses import license_evidence
from ledgerloom.llm.main_text import main_texts
from ledgerloom.llm.mixing import mixed
from ledgerloom.llm.quality import NOT_SPACE, assessed
from ledgerloom.llm.search import best_documents
from ledgerloom.llm.secrets import joined_spans, secrets
from ledgerloom.llm.storage import saved
from ledgerloom.llm.token_counts import token_counts as counted
from ledgerloom.llm.token_shards import read_token_shards, write_token_shards
from ledgerloom.llm.warc import read_archives, write_archives
from ledgerloom.llm.word_bpe import decoded, encoded
from ledgerloom.plans.common import run_folder


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return license_evidence(table(spark, data_dir, "documents"))


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards and list what the shards hold."""
    folder = run_folder(spark, "token_shards")
    write_token_shards(table(spark, data_dir, "documents"), folder)
    return read_token_shards(spark, folder)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules for every document."""
    return assessed(table(spark, data_dir, "documents")).select(
        F.col("document.doc_id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", "base_failed", "kept",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document go into a mix with source weights 1, 2, 3, 1, 2, 3, ..."""
    documents = saved(
        table(spark, data_dir, "documents").select(
            "doc_id", "source",
            F.coalesce(F.regexp_count("text", F.lit(f"{NOT_SPACE}+")), F.lit(0)).cast("long").alias("size"),
        ),
        "source_mix",
    )
    sizes = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    mix = mixed(documents.withColumn("sources", F.array("source")))
    return mix.join(sizes, mix["source"].eqNullSafe(sizes["source"])).select(
        "doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of unigram tokens of every document."""
    return counted(table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document; a source is an owner, and its texts in one language a repository."""
    found = secrets(table(spark, data_dir, "documents"), F.concat_ws("/", "source", "lang"), F.col("source"))
    kinds = F.transform("certain", lambda x: x["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
        for kind in ("assign", "access", "hex")
    ]
    return found.select(
        "doc_id", *counts, F.sha2(joined_spans(F.col("certain")), 256).alias("base_sha256"),
        joined_spans(F.col("spans")).alias("spans"), "n_live", "n_copied",
    )


def shingle_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 per cent of their 5-word shingles, directly or through others."""
    return linked_documents(table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold most of a benchmark item, in any order."""
    return leaked_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_texts(table(spark, data_dir, "pages"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives and list what the archives hold."""
    folder = run_folder(spark, "page_archives")
    write_archives(table(spark, data_dir, "pages"), folder)
    return read_archives(spark, folder)


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def middle_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill-in-the-middle form of every document with checksums of the new and of the restored text."""
    return fill_in_middle(table(spark, data_dir, "documents")).select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restored(F.col("text"), F.col("form")), 256).alias("restored_sha256"),
    )


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and checksum of every document's word tokens, and the checksum of the text decoded from them."""
    return decoded(encoded(table(spark, data_dir, "documents"))).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"),
    )
