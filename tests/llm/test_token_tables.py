import os
import zlib

import numpy as np
from corpus import SCHEMA, documents, odd_rows, prose
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from ledgerloom.llm.token_counts import UnigramCounter, token_counts, zipf_vocabulary
from ledgerloom.llm.token_shards import ChunkEncoder, PerfectHash, Shard, read_manifest, read_token_shards, write_token_shards

TOKENIZERS = os.environ["TOKENIZER_DIR"]


def unigram_tokenizer(vocabulary):
    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary], unk_id=0))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always")
    return tokenizer


def test_counts_equal_the_library_on_whole_texts(spark):
    vocabulary = zipf_vocabulary(os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    # An unknown character costs as much in the library only if its own entry isn't the least likely one.
    tokenizer = unigram_tokenizer(vocabulary)
    rows = odd_rows()
    expected = [(r[0], len(tokenizer.encode(r[1] or "", add_special_tokens=False).ids)) for r in rows]
    got = [tuple(r) for r in token_counts(documents(spark, rows)).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


@settings(max_examples=300, deadline=None)
@given(st.text("ab▁ cé\n", max_size=14))
def test_equal_scores_are_settled_as_in_the_library(text):
    vocabulary = [("▁", -2.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("ba", -2.0), ("aba", -3.0), ("▁a", -3.0), ("bb", -1.5)]
    expected = len(unigram_tokenizer(vocabulary).encode(text, add_special_tokens=False).ids)
    assert UnigramCounter(vocabulary).count(text) == expected


@settings(max_examples=300, deadline=None)
@given(st.text("ab1'. \t\n\x1c\x85  é漢", max_size=20) | st.lists(st.text("aé1.'\\n", min_size=1), max_size=5).map(" ".join))
def test_chunks_are_encoded_like_whole_texts(text):
    encoder = test_chunks_are_encoded_like_whole_texts.encoder
    ids = np.frombuffer(encoder.encode(text), encoder.kind).tolist()
    assert ids == encoder.tokenizer.encode(text, add_special_tokens=False).ids


test_chunks_are_encoded_like_whole_texts.encoder = ChunkEncoder(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(["<|endoftext|>", "a", " ", "<|", "endoftext", "|>", "é\n", " the end"])).map("".join))
def test_special_tokens_in_texts_are_encoded_as_by_the_library(text):
    encoder = test_chunks_are_encoded_like_whole_texts.encoder
    assert np.frombuffer(encoder.encode(text), encoder.kind).tolist() == FRESH.encode(text, add_special_tokens=False).ids


FRESH = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))


def test_perfect_hash_fills_every_slot_once():
    keys = np.unique(np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 20_000))
    assert sorted(PerfectHash.of(keys).slots(keys)) == list(range(len(keys)))
    assert len(PerfectHash.of(keys[:0]).slots(keys[:0])) == 0


def test_shards_hold_all_documents_in_key_order(spark, tmp_path):
    rows = odd_rows() + [(100 + i, prose(i, i), "s") for i in range(50)]
    folder = f"file://{tmp_path}/shards"
    write_token_shards(documents(spark, rows), folder)
    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    expected, start = [], 0
    for key, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((key, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    got = [tuple(r) for r in read_token_shards(spark, folder).orderBy("start").collect()]
    assert got == expected

    line = next(r for r in read_manifest(spark, folder).collect() if r.low is not None and r.low <= 101 <= r.high)
    shard = Shard(folder, line.shard)
    row = shard.lookup(np.array([101, 10**9]))
    assert shard.ids(int(row[0])).tolist() == [*tokenizer.encode(prose(1, 1), add_special_tokens=False).ids, 2]
    assert row[1] == -1


def test_empty_table(spark, tmp_path):
    empty = spark.createDataFrame([], SCHEMA)
    write_token_shards(empty, f"file://{tmp_path}/shards")
    assert read_token_shards(spark, f"file://{tmp_path}/shards").collect() == []
    assert token_counts(empty).collect() == []
