"""Token ids of a byte-pair tokenizer for words, and the way back.

Such a tokenizer never merges across white space, so a text's ids are those of its
words in a row. The most frequent words of all documents are compiled into a lexicon
(see ``lexicon``) that every machine maps into memory. Words that it lacks are merged
by the tokenizer itself, so the result doesn't depend on what the lexicon holds.
"""

from __future__ import annotations

import math
import os
import posixpath
import re
import struct
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm.lexicon import Lexicon
from ledgerloom.llm.storage import filesystem, saved
from ledgerloom.plans.common import run_folder

#: The lexicon holds at most this many words, none longer than LONGEST_WORD characters.
LEXICON_WORDS = 200_000
LONGEST_WORD = 40
#: Texts are worked off in parts of about this many characters, cut at white space.
PART_CHARACTERS = 1 << 21

#: Unicode white space, at which the tokenizer splits.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: What stands between white space. Plain words come without a full stop or comma behind them, as no token spans both.
_WORDS = re.compile(f"[A-Za-z]++(?=[.,])|[^{_WHITE}]+")
_SPACE = re.compile(f"[{_WHITE}]")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@cache
def _tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@cache
def _lexicon(file_name: str) -> Lexicon:
    return Lexicon.mapped(SparkFiles.get(file_name))


def parts(text: str) -> Iterator[str]:
    """A text in parts of at least PART_CHARACTERS; no word is cut."""
    start = 0
    while start < len(text):
        cut = _SPACE.search(text, start + PART_CHARACTERS)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


def word_counts(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, times`` for all words of all texts that are short enough for the lexicon."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                for part in parts(text.as_py() or ""):
                    counts.update(word for word in _WORDS.findall(part) if len(word) <= LONGEST_WORD)
                    if len(counts) > LEXICON_WORDS:
                        yield packed(counts)
                        counts.clear()
        yield packed(counts)

    def packed(counts: Counter[str]) -> pa.RecordBatch:
        columns = [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["word", "times"])

    found = documents.select(F.col(text_col).alias("text")).mapInArrow(run, "word string, times long")
    return found.groupBy("word").agg(F.sum("times").alias("times"))


def frequent_words(counts: DataFrame, most: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words, at most ``most`` of them: all whose frequency class fits in whole."""
    classes = counts.groupBy(F.floor(8 * F.log2("times")).alias("class")).count().orderBy(F.desc("class")).collect()
    total, lowest = 0, math.inf
    for row in classes:
        total += row["count"]
        if total > most:
            break
        lowest = row["class"]
    if lowest == math.inf:
        return []
    return [row.word for row in counts.where(F.floor(8 * F.log2("times")) >= lowest).select("word").collect()]


def share_lexicon(spark: SparkSession, words: list[str], tokenizer_file: str) -> str:
    """Compile words, write the lexicon to the shared folder and have Spark copy it to every machine; returns its name."""
    tokenizer = _tokenizer(tokenizer_file)
    lexicon = Lexicon.of((word, tokenizer.encode(word, add_special_tokens=False).ids) for word in words)
    folder = run_folder(spark, "lexicon")
    files, path = filesystem(folder)
    files.create_dir(path)
    name = f"{posixpath.basename(folder)}.arrow"
    with files.open_output_stream(posixpath.join(path, name)) as file:
        lexicon.write(file)
    spark.sparkContext.addFile(posixpath.join(folder, name))
    return name


def _letter_symbols(tokenizer: Tokenizer) -> dict[int, str]:
    """For Latin letters, what the tokenizer turns each into before it merges; empty unless it keeps words of them whole.

    Words of such letters can go to the merge rules directly, which saves most of the time.
    """
    if not (tokenizer.normalizer and tokenizer.pre_tokenizer):
        return {}

    def pieces(text: str) -> list[str]:
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(text))]

    letters = {c: pieces(chr(c)) for c in range(0x250) if chr(c).isalpha()}
    symbols = {c: found[0] for c, found in letters.items() if len(found) == 1}
    return symbols if pieces("".join(map(chr, symbols))) == ["".join(symbols.values())] else {}


class WordEncoder:
    """Encodes texts with a lexicon and, for all words outside it, a tokenizer."""

    def __init__(self, lexicon: Lexicon, tokenizer: Tokenizer) -> None:
        self.lexicon, self.tokenizer = lexicon, tokenizer
        self.letters = _letter_symbols(tokenizer)
        self.plain = re.compile(f"[{''.join(map(chr, self.letters))}]+" if self.letters else "(?!)")

    def merged(self, word: str) -> bytes:
        """The ids of a word by the tokenizer's merge rules."""
        if self.plain.fullmatch(word):
            ids = [token.id for token in self.tokenizer.model.tokenize(word.translate(self.letters))]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _outputs(self, words: list[str]) -> dict[str, bytes]:
        """The ids of distinct words as bytes."""
        places = self.lexicon.places([word.encode() for word in words])
        known = self.lexicon.outputs(places)
        return {word: self.merged(word) if ids is None else ids for word, ids in zip(words, known)}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        lists = [_WORDS.findall(text) for text in texts]
        outputs = self._outputs(list(set().union(*lists)))
        return [b"".join(map(outputs.__getitem__, words)) for words in lists]


def _groups(texts: list[str]) -> Iterator[list[str]]:
    """Texts in groups of about PART_CHARACTERS, so that words they share are looked up once."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= PART_CHARACTERS:
            yield group
            group, size = [], 0
    if group:
        yield group


def encoded(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_file: str | None = None
) -> DataFrame:
    """``doc_id, ids`` for every input row; ``ids`` holds the token ids as little-endian 32-bit numbers.

    The ids are those of the ``tokenizers`` library without special tokens around the
    text, truncation and padding. A null or empty text has no ids. Repeated rows come
    out equal, and other columns are ignored. ``tokenizer_file`` lies at the same path
    on all machines; by default it is ``word_bpe_49k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = tokenizer_file or default_tokenizer()
    name = share_lexicon(
        documents.sparkSession, frequent_words(saved(word_counts(documents, text_col), "word_counts")), path
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(_lexicon(name), _tokenizer(path))
        for batch in batches:
            at = 0
            for group in _groups([text or "" for text in batch.column(1).to_pylist()]):
                if len(group) == 1:
                    ids = [b"".join(encoder.encode([part])[0] for part in parts(group[0]))]
                else:
                    ids = encoder.encode(group)
                keys = batch.column(0).slice(at, len(group))
                at += len(group)
                yield pa.RecordBatch.from_arrays([keys, pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, "doc_id long, ids binary"
    )


class Decoder:
    """Turns ids into text as a tokenizer without a decoder does: pieces with a space between them."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        size = max(tokenizer.get_vocab().values(), default=-1) + 1
        self.pieces = pa.array([f"{tokenizer.id_to_token(i) or ''} " for i in range(size)], pa.large_string())

    def decode(self, ids: bytes) -> str:
        if not ids:
            return ""
        taken = self.pieces.take(pa.array(np.frombuffer(ids, "<u4")))
        return taken.buffers()[2].to_pybytes()[: np.frombuffer(taken.buffers()[1], np.int64)[len(taken)] - 1].decode()


@cache
def _decoder(path: str) -> Decoder:
    return Decoder(_tokenizer(path))


def decoded(tokens: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """``doc_id, ids, text`` for a table as ``encoded`` returns it; special tokens stay in the text, null ids give an empty one."""
    path = tokenizer_file or default_tokenizer()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _decoder(path)
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = batch.slice(at, 256)
                texts = [decoder.decode(ids.as_py()) for ids in rows.column(1)]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text string")
