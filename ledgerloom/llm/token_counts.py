"""Token counts of a unigram tokenizer without building the tokens.

A word's best segmentation is found by dynamic programming over the vocabulary
entries that an Aho-Corasick automaton finds in it. Only the best score and the
number of pieces up to each character are carried along. Of equal scores the one
whose last piece begins first wins, and neighbouring unknown characters count as
one token, as in the ``Unigram`` model of the ``tokenizers`` library behind a
``Metaspace`` pre-tokenizer.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator, Sequence
from functools import cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: How far below the least likely piece an unknown character scores.
UNKNOWN_PENALTY = 10.0
#: Words whose counts a Python worker remembers.
REMEMBERED_WORDS = 1_000_000
#: Longer words, such as paragraphs without spaces, are counted each time.
LONGEST_REMEMBERED = 64


def zipf_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """The pieces of a sentencepiece model, most frequent first, with log probabilities by Zipf's law.

    Models of the BPE kind store merge ranks in place of probabilities; the rank
    of a piece then gives its probability.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [
        model.id_to_piece(i)
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]
    total = math.log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return [(piece, -math.log(rank) - total) for rank, piece in enumerate(pieces, 1)]


class UnigramCounter:
    """Counts tokens by a vocabulary of ``(piece, log probability)``."""

    def __init__(self, vocabulary: Sequence[tuple[str, float]]) -> None:
        self.matches = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.matches.add_word(piece, (len(piece), score))
        if vocabulary:
            self.matches.make_automaton()
        self.known = {piece for piece, _ in vocabulary if len(piece) == 1}
        self.unknown = min((score for _, score in vocabulary), default=0.0) - UNKNOWN_PENALTY
        self.remembered: dict[str, int] = {}

    def _word(self, word: str) -> int:
        """Tokens of one word; it begins with the space mark."""
        ending: list[list[tuple[int, float]]] = [[] for _ in range(len(word))]
        if len(self.matches):
            for end, match in self.matches.iter(word):
                ending[end].append(match)
        # Up to each character: score, tokens, and whether the last one is unknown.
        best: list[tuple[float, int, bool]] = [(0.0, 0, False)]
        for end, found in enumerate(ending):
            top = None
            for size, score in sorted(found, reverse=True):
                before = best[end + 1 - size]
                if top is None or score + before[0] > top[0]:
                    top = (score + before[0], before[1] + 1, False)
            if word[end] not in self.known:
                before = best[end]
                if top is None or self.unknown + before[0] > top[0]:
                    top = (self.unknown + before[0], before[1] + (not before[2]), True)
            best.append(top)
        return best[-1][1]

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; 0 for a null or empty one."""
        if not text:
            return 0
        words = text.replace(SPACE, " ").split(" ")
        if not words[0]:
            del words[0]
        total, remembered = 0, self.remembered
        for word in words:
            tokens = remembered.get(word)
            if tokens is None:
                tokens = self._word(SPACE + word)
                if len(remembered) >= REMEMBERED_WORDS:
                    remembered.clear()
                if len(word) <= LONGEST_REMEMBERED:
                    remembered[word] = tokens
            total += tokens
        return total


@cache
def _counter(model_file: str) -> UnigramCounter:
    """One counter per Python worker, so that its memory serves all tasks of the worker."""
    return UnigramCounter(zipf_vocabulary(model_file))


def token_counts(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    model_file: str | None = None,
) -> DataFrame:
    """``doc_id, n_tokens`` for every input row; a null or empty text has 0 tokens.

    ``model_file`` is a sentencepiece model whose pieces make the vocabulary, at
    the same path on all machines; by default ``piece_bpe_32k.model`` in the folder
    that the environment variable TOKENIZER_DIR names. Other columns are ignored.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(path)
        for batch in batches:
            counts = [counter.count(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

    return documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, "doc_id long, n_tokens long"
    )
