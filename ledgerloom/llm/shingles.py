"""Word and shingle hashes of whole texts, computed on Arrow buffers without a Python loop over words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SLICE_BYTES = 1 << 19

#: Bytes that end words: ASCII white space, or all of ASCII but letters and digits.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
NO_LETTERS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (a bijection)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _byte_values() -> np.ndarray:
    """One odd 64-bit value per byte; A-Z share those of a-z."""
    lower = np.arange(256, dtype=np.uint64)
    lower[65:91] += np.uint64(32)
    return mix(lower + np.uint64(1)) | np.uint64(1)


_BYTES = _byte_values()


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest slice seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * _SLICE_BYTES)
            self.up, self.down = (
                np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, b, np.uint64)]))
                for b in (_BASE, _BASE_INVERSE)
            )
        return self.up, self.down


_POWERS = _Powers()


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row and the n + 1 offsets between them; null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets


def _slices(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of whole texts of about _SLICE_BYTES each, so that scratch arrays stay small."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + _SLICE_BYTES, "right")) - 1
        last = max(first + 1, last)
        yield first, last
        first = last


def word_hashes(texts: pa.Array, breaks: np.ndarray = WHITE_SPACE) -> Iterator[np.ndarray]:
    """Hashes of each text's words in order; words end at the bytes in ``breaks``, A-Z count as a-z."""
    data, offsets = _buffers(texts)
    for first, last in _slices(offsets):
        at = offsets[first : last + 1] - offsets[first]
        part = data[offsets[first] : offsets[last]]
        if not len(part):
            yield from (np.zeros(0, np.uint64) for _ in range(last - first))
            continue
        word = ~breaks[part]
        begins, ends = word.copy(), word.copy()
        begins[1:] &= ~word[:-1]
        ends[:-1] &= ~word[1:]
        edge = at[(at > 0) & (at < len(part))]
        begins[edge] = word[edge]
        ends[edge - 1] = word[edge - 1]
        starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        up, down = _POWERS.upto(len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTES[part] * up[: len(part)], out=sums[1:])
        hashes = mix((sums[stops] - sums[starts]) * down[starts])
        cuts = np.searchsorted(starts, at)
        for i in range(last - first):
            yield hashes[cuts[i] : cuts[i + 1]]


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words; of the whole text if it is shorter; none without words."""
    if not len(words):
        return words
    width = min(width, len(words))
    total = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        total = total * _BASE + words[i : len(words) - width + 1 + i]
    return mix(total + np.uint64(width))


class RunningHash:
    """Hashes of runs of words, each in time that doesn't grow with the run."""

    def __init__(self, words: np.ndarray) -> None:
        up, self.down = _POWERS.upto(len(words) + 1)
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(mix(words) * up[: len(words)], out=self.sums[1:])

    def windows(self, starts: np.ndarray, width: int) -> np.ndarray:
        return (self.sums[starts + width] - self.sums[starts]) * self.down[starts]


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes in ascending order."""
    for words in word_hashes(texts):
        yield np.unique(shingle_hashes(words, width))
