"""A minimal acyclic transducer from words to numbers, held in flat arrays that processes can map from one file.

Words that end alike share their last states. Each transition carries a number, and
the numbers on a word's way add up to its place in the sorted list of words. A second
table gives the output of each place, here the word's token ids.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

#: Transitions are sorted by state * 256 + byte.
_BYTES = 256
#: The place of words that the lexicon doesn't hold.
MISSING = -1


class _Builder:
    """Adds words in ascending order of their bytes; states that can't change any more are shared with equal ones."""

    def __init__(self) -> None:
        self.shared: dict[tuple, int] = {}
        self.states: list[tuple[bool, tuple]] = []
        self.words_below: list[int] = []
        self.last = b""
        #: States on the way of the last word: whether a word ends there, and ``(byte, state)`` of finished branches.
        self.open: list[list] = [[False, []]]

    def _finish(self, depth: int) -> None:
        while len(self.open) > depth + 1:
            final, branches = self.open.pop()
            key = (final, tuple(branches))
            state = self.shared.get(key)
            if state is None:
                state = self.shared[key] = len(self.states)
                self.states.append(key)
                self.words_below.append(final + sum(self.words_below[s] for _, s in branches))
            self.open[-1][1].append((self.last[len(self.open) - 1], state))

    def add(self, word: bytes) -> None:
        same = 0
        for a, b in zip(word, self.last):
            if a != b:
                break
            same += 1
        self._finish(same)
        self.last = word
        self.open += [[False, []] for _ in range(len(word) - same)]
        self.open[-1][0] = True

    def root(self) -> int:
        self._finish(0)
        self.states.append((self.open[0][0], tuple(self.open[0][1])))
        return len(self.states) - 1


class Lexicon:
    """Looks up many words at once, one byte of each at a time."""

    def __init__(self, arrays: dict[str, np.ndarray]) -> None:
        self.arrays = arrays
        self.keys, self.targets, self.steps = arrays["keys"], arrays["targets"], arrays["steps"]
        self.final, self.ends, self.ids = arrays["final"], arrays["ends"], arrays["ids"]

    @classmethod
    def of(cls, entries: Iterable[tuple[str, list[int]]]) -> Lexicon:
        """Compile distinct words with their token ids."""
        entries = sorted((word.encode(), ids) for word, ids in entries)
        builder = _Builder()
        for word, _ in entries:
            builder.add(word)
        root = builder.root()
        keys, targets, steps = [], [], []
        for state, (final, branches) in enumerate(builder.states):
            before = int(final)
            for byte, target in branches:
                keys.append((root - state) * _BYTES + byte)
                targets.append(root - target)
                steps.append(before)
                before += builder.words_below[target]
        order = np.argsort(np.array(keys, np.int64))
        return cls({
            "keys": np.array(keys, np.int64)[order],
            "targets": np.array(targets, np.int64)[order],
            "steps": np.array(steps, np.int64)[order],
            "final": np.array([final for final, _ in reversed(builder.states)], np.int64),
            "ends": np.cumsum([0, *(len(ids) for _, ids in entries), 0]),
            "ids": np.array([i for _, ids in entries for i in ids], "<u4"),
        })

    def write(self, file: pa.NativeFile) -> None:
        batch = pa.RecordBatch.from_pydict({name: pa.array([a]) for name, a in self.arrays.items()})
        with pa.ipc.new_stream(file, batch.schema) as writer:
            writer.write_batch(batch)

    @classmethod
    def mapped(cls, path: str) -> Lexicon:
        """The lexicon in a local file, read by memory mapping: all processes of a machine share its pages."""
        batch = pa.ipc.open_stream(pa.memory_map(path)).read_next_batch()
        return cls({name: batch[name].flatten().to_numpy() for name in batch.schema.names})

    def places(self, words: list[bytes]) -> np.ndarray:
        """Each word's place in the sorted list, or ``MISSING``."""
        places = np.zeros(len(words), np.int64)
        if not len(self.keys):
            return places + (MISSING if not self.final[0] else np.where([not w for w in words], 0, MISSING))
        lengths = np.array([len(word) for word in words], np.int64)
        text = np.frombuffer(b"".join(words), np.uint8)
        starts = np.cumsum(lengths) - lengths
        states = np.zeros(len(words), np.int64)
        going = np.flatnonzero(lengths)
        depth = 0
        while len(going):
            keys = states[going] * _BYTES + text[starts[going] + depth]
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            known = self.keys[at] == keys
            places[going[~known]] = MISSING
            going, at = going[known], at[known]
            places[going] += self.steps[at]
            states[going] = self.targets[at]
            depth += 1
            going = going[lengths[going] > depth]
        return np.where((places != MISSING) & (self.final[states] == 1), places, MISSING)

    def outputs(self, places: np.ndarray) -> list[bytes | None]:
        """The ids at each place as little-endian 32-bit numbers; None where the word is missing."""
        held = np.maximum(places, 0)
        spans = zip(places.tolist(), (4 * self.ends[held]).tolist(), (4 * self.ends[held + 1]).tolist())
        ids = memoryview(self.ids).cast("B")
        return [None if place == MISSING else bytes(ids[start:end]) for place, start, end in spans]
