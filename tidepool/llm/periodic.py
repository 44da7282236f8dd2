"""Periodic runs: stretches of a text that repeat the same few words over and over.

Squares (a piece of text directly followed by itself) are caught while words are appended. Every completed block of
2^k words, aligned to its own size, is watched by a catcher for returns at a distance of 2^(k+1) - 1 to 2^(k+2) - 2
words. Any stretch that repeats at such a distance holds a whole block, so none is missed, and an appended word
has only two catchers to compare with at each block size. Comparing the words around a return gives the whole stretch, and
squares of the same stretch merge into one run. Work is about n log n for n words, however periodic they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidepool.llm.bloom import mix

SHORTEST_RUN = 12
WORDS_AT_ONCE = 1 << 17
RESULT = "runs array<struct<start:long,length:long,period:long>>, kept string"


class Runs(NamedTuple):
    """Runs in order of start, then period; ``start`` counts words from 0."""
    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


class SquareCatcher:
    """Finds all runs of at most ``longest`` words in a stream of numbered words; ``append`` takes pieces of any size."""

    def __init__(self, longest: int) -> None:
        self.size, self.longest = 0, longest
        # names[k][i] stands for the 2^k words from i on; room for more is kept behind them.
        self.names = [np.empty(WORDS_AT_ONCE, np.uint64)]
        self.named = [0]
        self.caught: list[tuple[np.ndarray, np.ndarray]] = []

    def append(self, words: np.ndarray) -> None:
        """Add words, given as numbers that are equal for equal words only."""
        before, self.size = self.size, self.size + len(words)
        self._room()
        self.names[0][before:self.size] = mix(words.astype(np.uint64) + np.uint64(1))
        for level in range(len(self.names)):
            begin, end = self.named[level], self.size - (1 << level) + 1
            if begin < end:
                if level:
                    half, step = self.names[level - 1], 1 << level - 1
                    self.names[level][begin:end] = mix(half[begin:end] * np.uint64(3) + half[begin + step:end + step])
                self._catch(level, begin, end)
                self.named[level] = end

    def _room(self) -> None:
        room = len(self.names[0])
        while room < self.size:
            room *= 2
        if room > len(self.names[0]):
            self.names = [np.concatenate([n, np.empty(room - len(n), np.uint64)]) for n in self.names]
        while 4 << len(self.names) <= min(self.size, self.longest) + 2:  # the next block size has room for a square
            self.names.append(np.empty(room, np.uint64))
            self.named.append(0)

    def _catch(self, level: int, begin: int, end: int) -> None:
        """Compare the blocks that start from ``begin`` to ``end`` with the two catchers whose distance fits."""
        block, names = 1 << level, self.names[level]
        first = np.arange(begin - 3 * block + 1, end - 3 * block + 1) & -block
        for catcher in (first, first + block):
            hit = np.flatnonzero(names[np.maximum(catcher, 0)] == names[begin:end])
            hit = hit[catcher[hit] >= 0]
            start, period = catcher[hit], begin + hit - catcher[hit]
            # Where the catcher before saw the same return, this one adds nothing.
            earlier = np.maximum(start - block, 0)
            new = (start < block) | (names[earlier] != names[earlier + period])
            self.caught.append((start[new], period[new]))

    def runs(self, shortest: int = SHORTEST_RUN) -> Runs:
        """All runs of at least ``shortest`` words (and twice their period) among the words so far."""
        start, period = (np.concatenate(c).astype(np.int64) for c in zip(*self.caught)) if self.caught \
            else (np.empty(0, np.int64), np.empty(0, np.int64))
        end = self._reach(start, period, 1)
        start = self._reach(start, period, -1)
        length = end - start + period
        kept = length >= np.maximum(shortest, 2 * period)
        start, length, period = start[kept], length[kept], period[kept]
        # A run is also caught at multiples of its period: the smallest one counts.
        order = np.lexsort((period, length, start))
        start, length, period = start[order], length[order], period[order]
        first = np.append(True, (np.diff(start) != 0) | (np.diff(length) != 0))[:len(start)]
        start, length, period = start[first], length[first], period[first]
        order = np.lexsort((period, start))
        return Runs(start[order], length[order], period[order])

    def _reach(self, at: np.ndarray, period: np.ndarray, way: int) -> np.ndarray:
        """How far from ``at`` words equal those one period on, rightwards (``way`` 1) or leftwards (-1)."""
        at = at.copy()
        for level in reversed(range(len(self.names))):
            block, names, moving = 1 << level, self.names[level], np.arange(len(at))
            while len(moving):
                begin = at[moving] if way > 0 else at[moving] - block
                fits = (begin >= 0) & (begin + period[moving] + block <= self.size)
                moving, begin = moving[fits], begin[fits]
                moving = moving[names[begin] == names[begin + period[moving]]]
                at[moving] += way * block
        return at


def _slices(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of each text, for as many texts at a time as have about ``WORDS_AT_ONCE`` words."""
    held, size = [], 0
    for text in texts:
        held.append((text.as_py() or b"").split())
        size += len(held[-1]) + 1
        if size >= WORDS_AT_ONCE:
            yield held
            held, size = [], 0
    if held:
        yield held


def runs_of_texts(texts: list[list[bytes]], shortest: int = SHORTEST_RUN) -> tuple[Runs, np.ndarray, np.ndarray]:
    """Runs of many texts given as words, each text's place in their common stream, and which places a run repeats."""
    places = np.cumsum([0, *(len(words) + 1 for words in texts)])
    numbers = pa.array([w for words in texts for w in words], pa.large_binary()).dictionary_encode().indices.to_numpy()
    stream = np.arange(places[-1], dtype=np.int64) + len(numbers)  # a text's end equals no other word
    stream[np.delete(np.arange(places[-1]), places[1:] - 1)] = numbers
    catcher = SquareCatcher(max(map(len, texts)))
    for begin in range(0, len(stream), WORDS_AT_ONCE):
        catcher.append(stream[begin:begin + WORDS_AT_ONCE])
    runs = catcher.runs(shortest)
    changes = np.zeros(len(stream) + 1, np.int64)
    np.add.at(changes, runs.start + runs.period, 1)
    np.add.at(changes, runs.start + runs.length, -1)
    return runs, places, np.cumsum(changes)[:-1] > 0


def periodic_runs(text: Column, shortest: int = SHORTEST_RUN) -> Column:
    """Struct of a text's ``runs`` (start, length and period in words) and ``kept``, the text with each run cut to one period.

    A run is a stretch of words in which words one period apart are equal, of at least two periods and ``shortest``
    words, that can't be extended; its period is the smallest. Words are what stands between ASCII blanks. ``kept`` joins
    the words left by single spaces. Runs come by start, then period. A null or empty text has no runs and keeps no words.
    """
    @F.arrow_udf(RESULT)
    def find(texts: pa.Array) -> pa.Array:
        counts, columns, kept = [0], [], []
        for words in _slices(texts):
            runs, places, repeated = runs_of_texts(words, shortest)
            owner = np.searchsorted(places, runs.start, side="right") - 1
            counts.extend(np.bincount(owner, minlength=len(words)))
            columns.append((runs.start - places[owner], runs.length, runs.period))
            for own, begin in zip(words, places):
                gone = repeated[begin:begin + len(own)]
                kept.append(b" ".join([w for w, g in zip(own, gone.tolist()) if not g] if gone.any() else own))
        parts = [pa.array(np.concatenate(c), pa.int64()) for c in zip(*columns)] or [pa.array([], pa.int64())] * 3
        runs = pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()),
                                        pa.StructArray.from_arrays(parts, ["start", "length", "period"]))
        return pa.StructArray.from_arrays([runs, pa.array(kept, pa.binary()).cast(pa.string())], ["runs", "kept"])
    return find(text.cast("binary"))
