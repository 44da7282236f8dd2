"""Bloom filters over (hash, level) entries: one of fixed size, built in segments on the executors, and others sized to their entries."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Powers of two, so that a bit mask finds the place within a segment.
FILTER_BITS = 1 << 28
SEGMENTS = 256
PROBES = 5
# Bits an entry needs for about one false answer in a hundred.
ENTRY_BITS = 10
# A smaller filter's segments would be filled too unevenly.
LEAST_BITS = 1 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each number."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def unmix(values: np.ndarray) -> np.ndarray:
    """The numbers that ``mix`` makes ``values`` of."""
    values = values ^ (values >> np.uint64(32))
    for factor, shift in ((0xBF58476D1CE4E5B9, 29), (0x9E3779B97F4A7C15, 31)):
        values = values * np.uint64(pow(factor, -1, 1 << 64))
        values = values ^ (values >> np.uint64(shift)) ^ (values >> np.uint64(2 * shift))
    return values


def _steps(hashes: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    first = mix(hashes + np.uint64(level * 0xD6E8FEB86659FD93 % 2 ** 64))
    return first, mix(first) | np.uint64(1)


def _place(hashes: np.ndarray, first: np.ndarray, step: np.ndarray, probe: int, bits: int) -> np.ndarray:
    """Bit position of one probe among ``bits``, inside the segment that the hash's first byte names."""
    size = np.uint64(bits // SEGMENTS)
    return (hashes >> np.uint64(56)) * size + ((first + np.uint64(probe) * step) & (size - np.uint64(1)))


def bit_places(hashes: np.ndarray, level: int, bits: int = FILTER_BITS) -> np.ndarray:
    """Bit positions (a row per probe) of (hash, level) in a filter of ``bits``."""
    first, step = _steps(hashes, level)
    return np.stack([_place(hashes, first, step, probe, bits) for probe in range(PROBES)])


def fitted_filter(hashes: np.ndarray, level: np.ndarray) -> bytes:
    """A filter as large as its entries need: each hash for all levels from 0 up to its own."""
    entries = int(level.sum()) + len(level)
    bits = np.zeros(max(LEAST_BITS, 1 << (ENTRY_BITS * entries).bit_length()), np.uint8)
    for j in range(int(level.max()) + 1):
        bits[bit_places(hashes[level >= j], j, len(bits)).ravel()] = 1
    return np.packbits(bits, bitorder="little").tobytes()


def holds(bits: np.ndarray, hashes: np.ndarray, level: int = 0) -> np.ndarray:
    """Whether each (hash, level) is in the filter; a few absent ones are said to be."""
    out, left = np.zeros(len(hashes), bool), np.arange(len(hashes))
    first, step = _steps(hashes, level)
    for probe in range(PROBES):  # most absent ones are gone after a probe or two
        place = _place(hashes[left], first[left], step[left], probe, 8 * len(bits))
        left = left[(bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1]
    out[left] = True
    return out


def build_filter(entries: DataFrame, lowest: int = 0) -> np.ndarray:
    """The filter's bytes from rows of ``gram`` (hash) and ``level``, each entered for all levels from ``lowest`` up to its own.

    The driver receives ``FILTER_BITS``, whatever the number of rows; an overfull filter says yes more often.
    """
    each = FILTER_BITS // SEGMENTS

    def segment(rows: pd.DataFrame) -> pd.DataFrame:
        hashes, level = rows["gram"].to_numpy().view(np.uint64), rows["level"].to_numpy()
        bits = np.zeros(each, np.uint8)
        for j in range(lowest, int(level.max()) + 1):
            bits[(bit_places(hashes[level >= j], j) % np.uint64(each)).ravel()] = 1
        return pd.DataFrame({"part": [rows["part"].iloc[0]], "bits": [np.packbits(bits, bitorder="little").tobytes()]})
    parts = entries.select(F.shiftrightunsigned("gram", 56).cast("int").alias("part"), "gram", "level") \
        .groupBy("part").applyInPandas(segment, "part int, bits binary")
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in parts.toLocalIterator():
        out[row["part"] * each // 8:(row["part"] + 1) * each // 8] = np.frombuffer(row["bits"], np.uint8)
    return out
