"""Removing passages that already stand in an earlier document, by suffix sorting.

A byte goes if a string of ``WIDTH`` bytes covering it also starts in a document with a
smaller id. Sorting every suffix of a corpus would shuffle many times its size,
so the work narrows first. Each step is exact:

1. A document equal to an earlier one goes whole.
2. Neighbouring windows with the same smallest gram hash form a run. Equal windows have equal smallest
   grams, so only runs whose gram occurs in several runs can hold a repeat.
3. A run that stands whole in an earlier document goes whole. This settles the inside of
   long passages.
4. What is left are first holders of runs that differ but share a gram, such as the edges of
   passages. They are dealt out by gram, so that equal suffixes meet in one task, which sorts them
   deep-shallow: multikey quicksort to a shallow depth, then blind tries for groups with
   longer common prefixes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tidepool.llm.bloom import build_filter, holds
from tidepool.llm.staging import Staged, if_narrow, narrow_side, stage

WIDTH = 50
# A multiple of eight.
GRAM = 24
SHALLOW_BYTES = 40
SPANS = "array<struct<start:long,end:long>>"
CHUNK_BYTES = 1 << 18
SHARD_GRAMS = 1 << 19
# Runs of one gram that add up to more bytes are compared by hashes of their windows, which need no common task.
GRAM_BYTES = 1 << 22
RUNS = "doc_id long, start int, end int, gram long, check long"
RUN_COLUMNS = ["doc_id", "start", "end", "gram", "check"]


def words_at(text: bytes, order: str) -> np.ndarray:
    """The eight bytes from each place of ``text`` on as a number, in byte order ``order``."""
    return np.ndarray(max(0, len(text) - 7), order + "u8", text, strides=(1,))


def smallest_grams(text: bytes) -> np.ndarray:
    """For each window of ``WIDTH`` bytes, the smallest hash of the ``GRAM``-byte strings in it."""
    words = np.ascontiguousarray(words_at(text, "<"))
    n = len(text) - GRAM + 1
    hashes = words[:n]
    for offset in range(8, GRAM, 8):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
        hashes += words[offset:offset + n]
    hashes = hashes * np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0x94D049BB133111EB)
    grams, size = WIDTH - GRAM + 1, 1
    while 2 * size <= grams:
        hashes, size = np.minimum(hashes[:-size], hashes[size:]), 2 * size
    return np.minimum(hashes[:len(hashes) - (grams - size)], hashes[grams - size:])


class Portion(NamedTuple):
    """Parts of texts side by side: whose they are, where each part starts, and the joined bytes."""

    docs: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    text: bytes

    @classmethod
    def of(cls, rows: list[tuple[int, int, bytes]]) -> Portion:
        docs, starts, parts = zip(*rows)
        return cls(np.array(docs), np.array(starts), np.array([len(p) for p in parts]), b"".join(parts))

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """For each place in ``text``, its row and whether a window inside that row starts there."""
        row = np.repeat(np.arange(len(self.sizes)), self.sizes)
        ends = np.cumsum(self.sizes)[row]
        return row, np.arange(len(row)) + WIDTH <= ends

    def position(self, row: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Where a place in ``text`` lies in its document."""
        return self.starts[row] + place - (np.cumsum(self.sizes) - self.sizes)[row]


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[Portion]:
    """Batches of (doc_id, text) in portions of about ``CHUNK_BYTES``; longer texts come in overlapping pieces."""
    for batch in batches:
        rows, held = [], 0
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py()
            for i in range(0, len(text) - WIDTH + 1, CHUNK_BYTES):
                rows.append((doc_id, i, text[i:i + CHUNK_BYTES + WIDTH - 1]))
                held += len(rows[-1][2])
                if held >= CHUNK_BYTES:
                    yield Portion.of(rows)
                    rows, held = [], 0
        if rows:
            yield Portion.of(rows)


def _whole_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[Portion]:
    """Batches of (doc_id, start, part, gram), sorted by gram, in portions that no gram's parts are split over."""
    rows, held, last = [], 0, None
    for batch in batches:
        for doc_id, start, part, gram in zip(*(column.to_pylist() for column in batch.columns)):
            if held >= CHUNK_BYTES and gram != last:
                yield Portion.of(rows)
                rows, held = [], 0
            rows.append((doc_id, start, part))
            held, last = held + len(part), gram
    if rows:
        yield Portion.of(rows)


def window_runs(portion: Portion) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, gram, place of the first window, end of the last) of each run of windows with one smallest gram."""
    low = smallest_grams(portion.text)
    row, inside = (x[:len(low)] for x in portion.windows())
    new = np.append(True, (low[1:] != low[:-1]) | (row[1:] != row[:-1]))
    first = np.flatnonzero(new & inside)
    last = np.flatnonzero(inside & np.append(new[1:] | ~inside[1:], True))
    return row[first], low[first], first, last + WIDTH


def _shared_grams(texts: DataFrame) -> np.ndarray:
    """Filter of the grams occurring in several runs.

    A batch sends each of its grams once, or twice if several runs have it, in one array for each shard of
    hashes. A shard's size follows ``SHARD_GRAMS``, however large the corpus.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 + 2 * size // (WIDTH - GRAM + 2) // SHARD_GRAMS
    bounds = np.array([(s << 64) // shards for s in range(1, shards)], np.uint64)

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low = [window_runs(portion)[1] for portion in _portions(iter([batch]))]
            if low:
                found, n = np.unique(np.concatenate(low), return_counts=True)
                found = np.repeat(found, np.minimum(n, 2))
                split = [(s, g.tobytes()) for s, g in enumerate(np.split(found, np.searchsorted(found, bounds))) if len(g)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*split), (pa.int64(), pa.binary()))],
                                                 names=["shard", "grams"])

    def several(table: pa.Table) -> pa.Table:
        found = np.concatenate([np.frombuffer(grams.as_buffer(), np.uint64) for grams in table["grams"]])
        found.sort()
        return pa.table({"gram": np.unique(found[1:][found[1:] == found[:-1]]).view(np.int64)})
    shared = texts.mapInArrow(grams, "shard long, grams binary").groupBy("shard").applyInArrow(several, "gram long")
    staged = Staged(shared.select("gram", F.lit(0).alias("level")), "shared-grams")
    bits = build_filter(staged.df)
    staged.drop()
    return bits


def _runs(texts: DataFrame, shared: np.ndarray) -> DataFrame:
    """The texts' runs whose gram is shared, with a hash of their bytes."""
    sent = texts.sparkSession.sparkContext.broadcast(shared)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for portion in _portions(batches):
            row, grams, first, end = window_runs(portion)
            kept = np.flatnonzero(holds(sent.value, grams))
            row, grams, first, end = row[kept], grams[kept], first[kept], end[kept]
            text = portion.text
            check = np.fromiter((xxh3_64_intdigest(text[a:b]) for a, b in zip(first.tolist(), end.tolist())), np.uint64, len(row))
            start = portion.position(row, first)
            yield _run_batch(portion.docs[row], start, start + end - first, grams.view(np.int64), check.view(np.int64))
    return texts.mapInArrow(runs, RUNS)


def _run_batch(*columns: np.ndarray) -> pa.RecordBatch:
    types = pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=RUN_COLUMNS[:len(columns)])


class BlindTrie:
    """Strings of one length in order; inner nodes know only where their strings branch, not what they share."""

    def __init__(self) -> None:
        self.root: list | None = None

    def insert(self, string: bytes, item: int) -> None:
        """A leaf is [None, string, items]; an inner node is [depth, {byte: child}]."""
        if self.root is None:
            self.root = [None, string, [item]]
            return
        node = self.root
        while node[0] is not None:  # any leaf below a wrong turn shares the same prefix
            node = node[1].get(string[node[0]]) or next(iter(node[1].values()))
        if node[1] == string:
            node[2].append(item)
            return
        depth = next(i for i, (a, b) in enumerate(zip(string, node[1])) if a != b)
        other, above, node = node[1], None, self.root
        while node[0] is not None and node[0] < depth:
            above, node = node, node[1][string[node[0]]]
        leaf = [None, string, [item]]
        if node[0] == depth:
            node[1][string[depth]] = leaf
            return
        branch = [depth, {string[depth]: leaf, other[depth]: node}]
        if above is None:
            self.root = branch
        else:
            above[1][string[above[0]]] = branch

    def groups(self) -> Iterator[list[int]]:
        """Items of equal strings, in the strings' order."""
        waiting = [self.root] if self.root else []
        while waiting:
            node = waiting.pop()
            if node[0] is None:
                yield node[2]
            else:
                waiting += [node[1][byte] for byte in sorted(node[1], reverse=True)]


def sort_suffixes(text: bytes, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the ``WIDTH``-byte strings at ``starts``, and where in it a string differs from the one before.

    Multikey quicksort takes eight bytes at a time and goes on with strings that are still equal. After
    ``SHALLOW_BYTES``, each group of strings that differ further on is ordered by a blind trie of what is left of them.
    """
    words = words_at(text, ">")
    order, new = np.arange(len(starts)), np.arange(len(starts)) == 0
    tied = order.copy()
    for depth in range(0, SHALLOW_BYTES, 8):
        group, word = np.cumsum(new)[tied], words[starts[order[tied]] + depth].astype(np.uint64)
        by = np.argsort(word)
        rank = np.empty(len(by), np.int64)
        rank[by] = np.cumsum(np.append(False, word[by[1:]] != word[by[:-1]])[:len(by)])
        by = np.argsort((group << 32) + rank)
        order[tied], word = order[tied][by], word[by]
        new[tied[1:]] |= word[1:] != word[:-1]
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
    if not len(tied):
        return order, new
    # Two words cover what is left of a string. Groups that agree on both are of equal strings.
    rest = starts[order[tied]]
    rest = np.stack([words[rest + SHALLOW_BYTES], words[rest + WIDTH - 8]])
    differs = np.append(False, (rest[:, 1:] != rest[:, :-1]).any(axis=0)) & ~new[tied]
    groups = np.flatnonzero(new[tied])
    first = tied[groups[np.logical_or.reduceat(differs, groups)]]
    ends = np.append(np.flatnonzero(new), len(order))
    for a, b in zip(first.tolist(), ends[np.searchsorted(ends, first) + 1].tolist()):
        trie = BlindTrie()
        for i, at in zip(order[a:b].tolist(), starts[order[a:b]].tolist()):
            trie.insert(text[at + SHALLOW_BYTES:at + WIDTH], i)
        for items in trie.groups():
            order[a:a + len(items)], new[a] = items, True
            a += len(items)
    return order, new


def _later_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of the parts' windows that an earlier document has; parts come sorted by gram."""
    for portion in _whole_grams(batches):
        row, inside = portion.windows()
        places = np.flatnonzero(inside)
        order, new = sort_suffixes(portion.text, places)
        docs, first = portion.docs[row[places[order]]], np.flatnonzero(new)
        earliest = np.repeat(np.minimum.reduceat(docs, first), np.diff(np.append(first, len(docs))))
        later = np.sort(places[order[docs > earliest]])
        if len(later):
            gap = np.diff(later) > 1
            a, b = later[np.append(True, gap)], later[np.append(gap, True)]
            start = portion.position(row[a], a)
            yield _run_batch(portion.docs[row[a]], start, start + b - a + WIDTH)


def _hashed_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each window of the parts as a run of its own."""
    for batch in batches:
        for doc_id, start, part, gram in zip(*(column.to_pylist() for column in batch.columns)):
            check = np.array([xxh3_64_intdigest(part[i:i + WIDTH]) for i in range(len(part) - WIDTH + 1)], np.uint64)
            at = start + np.arange(len(check))
            yield _run_batch(np.full(len(at), doc_id), at, at + WIDTH, np.full(len(at), gram), check.view(np.int64))


def _with_first(runs: DataFrame) -> DataFrame:
    """``runs`` with ``first``, the smallest document holding the same bytes; frequent ones are summed before the shuffle."""
    return runs.join(runs.groupBy("gram", "check").agg(F.min("doc_id").alias("first")).hint("shuffle_hash"), ["gram", "check"])


def _copies(texts: DataFrame) -> DataFrame:
    """Documents equal to an earlier one, each as one span."""
    digests = texts.select("doc_id", F.octet_length("text").alias("end"), F.sha2("text", 256).alias("digest"))
    digests = stage(digests, "digests")
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return digests.join(firsts, "digest").where("doc_id > first").select("doc_id", F.lit(0).alias("start"), "end").distinct()


def _open_parts(texts: DataFrame, first: DataFrame) -> DataFrame:
    """The bytes of first holders' runs that share their gram with other runs; ``wide`` marks grams with too many for one task."""
    grams = first.groupBy("gram").agg(F.min("check").alias("a"), F.max("check").alias("b"), F.sum(F.col("end") - F.col("start")).alias("size")) \
        .where("a < b").select("gram", (F.col("size") > GRAM_BYTES).alias("wide"))
    spans = first.join(grams.hint("shuffle_hash"), "gram").groupBy("doc_id").agg(F.collect_set(F.struct("start", "end", "gram", "wide")).alias("open"))
    part = F.transform("open", lambda s: F.struct(
        s["start"].alias("start"), F.substring("text", s["start"] + 1, s["end"] - s["start"]).alias("part"), s["gram"].alias("gram"), s["wide"].alias("wide")))
    return texts.join(narrow_side(spans, "open-runs", F.size("open")), "doc_id").select("doc_id", F.inline(part))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``: maximal (start, end) runs, in bytes, of what an earlier document has.

    ``docs`` has ``doc_id`` and ``text``; rows without either give no spans.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")) \
        .where(f"doc_id IS NOT NULL AND octet_length(text) >= {WIDTH}")
    copies = narrow_side(_copies(texts), "copies")
    texts = texts.join(copies, "doc_id", "left_anti")
    runs = Staged(_runs(texts, _shared_grams(texts)), "runs")
    held = Staged(_with_first(runs.df), "held-runs")
    runs.drop()
    parts = Staged(_open_parts(texts, held.df.where("doc_id = first")), "open-parts")
    columns = ["doc_id", "start", "part", "gram"]
    sorted_ = parts.df.where("NOT wide").select(columns).repartition("gram").sortWithinPartitions("gram")
    found = [copies, held.df.where("doc_id > first"), sorted_.mapInArrow(_later_windows, "doc_id long, start int, end int"),
             _with_first(parts.df.where("wide").select(columns).mapInArrow(_hashed_windows, RUNS)).where("doc_id > first")]
    spans = stage(reduce(DataFrame.unionByName, [f.select("doc_id", "start", "end") for f in found]).groupBy("doc_id")
                  .agg(F.collect_set(F.struct("start", "end")).alias("spans")).mapInArrow(_merged, f"doc_id long, spans {SPANS}"), "repeated-spans")
    held.drop()
    parts.drop()
    return spans


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs = [merge_spans(np.stack([s.values.field(0).to_numpy(), s.values.field(1).to_numpy()], axis=1))
                for s in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), _span_lists(runs)], names=["doc_id", "spans"])


def _span_lists(runs: list[np.ndarray]) -> pa.Array:
    return pa.array([[{"start": a, "end": b} for a, b in r.tolist()] for r in runs],
                    pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Maximal (start, end) runs of overlapping or touching spans."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.append(True, spans[1:, 0] > reach[:-1])
    return np.stack([spans[new, 0], reach[np.append(new[1:], True)]], axis=1)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``removed`` (maximal removed (start, end) runs in bytes) and ``kept`` (the bytes left).

    Every row comes back. A null text is empty. A row without an id keeps its text
    and gives none away. Rows repeating an id count as one document and lose what their
    document loses; their texts should be equal. Other columns are ignored.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for text, spans in zip(batch.column(1), batch.column(2).to_pylist()):
                text = text.as_py()
                bounds = [0, *(x for span in spans for x in (span["start"], span["end"])), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pc.binary_length(batch.column(1)).cast(pa.int64()),
                                              batch.column(2), pa.array(kept, pa.binary())],
                                             names=["doc_id", "n_bytes", "removed", "kept"])
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    joined = texts.join(if_narrow(repeated_spans(docs), F.size("spans")), "doc_id", "left")
    return joined.withColumn("spans", F.coalesce("spans", F.array().cast(SPANS))) \
        .mapInArrow(cut, f"doc_id long, n_bytes long, removed {SPANS}, kept binary")
