"""Packing tokenised documents into training sequences of a fixed length by best-two-fit.

Bins are planned on the number of pieces of each length, never on the pieces
themselves: however large the corpus, the plan reads at most one count per
length up to the sequence length. A bin is filled greedily with the longest
pieces that fit; then its smallest piece is exchanged for two unpacked ones
that fill the widened gap more tightly. The same bin layout is repeated for as long as the
counts allow, and each piece finds its place from its number among the pieces
of its length.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.staging import narrow_side, stage

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
# How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE = "doc_id long, piece int, start long, length long, ids binary, ids_crc32 long, task int, number long"


@lru_cache(maxsize=2)
def load_tokenizer(file: bytes) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_buffer(file)


@lru_cache(maxsize=2)
def load_encoding(ranks: bytes, file: bytes) -> tiktoken.Encoding:
    """A faster encoder with the ids of the vocabulary's tokenizer, its marker strings included."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    markers = {token.content: i for i, token in load_tokenizer(file).get_added_tokens_decoder().items()}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, special_tokens=markers,
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs
                                              if base64.b64decode(token).decode("utf-8", "replace") not in markers})


def token_ids(text: str, ranks: bytes, file: bytes) -> np.ndarray:
    """The ids that the vocabulary's tokenizer gives."""
    try:
        return load_encoding(ranks, file).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # a very long run of blanks
        return np.array(load_tokenizer(file).encode(text, add_special_tokens=False).ids, np.uint32)


def default_vocabulary() -> str:
    """The byte-level vocabulary as a rank file, in the folder TOKENIZER_DIR names; its tokenizer file lies beside it."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def cut(tokens: int, size: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: all full, but for a shorter first one."""
    first = tokens % size or size
    return [(0, min(first, tokens)), *((s, size) for s in range(first, tokens, size))]


def tokenised_pieces(docs: DataFrame, vocabulary: str, size: int) -> DataFrame:
    """Token ids of every piece, numbered by length within its task.

    Ids are little-endian, in 2 bytes if the vocabulary allows, else 4; their checksum is always that of 4-byte ids.
    """
    with open(vocabulary, "rb") as ranks, open(os.path.splitext(vocabulary)[0] + ".json", "rb") as tokenizer:
        files = docs.sparkSession.sparkContext.broadcast((ranks.read(), tokenizer.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (ranks, tokenizer), task = files.value, TaskContext.get().partitionId()
        seen = [0] * (size + 1)
        width = "<u2" if load_tokenizer(tokenizer).get_vocab_size() <= 1 << 16 else "<u4"
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(token_ids(text.as_py() or "", ranks, tokenizer), END_OF_DOCUMENT) \
                    .astype("<u4")
                for piece, (start, length) in enumerate(cut(len(ids), size)):
                    own = ids[start:start + length]
                    rows.append((doc_id, piece, start, length, own.astype(width).tobytes(), zlib.crc32(own.tobytes()), task, seen[length]))
                    seen[length] += 1
                held += len(ids)
                if held > 1 << 21:
                    yield _batch(rows)
                    rows, held = [], 0
            if rows:
                yield _batch(rows)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECE)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int32(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                      names=[field.split()[0] for field in PIECE.split(", ")])


def _fit(counts: np.ndarray, room: int) -> int:
    """The longest length in stock that fits ``room``; 0 if none does."""
    stock = np.flatnonzero(counts[1:room + 1])
    return int(stock[-1]) + 1 if len(stock) else 0


def _best_two(counts: np.ndarray, room: int) -> tuple[int, int]:
    """The two lengths in stock with the largest sum within ``room``; (0, 0) if no two fit."""
    stock = np.flatnonzero(counts[:room])
    if not len(stock):
        return 0, 0
    place = np.searchsorted(stock, room - stock, side="right") - 1
    partner = np.where(place >= 0, stock[np.maximum(place, 0)], 0)
    alone = (partner == stock) & (counts[stock] < 2)
    partner[alone] = np.where(place[alone] > 0, stock[np.maximum(place[alone] - 1, 0)], 0)
    sums = np.where(partner > 0, stock + partner, 0)
    best = int(np.argmax(sums))
    return (int(stock[best]), int(partner[best])) if sums[best] else (0, 0)


def plan_bins(counts: np.ndarray, size: int) -> list[tuple[list[int], int]]:
    """Bin layouts (lengths in order) and how often each is used; ``counts[n]`` pieces have length n."""
    counts, plan = counts.copy(), []
    while counts.any():
        bin_, room = [], size
        while length := _fit(counts, room):
            bin_.append(length)
            counts[length] -= 1
            room -= length
        if room and len(bin_) > 1:
            smallest = bin_[-1]
            two = _best_two(counts, room + smallest)
            if sum(two) > smallest:
                bin_[-1:] = two
                counts[smallest] += 1
                np.subtract.at(counts, list(two), 1)
        lengths, uses = np.unique(bin_, return_counts=True)
        more = int((counts[lengths] // uses).min())
        counts[lengths] -= more * uses
        plan.append((bin_, more + 1))
    return plan


def _slots(plan: list[tuple[list[int], int]]) -> dict[int, np.ndarray]:
    """Per length, rows of (first piece number, first sequence, offset); a row serves all repeats of a layout."""
    rows: dict[int, list] = {}
    used: dict[int, int] = {}
    sequence = 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            rows.setdefault(length, []).append((used.get(length, 0), sequence, offset))
            used[length] = used.get(length, 0) + times
            offset += length
        sequence += times
    return {length: np.array(r, np.int64) for length, r in rows.items()}


def pack(docs: DataFrame, vocabulary: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every document's pieces with their ``ids``, ``sequence_id`` and ``offset`` in that sequence.

    A document is its text's tokens and then ``END_OF_DOCUMENT``; only one longer than ``size``
    is cut. A null or empty text is the end token alone. Marker strings of the
    vocabulary found in a text have their own ids. Repeated rows and rows
    without an id are packed like others; other columns are ignored. An empty
    table gives no pieces.
    """
    spark = docs.sparkSession
    pieces = stage(tokenised_pieces(docs, vocabulary or default_vocabulary(), size), "pieces")
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = np.zeros(size + 1, np.int64)
    for length, n in per_task.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    slots = spark.sparkContext.broadcast(_slots(plan_bins(counts, size)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(length), 2), np.int64)
        lengths, numbers = length.to_numpy(), number.to_numpy()
        for n in np.unique(lengths):
            mine = np.flatnonzero(lengths == n)
            first, sequence, offset = slots.value[n].T
            at = np.searchsorted(first, numbers[mine], side="right") - 1
            out[mine, 0] = sequence[at] + numbers[mine] - first[at]
            out[mine, 1] = offset[at]
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    return pieces.join(narrow_side(before, "earlier-pieces"), ["length", "task"]) \
        .withColumn("place", place("length", F.col("number") + F.col("before"))) \
        .select("doc_id", "piece", "start", "length", "ids", "ids_crc32", "place.sequence_id", "place.offset")


def packed_sequences(docs: DataFrame, vocabulary: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per training sequence: ``sequence_id``, ``n_tokens``, its ``ids``, and the ``doc_ids`` in it."""
    part = F.struct("offset", "ids", "doc_id", "length")
    return pack(docs, vocabulary, size).groupBy("sequence_id").agg(F.sort_array(F.collect_list(part)).alias("parts")) \
        .select("sequence_id", F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["length"]).alias("n_tokens"),
                F.expr("unhex(array_join(transform(parts, p -> hex(p.ids)), ''))").alias("ids"),
                F.col("parts.doc_id").alias("doc_ids"))
