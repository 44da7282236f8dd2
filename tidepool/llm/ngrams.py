"""Scoring documents with an n-gram language model held in log-frequency Bloom filters.

A filter stores counts of word pairs by their magnitude: a pair seen about 2^j
times is entered up to level j. A query probes one level after another until one
is absent. Pairs are dealt out by hash into ranges, whose number follows the
corpus, and each range has a filter of all its pairs. The most frequent pairs are
also in a filter of fixed size that is broadcast; what it does not hold is looked
up in the filter of its range. So every pair has a say, however large the corpus.

A word's probability mixes how often it follows the word before it with its
smoothed share of all words. Words have exact counts: those of frequent words are
broadcast, and the rest are looked up in their range. So are the sums of the
quantised counts of what follows each word, which make the shares of its followers add up to 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.bloom import ENTRY_BITS, FILTER_BITS, build_filter, fitted_filter, holds, mix, unmix
from tidepool.llm.staging import stage

FREQUENT_WORDS = 1 << 18
PAIR_SHARE = 0.15
SHARD_WORDS = 1 << 21
BYTES_AT_ONCE = 1 << 22
END = 0
# A pair's hash keeps so many bits of its second word, and the rest of its first, the context.
FOLLOWER_BITS = np.uint64(26)
# Kinds of hashes with entries in the ranges.
WORDS, PAIRS, CONTEXTS = 1, 2, 3
COUNTED = "words int, gram long, n long, shard int, held binary, times binary"


def token_hashes(text: bytes) -> np.ndarray:
    """64-bit hashes of a text's words, A-Z lower-cased, and then the end token."""
    words = text.lower().split()
    return np.fromiter((*map(xxhash.xxh3_64_intdigest, words), END), np.uint64, len(words) + 1)


def contexts(words: np.ndarray) -> np.ndarray:
    """The part of words' hashes that pairs keep of their first word."""
    return words >> FOLLOWER_BITS << FOLLOWER_BITS


def pair_hashes(tokens: np.ndarray) -> np.ndarray:
    """Hash of each token after the one before it; a text starts after an end token."""
    before = np.append(np.uint64(END), tokens[:-1])
    return mix(contexts(before) | (tokens >> (np.uint64(64) - FOLLOWER_BITS)))


def split_at(grams: np.ndarray, shards: int) -> np.ndarray:
    """Where each hash range but the first begins in sorted ``grams``."""
    return np.searchsorted(grams, np.array([(s << 64) // shards for s in range(1, shards)], np.uint64))


def short(pairs: np.ndarray, shards: int) -> np.ndarray:
    """The 32 bits that tell pairs of one hash range apart; about one in 4,000 unseen pairs looks like a seen one."""
    return (pairs >> np.uint64(max(0, 33 - shards.bit_length()))).astype(np.uint32)


def magnitudes(bits: np.ndarray, grams: np.ndarray, lowest: int = 0) -> np.ndarray:
    """1 + the highest level of each n-gram by repeated probes from ``lowest`` on; 0 for what the filter does not hold."""
    found, waiting, level = np.zeros(len(grams), np.uint8), np.arange(len(grams)), lowest
    while len(waiting):
        waiting = waiting[holds(bits, grams[waiting], level)]
        level += 1
        found[waiting] = level
    return found


def typical(magnitude: np.ndarray) -> np.ndarray:
    """The count that stands for a magnitude: 0, 1, 3, 6, 12, ..."""
    return np.where(magnitude > 0, np.floor(1.5 * 2.0 ** (magnitude - 1.0)), 0)


def looked_up(known: np.ndarray, values: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """The value of each asked hash among sorted known ones; 0 for others."""
    if not len(known):
        return np.zeros(len(asked), np.int64)
    place = np.minimum(np.searchsorted(known, asked), len(known) - 1)
    return np.where(known[place] == asked, values[place], 0)


class Model(NamedTuple):
    bits: np.ndarray
    lowest: int
    words: np.ndarray
    counts: np.ndarray
    rounding: np.ndarray
    total: int
    distinct: int
    shards: int = 1

    def count(self, grams: np.ndarray) -> np.ndarray:
        """Quantised counts of frequent pairs; 0 for what the broadcast filter does not hold."""
        return typical(magnitudes(self.bits, grams, self.lowest))

    def word_counts(self, words: np.ndarray) -> np.ndarray:
        """Exact counts of frequent words; 0 for others."""
        return looked_up(self.words, self.counts, words)


def _counts(texts: DataFrame, shards: int) -> DataFrame:
    """Counts of all words and of pairs seen twice or more, a row each, and a row for each hash range of words or pairs.

    A range's row has the sorted words and their counts, or the filter of all its pairs, those seen once included.
    Tasks send sorted arrays of hashes with their counts, one for each shard, so a frequent n-gram
    arrives once per batch and a shard's size follows ``SHARD_WORDS``.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [token_hashes(t.as_py()) for t in batch.column(0)]
            for words, grams in ((1, tokens), (2, map(pair_hashes, tokens))):
                grams, n = np.unique(np.concatenate(list(grams)), return_counts=True)
                ends = split_at(grams, shards)
                parts = [(words, s, g.tobytes(), c.astype(np.uint32).tobytes())
                         for s, (g, c) in enumerate(zip(np.split(grams, ends), np.split(n, ends))) if len(g)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*parts), (pa.int32(), pa.int32(), pa.binary(), pa.binary()))],
                    names=["words", "shard", "grams", "n"])

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        grams = np.frombuffer(b"".join(table["grams"].to_pylist()), np.uint64)
        n = np.frombuffer(b"".join(table["n"].to_pylist()), np.uint32)
        order = np.argsort(grams)
        grams = grams[order]
        first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
        grams, n = grams[first], np.add.reduceat(n[order], first, dtype=np.int64)
        words, shard = (k.as_py() for k in key)
        kept = n >= words
        held, times = (grams.tobytes(), n.tobytes()) if words == 1 else \
            (fitted_filter(mix(short(grams, shards).astype(np.uint64)), np.frexp(n)[1] - 1), None)
        rows = pa.table({"words": pa.array(np.full(kept.sum(), words, np.int32)),
                         "gram": grams[kept].view(np.int64), "n": n[kept]})
        own = pa.table({"words": pa.array([words], pa.int32()), "shard": pa.array([shard], pa.int32()),
                        "held": pa.array([held], pa.binary()), "times": pa.array([times], pa.binary())})
        return pa.concat_tables([rows, own], promote_options="default")
    return texts.mapInArrow(count, "words int, shard int, grams binary, n binary") \
        .groupBy("words", "shard").applyInArrow(merge, COUNTED)


def _rounding(pairs: DataFrame, shards: int) -> DataFrame:
    """``shard``, ``gram`` (a context) and by how much the quantised counts of its pairs exceed their exact ones.

    Pairs seen once have exact counts, so ``pairs`` may lack them. The exact counts of a word's pairs add up to its own.
    """
    def excess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.column(1).to_numpy()
            found, of = np.unique(contexts(unmix(batch.column(0).to_numpy().view(np.uint64))), return_inverse=True)
            over = np.bincount(of, typical(np.frexp(n)[1]) - n, len(found)).astype(np.int64)
            ends = [0, *split_at(found, shards), len(found)]
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(shards, dtype=np.int32), np.diff(ends))),
                                              pa.array(found.view(np.int64)), pa.array(over)], names=["shard", "gram", "over"])
    return pairs.select("gram", "n").mapInArrow(excess, "shard int, gram long, over long").groupBy("shard", "gram") \
        .agg(F.sum("over").alias("over")).where("over <> 0")


def _context_range(key: tuple, table: pa.Table) -> pa.Table:
    """The row of a hash range of contexts, like that of a range of words."""
    grams = table["gram"].to_numpy().view(np.uint64)
    order = np.argsort(grams)
    return pa.table({"words": pa.array([CONTEXTS], pa.int32()), "shard": pa.array([key[0].as_py()], pa.int32()),
                     "held": pa.array([grams[order].tobytes()], pa.binary()),
                     "times": pa.array([table["over"].to_numpy()[order].tobytes()], pa.binary())})


def _lowest(histogram: dict[int, int], room: float, repeated: bool) -> int:
    """The smallest magnitude from which on all entries fit ``room``."""
    lowest, used = max(histogram, default=0) + 1, 0
    while lowest > 0:
        at = sum(n for level, n in histogram.items() if level >= lowest - 1) if repeated else histogram.get(lowest - 1, 0)
        if used + at > room:
            break
        used += at
        lowest -= 1
    return lowest


def fit(docs: DataFrame) -> tuple[Model, DataFrame]:
    """The model of all texts of ``docs``: what is broadcast, and a row for each hash range of all words and pairs."""
    texts = docs.select(F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 + size // (6 * SHARD_WORDS)
    staged = stage(_counts(texts, shards), "ngram-counts")
    counted = staged.where("shard IS NULL").select("words", "gram", "n", F.floor(F.log2("n") + 1e-12).cast("int").alias("level"))
    words = counted.where("words = 1")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    levels = counted.groupBy("words", "level").count().collect()
    of = {kind: {r["level"]: r["count"] for r in levels if r["words"] == kind} for kind in (1, 2)}
    rounding = stage(_rounding(counted.where("words = 2"), shards), "rounded-contexts")
    context = F.shiftleft(F.shiftrightunsigned("gram", int(FOLLOWER_BITS)), int(FOLLOWER_BITS))
    known = words.where(F.col("level") >= _lowest(of[1], FREQUENT_WORDS, False)).select("gram", "n", context.alias("context")) \
        .join(rounding.select(F.col("gram").alias("context"), "over"), "context", "left").select("gram", "n", F.coalesce("over", F.lit(0)).alias("over")).toPandas()
    order = np.argsort(known["gram"].to_numpy(np.int64).view(np.uint64))
    lowest = max(1, _lowest(of[2], FILTER_BITS / ENTRY_BITS, True))
    bits = build_filter(counted.where("words = 2").where(F.col("level") >= lowest), lowest)
    return Model(bits, lowest, known["gram"].to_numpy(np.int64).view(np.uint64)[order],
                 known["n"].to_numpy(np.int64)[order], known["over"].to_numpy(np.int64)[order], int(total), int(distinct), shards), \
        staged.where("shard IS NOT NULL").select("words", "shard", "held", "times").unionByName(
            rounding.groupBy("shard").applyInArrow(_context_range, "words int, shard int, held binary, times binary"))


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Rows of (doc_id, text) in slices of about ``BYTES_AT_ONCE``, so that long texts do not add up."""
    ends = np.cumsum(pc.binary_length(batch.column(1)).to_numpy())
    bounds = [0, *(np.flatnonzero(np.diff(ends // BYTES_AT_ONCE)) + 1).tolist(), len(batch)]
    for a, b in zip(bounds, bounds[1:]):
        if a < b:
            yield batch.slice(a, b - a)


def _asked(grams: np.ndarray, words: int, shards: int) -> list[tuple]:
    """Sorted n-grams that the broadcast part does not hold, by hash range."""
    return [(words, s, (short(g, shards) if words == PAIRS else g).tobytes())
            for s, g in enumerate(np.split(grams, split_at(grams, shards))) if len(g)]


def _answers(asked: DataFrame, ranges: DataFrame) -> DataFrame:
    """For each question (part, words, shard, grams), the words' counts, the pairs' magnitudes or the contexts' rounding in ``found``.

    A range's own row is sorted before its questions, which then pass by one after another.
    """
    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = None
        for batch in batches:
            out = []
            for part, words, shard, grams, times in zip(*(column.to_pylist() for column in batch.columns)):
                if part < 0:
                    at, held = (words, shard), np.frombuffer(grams, np.uint8 if words == PAIRS else np.uint64)
                    n = np.frombuffer(times or b"", np.int64)
                    continue
                grams = np.frombuffer(grams, np.uint32 if words == PAIRS else np.uint64).astype(np.uint64)
                if at != (words, shard):
                    found = np.zeros(len(grams), np.uint8 if words == PAIRS else np.int64)
                elif words == PAIRS:
                    found = magnitudes(held, mix(grams))
                else:
                    found = looked_up(held, n, grams)
                out.append((part, words, shard, found.tobytes()))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.int32(), pa.binary()))],
                    names=["part", "words", "shard", "found"])
    own = ranges.select(F.lit(-1).cast("long").alias("part"), "words", "shard", F.col("held").alias("grams"), "times")
    return own.unionByName(asked.withColumn("times", F.lit(None).cast("binary"))).repartition("words", "shard") \
        .sortWithinPartitions("words", "shard", "part").mapInArrow(answer, "part long, words int, shard int, found binary")


def _score_texts(model: Model, sizes: np.ndarray, n: np.ndarray, follows: np.ndarray, pairs: np.ndarray) -> list[np.ndarray]:
    """Known words, base score and score of each text, from each token's count, its followers' summed counts and its pair's count.

    Texts stand side by side: each ends with an end token, which is also what the next one starts after.
    A word never seen tells nothing about the next one, which then has its share of all words.
    """
    starts, floor = np.cumsum(sizes) - sizes, model.total + model.distinct + 1
    before, share = np.roll(follows, 1), (n + 1) / floor
    after = np.minimum(pairs, before) / np.maximum(before, 1)
    mixed = np.where(before > 0, (1 - PAIR_SHARE) * share + PAIR_SHARE * after, share)
    return [np.add.reduceat(of, starts) for of in ((n > 0).astype(np.int64), np.log10(share), np.log10(mixed))]


def score_documents(docs: DataFrame, model: Model, ranges: DataFrame) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` (by word counts alone) and ``score``, in log10.

    Every row is scored by itself, repeated rows and rows without an id included. A null
    text is empty: only its end token counts. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 40
        for batch in batches:
            for some in _slices(batch):
                texts = [token_hashes(t.as_py()) for t in some.column(1)]
                words, place = np.unique(np.concatenate(texts), return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part]), pa.array([some.column(0).to_pylist()], pa.list_(pa.int64())),
                     pa.array([[len(t) for t in texts]], pa.list_(pa.int64())), pa.array([words.tobytes()], pa.binary()),
                     pa.array([place.astype(np.int32).tobytes()], pa.binary())],
                    names=["part", "doc_ids", "sizes", "distinct", "place"])
                part += 1

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for part, words, place in zip(batch.column(0), batch.column(1), batch.column(2)):
                words, place = np.frombuffer(words.as_py(), np.uint64), np.frombuffer(place.as_py(), np.int32)
                pairs = np.unique(pair_hashes(words[place]))
                rare = words[known.word_counts(words) == 0]
                asked = _asked(rare, WORDS, known.shards) + _asked(pairs[known.count(pairs) == 0], PAIRS, known.shards) \
                    + _asked(contexts(rare), CONTEXTS, known.shards)
                if asked:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([part.as_py()] * len(asked), pa.int64()),
                         *(pa.array(c, t) for c, t in zip(zip(*asked), (pa.int32(), pa.int32(), pa.binary())))],
                        names=["part", "words", "shard", "grams"])

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        known, found = shared.value, {WORDS: [], PAIRS: [], CONTEXTS: []}
        for row in answers.sort_by([("words", "ascending"), ("shard", "ascending")]).to_pylist():
            found[row["words"]].append(row["found"])
        row = texts.to_pylist()[0]
        words, place = np.frombuffer(row["distinct"], np.uint64), np.frombuffer(row["place"], np.int32)
        n, over = known.word_counts(words), looked_up(known.words, known.rounding, words)
        rare = n == 0
        n[rare], over[rare] = (np.frombuffer(b"".join(found[kind]), np.int64) for kind in (WORDS, CONTEXTS))
        follows = np.where(n > 0, n + over, 0)
        tokens, sizes = words[place], np.array(row["sizes"])
        pairs, pair = np.unique(pair_hashes(tokens), return_inverse=True)
        counts = known.count(pairs)
        counts[counts == 0] = typical(np.frombuffer(b"".join(found[PAIRS]), np.uint8))
        return pa.table([pa.array(row["doc_ids"], pa.int64()), pa.array(sizes),
                         *map(pa.array, _score_texts(known, sizes, n[place], follows[place], counts[pair]))],
                        names=["doc_id", "n_tokens", "n_known", "base_score", "score"])
    parts = stage(docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")))
                  .mapInArrow(cut, "part long, doc_ids array<long>, sizes array<long>, distinct binary, place binary"), "cut-texts")
    asked = parts.select("part", "distinct", "place").mapInArrow(ask, "part long, words int, shard int, grams binary")
    answers = stage(_answers(asked, ranges), "ngram-answers")
    return parts.groupBy("part").cogroup(answers.groupBy("part")) \
        .applyInArrow(score, "doc_id long, n_tokens long, n_known long, base_score double, score double")
