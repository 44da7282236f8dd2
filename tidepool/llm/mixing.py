"""Mixing sources to target weights by Sainte-Laguë apportionment of equal blocks of words.

Each source's documents are dealt to shards and laid end to end in a seeded
order. Blocks of ``BLOCK_WORDS`` words go to the sources by their highest quotients, and each
source's blocks to its shards likewise. A shard then gives as many
blocks as its quota says, from a seeded block onwards and round its end, so
that nearly all documents are taken whole.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_WORDS = 32
SHARD_DOCUMENTS = 5_000
SHARE = 1.5
REPEATS = 2
WORD = r"[^\x20\x09-\x0D]+"


def share_out(weights: np.ndarray, limits: np.ndarray, total: float) -> np.ndarray:
    """``total`` split by weight, none above its limit; what a limit cuts off is shared again by weight."""
    full = weights <= 0
    targets = np.zeros(len(weights))
    while not full.all():
        level = (total - limits[full & (weights > 0)].sum()) / weights[~full].sum()
        targets = np.where(weights <= 0, 0, np.where(full, limits, weights * level))
        above = ~full & (targets > limits)
        if not above.any():
            return targets
        full |= above
    return np.where(weights <= 0, 0, limits)


def sainte_lague(claims: np.ndarray, seats: int) -> np.ndarray:
    """``seats`` given one by one to the highest quotient claim / (2 won + 1), ties to the earlier claim.

    All seats above a safe cutoff are given at once; fewer than one per claim remain for single steps.
    """
    won = np.zeros(len(claims), np.int64)
    total, n = claims.sum(), len(claims)
    if total <= 0:
        return won
    if 2 * seats > n:
        won = np.floor((claims * (2 * seats - n) / total + 1) / 2 * (1 - 1e-12)).astype(np.int64)
    heap = [(-claim / (2 * have + 1), i) for i, (claim, have) in enumerate(zip(claims.tolist(), won.tolist())) if claim > 0]
    heapq.heapify(heap)
    for _ in range(seats - int(won.sum())):
        i = heap[0][1]
        won[i] += 1
        heapq.heapreplace(heap, (-float(claims[i]) / (2 * int(won[i]) + 1), i))
    return won


def repeating_weights(sources: list[str | None], pattern: tuple[float, ...] = (5, 2, 1)) -> dict[str | None, float]:
    """Weights dealt out in turn to sources by code point, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {source: pattern[i % len(pattern)] for i, source in enumerate(ordered)}


def _overlap(begin: Column, end: Column) -> Column:
    """Word range of a document within [begin, end) of its shard's line, counted from the document's start."""
    return F.struct(F.greatest(begin - F.col("_place"), F.lit(0)).alias("first"),
                    F.least(end - F.col("_place"), F.col("_size")).alias("end"))


def mix(docs: DataFrame, weights: Mapping[str | None, float] | None = None, share: float = SHARE,
        repeats: int = REPEATS, seed: int = 7) -> DataFrame:
    """``row`` (the document), ``size``, ``source_size``, ``target`` and ``takes``: the word ranges the mix takes of it.

    The mix holds ``share`` times all words; no source or document is taken more than ``repeats`` times.
    ``weights`` names each source's weight (sources not named get none); by default they repeat 5, 2, 1.
    The driver sees one row per source. A hot source is spread over shards of about ``SHARD_DOCUMENTS`` documents.

    A null text has no words. Null is a source like others. Repeated rows are
    separate documents, and a document without an id is ordered by its size. Reruns take
    the same words. An empty table gives no rows.
    """
    spark = docs.sparkSession
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    sized = docs.select(row, F.col("source").alias("_source"), F.col("doc_id").alias("_id"),
                        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("_size"))
    totals = sized.groupBy("_source").agg(F.sum("_size"), F.count("*")).collect()
    weights = repeating_weights([t[0] for t in totals]) if weights is None else weights
    sizes = np.array([t[1] for t in totals], float)
    targets = share_out(np.array([weights.get(t[0], 0) for t in totals], float), repeats * sizes, share * sizes.sum())
    blocks = sainte_lague(targets, round(targets.sum() / BLOCK_WORDS))
    per_source = spark.createDataFrame(
        [(t[0], int(t[1]), float(target), int(n), max(1, round(t[2] / SHARD_DOCUMENTS)))
         for t, target, n in zip(totals, targets, blocks)],
        "source string, source_size long, target double, blocks long, shards int")

    order = F.xxhash64(F.lit(seed), "_id", "_size")
    # One row per source.
    dealt = sized.join(F.broadcast(per_source.select(F.col("source").alias("_of"), "shards")), F.col("_source").eqNullSafe(F.col("_of"))) \
        .withColumn("_order", order).withColumn("_shard", F.pmod("_order", "shards").cast("int")).drop("_of", "shards")
    shard_sizes = dealt.groupBy("_source", "_shard").agg(F.sum("_size").alias("words"))

    def shard_quotas(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("shard")
        won = sainte_lague(shard["words"].to_numpy(float), int(shard["blocks"].iloc[0]))
        return shard.assign(quota=np.minimum(won * BLOCK_WORDS, repeats * shard["words"])).drop(columns="blocks")

    quotas = shard_sizes.join(per_source, F.col("_source").eqNullSafe(F.col("source"))) \
        .select("source", F.col("_shard").alias("shard"), "words", "source_size", "target", "blocks").groupBy("source") \
        .applyInPandas(shard_quotas, "source string, shard int, words long, source_size long, target double, quota long")
    line = Window.partitionBy("_source", "_shard").orderBy("_order", "_id", "_size") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = dealt.withColumn("_place", F.sum("_size").over(line) - F.col("_size")) \
        .join(quotas, F.col("_source").eqNullSafe(F.col("source")) & (F.col("_shard") == F.col("shard")))
    rounds = F.floor(F.col("quota") / F.greatest("words", F.lit(1)))
    rest = F.col("quota") - rounds * F.col("words")
    begin = F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), F.ceil(F.greatest("words", F.lit(1)) / BLOCK_WORDS)) * BLOCK_WORDS
    whole = F.struct(F.lit(0).cast("long").alias("first"), F.col("_size").alias("end"))
    parts = F.array(_overlap(begin, begin + rest), _overlap(begin - F.col("words"), begin - F.col("words") + rest))
    takes = F.concat(F.array_repeat(whole, rounds.cast("int")), F.filter(parts, lambda p: p["first"] < p["end"]))
    return placed.select("row", F.col("_size").alias("size"), "source_size", "target", takes.alias("takes"))


def words_taken(takes: Column) -> Column:
    return F.aggregate(takes, F.lit(0).cast("long"), lambda n, t: n + t["end"] - t["first"])


def mixed_documents(docs: DataFrame, weights: Mapping[str | None, float] | None = None) -> DataFrame:
    """The mix itself, in the columns of ``docs``: a row per take, with the text cut only where the take is."""
    words = F.regexp_extract_all("row.text", F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    taken = mix(docs, weights).select("row", "size", F.explode("takes").alias("take"))
    part = F.array_join(F.slice(words, F.col("take.first").cast("int") + 1,
                                (F.col("take.end") - F.col("take.first")).cast("int")), "")
    cut = taken.withColumn("part", F.when(F.expr("take.end - take.first < size"), part))
    changed = {"text": F.coalesce("part", "row.text"), "n_chars": F.coalesce(F.length("part"), "row.n_chars")}
    return cut.select(*(changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))
