"""Exact top-k by inner product with the three-phase uniform threshold method.

A vector's components are split into ``PARTS`` lists, so that a score is the sum of one partial score from
each. Phase 1 gathers each list's best entries and resolves their scores: the k-th best is a
safe cutoff. A total at or above it has a partial score of at least cutoff /
``PARTS`` in some list, so phase 2 collects those entries only. Entries seen in every list
raise the cutoff, which rules out most others; phase 3 resolves the rest exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.staging import stage
from tidepool.llm.vectors import distinct_vectors, ranked, search_blocks, stack, usable_vectors

PARTS = 2
SCALE = 1024
SHARD_VECTORS = 8192


def _products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact integer products: in floating point while every sum is below 2^53."""
    if float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * rows.shape[1] < 2 ** 53:
        return (queries.astype(float) @ rows.astype(float).T).astype(np.int64)
    return queries @ rows.T


def _kth(score: Column, k: int, found: DataFrame) -> DataFrame:
    """``query_id`` and its k-th highest score as ``cutoff``; queries with fewer scores are left out."""
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc(score)))
    return found.withColumn("place", rank).where(F.col("place") <= k).groupBy("query_id") \
        .agg(F.min(score).alias("cutoff"), F.count("*").alias("n")).where(F.col("n") == k).select("query_id", "cutoff")


def top_products(table: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest integer inner products of each query: query_id, rank (from 1), vec_id, score.

    Both tables have ``vec_id`` and ``embedding``; a component x counts as floor(``SCALE`` * x). A query's own id is
    no candidate. Ties go to the smaller id. Equal vectors are scored once, with as many of their ids as a
    result can hold. Rows without an id and vectors that are null or not finite take no part; repeated rows count
    once. Without usable vectors the result is empty. Scores must fit a long.
    """
    whole = F.transform("vector", lambda x: F.floor(x * SCALE).cast("long"))
    distinct = stage(distinct_vectors(usable_vectors(table).withColumn("vector", whole), k + 1)
                     .withColumn("rep", F.col("ids")[0]), "distinct-vectors")
    asked = stage(usable_vectors(queries).select(F.col("vec_id").alias("query_id"), whole.alias("vector")).distinct(), "queries")
    shards = max(1, math.ceil(distinct.count() / SHARD_VECTORS))
    # A shard of one part: its number is shard * PARTS + part.
    lists = distinct.select("rep", "vector", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part")) \
        .withColumn("shard", (F.pmod(F.xxhash64("rep"), F.lit(shards)) * PARTS + F.col("part")).cast("int")) \
        .withColumn("vector", F.filter("vector", lambda _, i: i % PARTS == F.col("part"))).drop("part")
    entry = "query_id long, rep long, part int, score long"

    def entries(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        """A list's best k + 1 entries for each query, or, given cutoffs, all that reach their share of it."""
        part = int(shard["shard"].iloc[0]) % PARTS
        ask, rows = stack(block["vector"])[:, part::PARTS], stack(shard["vector"])
        if ask.shape[1] != rows.shape[1]:
            return pd.DataFrame()
        scores = _products(ask, rows)
        if "cutoff" in block:
            query, row = np.nonzero(scores * PARTS >= block["cutoff"].to_numpy()[:, None])
        else:
            row = np.argpartition(-scores, min(k, len(rows) - 1), axis=1)[:, :k + 1].ravel()
            query = np.repeat(np.arange(len(ask)), len(row) // len(ask))
        return pd.DataFrame({"query_id": block["query_id"].to_numpy()[query], "rep": shard["rep"].to_numpy()[row],
                             "part": part, "score": scores[query, row]})

    def resolved(pairs: DataFrame) -> DataFrame:
        """(query_id, rep) pairs with their exact scores and the ids of the vector."""
        product = F.aggregate(F.zip_with("vector", "asked", lambda a, b: a * b), F.lit(0).cast("long"), lambda a, b: a + b)
        return pairs.join(distinct, "rep").join(asked.withColumnRenamed("vector", "asked"), "query_id") \
            .select("query_id", "rep", "ids", product.alias("score"))

    by_list = Window.partitionBy("query_id", "part").orderBy(F.desc("score"))
    best = search_blocks(lists, shards * PARTS, asked, entries, entry) \
        .withColumn("place", F.row_number().over(by_list)).where(F.col("place") <= k + 1)
    # k + 1 distinct vectors leave k candidates if one of them is the query itself.
    first = _kth(F.col("score"), k + 1, resolved(best.select("query_id", "rep").distinct()))
    # A query that cannot see k + 1 vectors takes them all.
    lowest = F.lit(-(1 << 62))
    cut = stage(asked.join(first, "query_id", "left").withColumn("cutoff", F.coalesce("cutoff", lowest)), "cutoffs")
    collected = stage(search_blocks(lists, shards * PARTS, cut, entries, entry).groupBy("query_id", "rep")
                      .agg(F.sum("score").alias("known"), F.count("*").alias("parts")), "collected")
    second = _kth(F.col("known"), k + 1, collected.where(F.col("parts") == PARTS))
    bounds = cut.select("query_id", F.col("cutoff").alias("first")).join(second, "query_id", "left") \
        .withColumn("cutoff", F.greatest("first", F.coalesce("cutoff", lowest)))
    # A list that did not send an entry holds less than its share of the first cutoff for it.
    most = F.col("known") + (PARTS - F.col("parts")) * F.ceil(F.col("first") / PARTS)
    open_ = collected.join(bounds, "query_id").where(most >= F.col("cutoff")).select("query_id", "rep")
    found = resolved(open_).select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id <> query_id")
    return ranked(found, F.desc("score"), k)
