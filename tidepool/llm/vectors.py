"""What the vector searches share: usable distinct vectors, and a query set run against all shards in blocks."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 1024


def usable_vectors(table: DataFrame, vector: str = "embedding", zero: bool = True) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of rows with an id and only finite components.

    All-zero vectors are left out unless ``zero``. Of vectors of several lengths, those of the most common one take part.
    """
    rows = table.select(F.col("vec_id").cast("long"), F.col(vector).cast("array<double>").alias("vector")) \
        .where("vec_id IS NOT NULL AND size(vector) > 0 AND "
               "forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    if not zero:
        rows = rows.where("exists(vector, x -> x <> 0)")
    length = rows.agg(F.mode(F.size("vector"), deterministic=True)).first()[0]
    return rows.where(F.size("vector") == (length or 0))


def distinct_vectors(vectors: DataFrame, keep: int) -> DataFrame:
    """``vector`` and the ``keep`` smallest of its ids: as many as one search can return.

    The rank limit is applied before the shuffle too, so a vector that fills a third of the table stays small.
    """
    ranked = vectors.withColumn("rank", F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id")))
    return ranked.where(F.col("rank") <= keep).groupBy("vector").agg(F.sort_array(F.collect_set("vec_id")).alias("ids"))


def search_blocks(shards: DataFrame, n_shards: int, queries: DataFrame, search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
                  schema: str) -> DataFrame:
    """``search(shard rows, query rows)`` for every shard and every block of about ``QUERY_BLOCK`` queries."""
    blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK))
    left = shards.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    right = queries.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")) \
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))))

    def run(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        return search(shard, block) if len(shard) and len(block) else pd.DataFrame()
    return left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInPandas(run, schema)


def stack(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_list())


def ranked(found: DataFrame, order: Column, k: int) -> DataFrame:
    """The first ``k`` (query_id, vec_id, score) of each query, by ``order`` and then the smaller id."""
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(order, "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
