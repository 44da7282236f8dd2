"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.staging import Staged


def _lowest(edges: DataFrame) -> DataFrame:
    """Each edge (node, other) with ``low``, the smallest id among the node and its others."""
    low = edges.groupBy("node").agg(F.min("other").alias("low"))
    return edges.join(low, "node").withColumn("low", F.least("node", "low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return _lowest(both).where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    linked = _lowest(down)
    kept = linked.where("other > low").select(F.col("other").alias("node"), F.col("low").alias("other"))
    return kept.unionByName(linked.select("node", F.col("low").alias("other")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Node and component (smallest reachable node) of every node of ``edges(a, b)`` but the smallest ones.

    Alternates two star contractions until the edges stop changing. Each step
    is a minimum per node and a join, so a node with very many neighbours is
    summed before the shuffle and its rows are split by the skew join. Every
    step's edges go to a shared folder and the previous step's are removed.
    A null end or a self link adds nothing; no edges give an empty result.
    """
    now = Staged(edges.select(F.col("a").alias("node"), F.col("b").alias("other")).where("node <> other").distinct(),
                 "components")
    seen = None
    while True:
        mark = now.df.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if mark == seen or mark[0] == 0:
            return now.df.select("node", F.col("other").alias("component"))
        before, seen = now, mark
        now = Staged(_small_star(_large_star(before.df).distinct()).distinct(), "components")
        before.drop()
