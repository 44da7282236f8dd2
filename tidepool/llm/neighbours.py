"""Approximate nearest neighbours by robust-pruned directed graphs, one for each shard of the vectors.

A graph starts with random edges. Batches of vectors then look for themselves by greedy
search; what a search meets becomes candidate edges. Pruning takes the nearest candidate and
drops those that are closer to it, by ``SLACK``, than to the vector itself. So
edges stay diverse and some reach far. Queries walk each shard's graph with a
beam and the shards' nearest are merged by exact distance.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.staging import stage
from tidepool.llm.vectors import distinct_vectors, ranked, search_blocks, stack, usable_vectors

SHARD_VECTORS = 8192
DEGREE = 24
BUILD_BEAM = 48
SEARCH_BEAM = 96
SLACK = 1.2
BATCH = 1024


def _distances(points: np.ndarray, ids: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Squared distances of each query to its own row of points."""
    gap = points[ids] - queries[:, None]
    return np.einsum("qrd,qrd->qr", gap, gap)


def beam_search(points: np.ndarray, graph: np.ndarray, start: int, queries: np.ndarray, beam: int) -> np.ndarray:
    """Ids of the ``beam`` nearest points met from ``start`` on, nearest first; all queries walk at once."""
    n, row = len(queries), np.arange(len(queries))[:, None]
    ids = np.full((n, 1), start)
    far = _distances(points, ids, queries)
    done = np.zeros((n, 1), bool)
    seen = np.zeros((n, len(points)), bool)
    seen[:, start] = True
    while True:
        open_ = np.where(done, np.inf, far)
        nearest = open_.argmin(axis=1)[:, None]
        walking = np.isfinite(np.take_along_axis(open_, nearest, 1))[:, 0]
        if not walking.any():
            break
        done[row, nearest] = True
        reached = graph[ids[row, nearest][:, 0]]
        new = ~seen[row, reached] & walking[:, None]
        seen[row, reached] = True
        distance = np.where(new, _distances(points, reached, queries), np.inf)
        ids, far = np.hstack([ids, reached]), np.hstack([far, distance])
        done = np.hstack([done, ~new])
        if ids.shape[1] > beam:
            best = np.argpartition(far, beam - 1, axis=1)[:, :beam]
            ids, far, done = ids[row, best], far[row, best], done[row, best]
    order = np.lexsort((ids, far), axis=1) if len(ids) else ids
    return np.where(np.isfinite(far), ids, -1)[row, order]


def robust_prune(points: np.ndarray, own: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` diverse edges for each point of ``own`` from its candidates; free places hold the point itself."""
    candidates = np.where(candidates < 0, own[:, None], candidates)
    there = points[candidates]
    norm = np.einsum("pcd,pcd->pc", there, there)
    between = norm[:, :, None] + norm[:, None] - 2 * there @ there.transpose(0, 2, 1)
    far = _distances(points, candidates, points[own])
    far[candidates == own[:, None]] = np.inf
    edges, row = np.repeat(own[:, None], DEGREE, axis=1), np.arange(len(own))
    for place in range(DEGREE):
        nearest = far.argmin(axis=1)
        left = np.isfinite(far[row, nearest])
        if not left.any():
            break
        edges[left, place] = candidates[row, nearest][left]
        covered = SLACK ** 2 * between[row, nearest] <= far
        far[covered | (candidates == candidates[row, nearest][:, None])] = np.inf
    return edges


def build_graph(points: np.ndarray, seed: int = 0) -> tuple[np.ndarray, int]:
    """Edges (a row per point) and the point searches start from, the one nearest to the mean."""
    n, rng = len(points), np.random.default_rng(seed)
    graph = rng.integers(0, n, (n, DEGREE))
    start = int(((points - points.mean(axis=0)) ** 2).sum(axis=1).argmin())
    order = rng.permutation(n)
    for i in range(0, n, BATCH):
        batch = order[i:i + BATCH]
        found = beam_search(points, graph, start, points[batch], BUILD_BEAM)
        graph[batch] = robust_prune(points, batch, np.hstack([found, graph[batch]]))
        # Each new edge also offers its reverse; a point weighs its nearest offers against its edges.
        source, target = np.repeat(batch, DEGREE), graph[batch].ravel()
        source, target = source[source != target], target[source != target]
        gap = ((points[source] - points[target]) ** 2).sum(axis=1)
        by = np.lexsort((gap, target))
        source, target = source[by], target[by]
        points_met, first = np.unique(target, return_index=True)
        place = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
        offers = np.full((len(points_met), DEGREE), -1)
        near = place < DEGREE
        offers[np.searchsorted(points_met, target[near]), place[near]] = source[near]
        for j in range(0, len(points_met), BATCH):
            part = points_met[j:j + BATCH]
            graph[part] = robust_prune(points, part, np.hstack([graph[part], offers[j:j + BATCH]]))
    return graph, start


def _index_shard(shard: pd.DataFrame) -> pd.DataFrame:
    points = stack(shard["vector"])
    graph, start = build_graph(points.astype(np.float32))
    return pd.DataFrame({"shard": [int(shard["shard"].iloc[0])], "start": [start], "points": [points.tobytes()],
                         "graph": [graph.astype(np.int32).tobytes()], "ids": [shard["ids"].to_list()]})


def nearest_neighbours(table: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors found for each query: query_id, rank (from 1), vec_id, score (Euclidean distance).

    Both tables have ``vec_id`` and ``embedding``. A query's own id is no neighbour of it. Ties go to the
    smaller id; equal vectors are indexed once, with as many of their ids as a result can
    hold. Rows without an id, and vectors that are null, zero or not finite, take no part; repeated rows
    count once. Without usable vectors the result is empty.
    """
    distinct = stage(distinct_vectors(usable_vectors(table, zero=False), k + 1), "distinct-vectors")
    shards = max(1, math.ceil(distinct.count() / SHARD_VECTORS))
    index = stage(distinct.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int")).groupBy("shard")
                  .applyInPandas(_index_shard, "shard int, start int, points binary, graph binary, ids array<array<long>>"),
                  "graph-index")

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        index, queries = shard.iloc[0], stack(block["vector"])
        points = np.frombuffer(index["points"]).reshape(len(index["ids"]), -1)
        if points.shape[1] != queries.shape[1]:
            return pd.DataFrame()
        graph = np.frombuffer(index["graph"], np.int32).reshape(-1, DEGREE)
        found = beam_search(points.astype(np.float32), graph, index["start"], queries.astype(np.float32), SEARCH_BEAM)
        rows = []
        for query_id, query, near in zip(block["query_id"].tolist(), queries, found):
            near = near[near >= 0]
            exact = np.sqrt(((points[near] - query) ** 2).sum(axis=1))
            own = sorted((d, i) for d, p in zip(exact.tolist(), near) for i in index["ids"][p] if i != query_id)[:k]
            rows += [(query_id, i, d) for d, i in own]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])
    asked = stage(usable_vectors(queries, zero=False).withColumnRenamed("vec_id", "query_id").distinct(), "queries")
    found = search_blocks(index, shards, asked, search, "query_id long, vec_id long, score double")
    return ranked(found, F.col("score"), k)
