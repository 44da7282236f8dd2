"""Vector searches against brute force."""

import math

import numpy as np
import pytest

from tidepool.llm import neighbours, products
from tidepool.sources.tables import load

SCHEMA = "vec_id long, embedding array<float>, score string"


def _table(spark, n=700):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16)) * 2
    rows = [(i, (centres[i % 12] + rng.normal(size=16)).astype(np.float32).tolist()) for i in range(n)]
    rows += [(n + i, rows[100][1]) for i in range(60)]
    rows += [(2000, None), (2100, [0.0] * 16), (2200, [math.nan] * 16), (2300, [1.0] * 15 + [None]), (None, rows[3][1]),
             (2400, [math.inf] * 16), (2500, [1.0]), rows[0], rows[0]]
    return spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)


def _brute(table, measure, zero):
    good = {r.vec_id: np.array(r.embedding, float) for r in table.collect() if r.vec_id is not None and r.embedding
            and len(r.embedding) > 1 and None not in r.embedding and np.isfinite(r.embedding).all() and (zero or any(r.embedding))}
    return {q: sorted((measure(good[q], v), i) for i, v in good.items() if i != q)[:10] for q in good if q % 100 == 0}


def _results(found):
    out = {}
    for r in found.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r["rank"] == len(out[r.query_id])
    return out


@pytest.mark.parametrize("shard", [150, 8192])
def test_products_are_exact(spark, monkeypatch, shard):
    monkeypatch.setattr(products, "SHARD_VECTORS", shard)
    table = _table(spark)
    want = _brute(table, lambda a, b: -int(np.floor(1024 * a) @ np.floor(1024 * b)), True)
    got = _results(products.top_products(table, table.where("vec_id % 100 = 0")))
    assert got == {q: [(-s, i) for s, i in best] for q, best in want.items()}


def test_neighbours_are_found(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 300)
    table = _table(spark)
    want = _brute(table, lambda a, b: float(np.sqrt(((a - b) ** 2).sum())), False)
    got = _results(neighbours.nearest_neighbours(table, table.where("vec_id % 100 = 0")))
    assert got.keys() == want.keys()
    hits = sum(len({i for _, i in got[q]} & {i for _, i in want[q]}) for q in want)
    assert hits >= 0.97 * sum(map(len, want.values()))
    assert got[100] == want[100]


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0], ""), (1, [1.0, 2.5], ""), (2, [1.0, 2.0], "")], SCHEMA)
    for search in (neighbours.nearest_neighbours, products.top_products):
        assert [i for _, i in _results(search(table, table.where("vec_id = 0")))[0]] == ([2, 1] if search is neighbours.nearest_neighbours else [1, 2])
        assert search(table.limit(0), table.limit(0)).count() == 0


def test_recall_on_stored_vectors(spark, small_root):
    points = np.array([r.embedding for r in load(spark, small_root, "embeddings").collect()], np.float32)
    more = np.concatenate([points + np.random.default_rng(i).normal(0, 0.05, points.shape).astype(np.float32) for i in range(10)])
    graph, start = neighbours.build_graph(more)
    found = neighbours.beam_search(more, graph, start, points, neighbours.SEARCH_BEAM)[:, :10]
    exact = np.argsort(((points[:, None] - more[None]) ** 2).sum(axis=2), axis=1)[:, :10]
    assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(found.tolist(), exact.tolist())]) >= 0.95
