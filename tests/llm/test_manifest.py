"""Hash trees of tables: logs, computed positions, proofs and odd rows."""

import random

import pytest
from pyspark.sql import functions as F

from tidepool.llm import manifest as M

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, place int"


def _tree_root(leaves):
    while len(leaves) > 1:
        leaves = [M.digest_of(leaves[i:i + M.ARITY]) for i in range(0, len(leaves), M.ARITY)]
    return leaves[0]


@pytest.mark.parametrize("leaves", [1, 2, 16, 17, 255, 256, 257, 300, 4095, 4096])
def test_positions_in_a_log(leaves):
    level, nodes = 0, [str(i) for i in range(leaves)]
    levels = M.levels_above(leaves)
    log = M.completion_log(nodes, levels)
    assert log[-1] == _tree_root(nodes)
    seen = 0
    while True:
        assert [log[M.log_position(level, i, leaves, levels)] for i in range(len(nodes))] == nodes
        seen += len(nodes)
        if level == levels:
            break
        level, nodes = level + 1, [M.digest_of(nodes[i:i + M.ARITY]) for i in range(0, len(nodes), M.ARITY)]
    assert seen == len(log)


def test_trees_of_several_steps(spark):
    """One source has more rows than a block; a changed row no longer leads to the root."""
    rows = [(i, "large" if i % 11 else f"s{i % 40}", "en", i, f"text {i}", None, None) for i in range(9000)]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, SCHEMA)
    now = docs.withColumn("text", F.when(F.col("doc_id") == 77, "another").otherwise(F.col("text")))
    digests = {r.doc_id: r.d for r in docs.select("doc_id", M.row_digest(*M.DOCUMENT).alias("d")).collect()}
    by_source = {}
    for row in sorted(rows):
        by_source.setdefault(row[1], []).append(digests[row[0]])
    assert len(by_source["large"]) > M.BLOCK
    found = M.build_manifest(docs)
    assert found.root == _tree_root([_tree_root(by_source[s]) for s in sorted(by_source)])
    assert M.build_manifest(now).root != found.root
    assert M.build_manifest(docs.repartition(7)).root == found.root
    checked = M.prove_rows(found).select("doc_id", (M.folded(F.col("leaf"), F.col("proof")) == found.root).alias("same"),
                                         (M.folded(M.row_digest("doc_id"), F.col("proof")) == found.root).alias("other"))
    assert checked.groupBy("same", "other").count().collect() == [(True, False, 9000)]


def test_odd_rows(spark):
    rows = [(1, None, None, None, None, "x", 1), (1, None, None, None, None, "x", 1), (None, "", "en", 0, "", None, 2),
            (None, "a", "en", 4, "a:1:", None, 3), (2, "a", None, 1, "é" * 300_000, None, 4), (2, "a", None, 1, "b", None, 5)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = M.build_manifest(docs)
    proofs = M.prove_rows(found)
    assert proofs.where(M.folded(F.col("leaf"), F.col("proof")) == found.root).count() == len(rows)
    assert proofs.select("source_root").distinct().count() == 3
    assert M.build_manifest(docs.orderBy(F.desc("text"))).root == found.root
    single = M.build_manifest(docs.limit(1))
    assert single.root == M.prove_rows(single).first()["leaf"]
    empty = M.build_manifest(docs.limit(0))
    assert empty.root is None and M.prove_rows(empty).count() == 0
