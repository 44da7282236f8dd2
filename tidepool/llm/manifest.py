"""A dataset's manifest: one root digest stands for all rows, and every row has a short proof that it is among them.

The rows of a source, in order of id, are the leaves of a hash tree: every 16 consecutive nodes have a parent. The
sources' roots are in turn the leaves of one more tree, whose root stands for the whole dataset.

Trees are built by tasks that each take an aligned block of 4096 leaves and append its nodes to the block's log as
soon as they are complete, so children come before their parent. A node's position in the log follows from the
sizes of the subtrees before it. A proof therefore reads its siblings at computed positions; the log holds digests only. The
last node of each block is a leaf of the next, 4096 times smaller, step.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.staging import stage

ARITY = 16
LEVELS = 3
BLOCK = ARITY ** LEVELS
# Stands for the node itself among its siblings.
OWN = "*"
DOCUMENT = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(*columns: str) -> Column:
    """Sha256 of a row's values, each with its length in bytes so that no two rows run together; '-' for a null."""
    def item(name: str) -> Column:
        text = F.col(f"`{name}`").cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*(item(c) for c in columns)).cast("binary"), 256)


def digest_of(nodes: list[str]) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def levels_above(leaves: int) -> int:
    """How many levels a block of a tree with so many leaves has above them: up to its root, or up to the next step."""
    levels = 0
    while ARITY ** levels < min(leaves, BLOCK):
        levels += 1
    return levels


def completion_log(leaves: list[str], levels: int) -> list[str]:
    """All nodes of a block in the order in which they are complete; the last runs may be shorter."""
    log, open_runs = [], [[] for _ in range(levels + 1)]

    def add(level: int, node: str) -> None:
        log.append(node)
        open_runs[level].append(node)
        if level < levels and len(open_runs[level]) == ARITY:
            close(level)

    def close(level: int) -> None:
        run, open_runs[level] = open_runs[level], []
        add(level + 1, digest_of(run))

    for leaf in leaves:
        add(0, leaf)
    for level in range(levels):
        if open_runs[level]:
            close(level)
    return log


def log_position(level: int, index: int, leaves: int, levels: int) -> int:
    """Where the log of a block with so many leaves has node ``index`` of ``level``.

    Before it are all nodes of its own and lower levels up to its end, and the larger subtrees that ended before its start.
    """
    upto = 0
    for other in range(levels + 1):
        if other <= level:
            upto += min((index + 1) * ARITY ** (level - other), -(-leaves // ARITY ** other))
        else:
            upto += index // ARITY ** (other - level)
    return upto - 1


class Manifest(NamedTuple):
    """``root`` (None without rows), and ``steps``, ``sources``: the leaves and logs of both kinds of trees, bottom first."""
    root: str | None
    steps: list[tuple[DataFrame, DataFrame]]
    sources: list[tuple[DataFrame, DataFrame]]


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``place`` in their ``tree`` and the tree's ``size``, however large one tree is.

    Rows are dealt into ranges of the whole order; a row's place is its number in the range plus the rows before the range.
    """
    dealt = stage(rows.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()), "tree-ranges")
    tree = Window.partitionBy("tree")
    before = dealt.groupBy("tree", "part").agg(F.count("*").alias("n")).select(
        "tree", "part", F.sum("n").over(tree).alias("size"),
        (F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")).alias("before"))
    number = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order))
    return dealt.withColumn("number", number).join(before, ["tree", "part"]) \
        .withColumn("place", F.col("before") + F.col("number") - 1).drop("part", "number", "before")


def _block(place: str) -> Column:
    return F.expr(f"{place} div {BLOCK}")


def _grow(leaves: DataFrame) -> list[tuple[DataFrame, DataFrame]]:
    """Each step's leaves and block logs (tree, block, size, log), from the rows up to the trees' roots."""
    def build(block: pd.DataFrame) -> pd.DataFrame:
        first, size = block.iloc[0], int(block["size"].iloc[0])
        log = completion_log(block.sort_values("place")["leaf"].tolist(), levels_above(size))
        return pd.DataFrame({"tree": [first["tree"]], "block": [first["place"] // BLOCK], "size": [size], "log": [log]})

    steps, largest = [], leaves.agg(F.max("size")).first()[0] or 0
    while True:
        logs = stage(leaves.select("tree", "place", "size", "leaf").groupBy("tree", _block("place"))
                     .applyInPandas(build, "tree string, block long, size long, log array<string>"), "tree-logs")
        steps.append((leaves, logs))
        if largest <= BLOCK:
            return steps
        largest = -(-largest // BLOCK)
        leaves = logs.where(F.col("size") > BLOCK).select(
            "tree", F.col("block").alias("place"), _block(f"(size + {BLOCK - 1})").alias("size"),
            F.element_at("log", -1).alias("leaf"))


def _roots(steps: list[tuple[DataFrame, DataFrame]]) -> DataFrame:
    """The root of each tree: the last node of the only block of its last step."""
    found = None
    for _, logs in steps:
        last = logs.where(F.col("size") <= BLOCK).select("tree", F.element_at("log", -1).alias("leaf"))
        found = last if found is None else found.unionByName(last)
    return found


def build_manifest(docs: DataFrame, found: Column | None = None) -> Manifest:
    """Hash trees over ``docs`` (doc_id, source, lang, n_chars, text).

    ``found`` is the digest of what is found of a row now, for example in a copy; it's kept beside the row's leaf, which is
    the default. Texts are read once. Null is a source like others, and comes first. Rows of one id are ordered by
    digest, so that the manifest does not depend on the order of rows. Other columns are ignored.
    """
    leaf = row_digest(*DOCUMENT)
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    leaves = stage(docs.select(tree.alias("tree"), "doc_id", leaf.alias("leaf"),
                               (leaf if found is None else found).alias("found")), "leaves")
    steps = _grow(stage(_placed(leaves, "doc_id", "leaf", "found"), "placed-leaves"))
    roots = _roots(steps).select(F.lit("").alias("tree"), F.col("tree").alias("source"), "leaf")
    sources = _grow(stage(_placed(roots, "source"), "placed-sources"))
    root = _roots(sources).first()
    return Manifest(root and root["leaf"], steps, sources)


def _prove(steps: list[tuple[DataFrame, DataFrame]], outer: DataFrame) -> DataFrame:
    """The leaves of the first step with ``tree_root`` and ``proof``, given both for each tree's root by ``outer``."""
    def prove(leaves: pd.DataFrame, logs: pd.DataFrame) -> pd.DataFrame:
        own = logs.iloc[0]
        levels, size = levels_above(own["size"]), min(BLOCK, int(own["size"] - own["block"] * BLOCK))
        runs: dict[tuple[int, int], list[str]] = {}

        def proof(node: int) -> list[str]:
            parts = []
            for level in range(levels):
                run, at = divmod(node, ARITY)
                if (level, run) not in runs:
                    end = min((run + 1) * ARITY, -(-size // ARITY ** level))
                    runs[level, run] = [own["log"][log_position(level, i, size, levels)] for i in range(run * ARITY, end)]
                siblings = runs[level, run]
                parts.append("".join((*siblings[:at], OWN, *siblings[at + 1:])))
                node = run
            return parts + list(own["proof"])
        return leaves.drop(columns="block").assign(
            tree_root=own["tree_root"], proof=[proof(int(place) % BLOCK) for place in leaves["place"]])

    above = None
    for leaves, logs in reversed(steps):
        known = logs.where(F.col("size") <= BLOCK).join(outer, "tree")
        if above is not None:
            known = known.unionByName(logs.where(F.col("size") > BLOCK).join(
                above.select("tree", F.col("place").alias("block"), "tree_root", "proof"), ["tree", "block"]))
        schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in leaves.schema),
                            "tree_root string", "proof array<string>"])
        above = leaves.withColumn("block", _block("place")).groupBy("tree", "block") \
            .cogroup(known.groupBy("tree", "block")).applyInPandas(prove, schema)
    return above


def prove_rows(manifest: Manifest) -> DataFrame:
    """Every row's ``doc_id``, ``leaf``, ``found``, ``source_root`` and ``proof``.

    A proof has one text for each level from the row to the root: the digests of the node's run, with ``OWN`` in the node's
    place. ``folded`` computes the root from it. An empty table gives no rows.
    """
    top = _roots(manifest.sources).select("tree", F.col("leaf").alias("tree_root"), F.array().cast("array<string>").alias("proof"))
    roots = _prove(manifest.sources, top).select(F.col("source").alias("tree"), F.col("leaf").alias("tree_root"), "proof")
    return _prove(manifest.steps, roots).select("doc_id", "leaf", "found", F.col("tree_root").alias("source_root"), "proof")


def folded(node: Column, proof: Column) -> Column:
    """The root that follows from a row's digest and its proof; it's the manifest's root only if the row is unchanged."""
    return F.aggregate(proof, node, lambda own, run: F.sha2(F.replace(run, F.lit(OWN), own).cast("binary"), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof, from the row's level upwards."""
    return F.replace(F.array_join(proof, ""), F.lit(OWN), F.lit(""))
