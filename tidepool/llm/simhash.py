"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

Fingerprints within ``RADIUS`` differing bits are linked. Fifteen structured
bit masks serve as hash tables: bit positions are dealt out to the non-zero
vectors of GF(2)^4, and mask ``v`` keeps the positions whose vector has an odd
product with ``v``. Any three positions leave some ``v`` orthogonal to all
their vectors, so each pair within the radius agrees on some whole mask: no
link is missed.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.components import connected_components
from tidepool.llm.staging import stage

RADIUS = 3
SHINGLE_WORDS = 3
BITS = 64
# A bucket with more fingerprints than this is split by a second covering.
BUCKET_ROWS = 2000
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, width: int = SHINGLE_WORDS) -> int:
    """Majority vote, bit by bit, of the XXH64 values of a text's word shingles; 0 for no words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)))) if len(words) >= width else [b" ".join(words)]
    n = max(1, len(words) - width + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64, n)
    votes = np.zeros(BITS, np.int64)
    for i in range(0, n, HASHES_AT_ONCE):
        part = hashes[i:i + HASHES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * votes > n).tolist())


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and its text's fingerprint ``fp`` (the 64 bits as a signed long)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t.as_py(), width) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps)], names=["doc_id", "fp"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")) \
        .mapInArrow(run, "doc_id long, fp long")


def covering_masks(radius: int = RADIUS, family: int = 0) -> list[int]:
    """Masks of one covering for ``radius``; families differ in how they deal out the bit positions."""
    top = 1 << (radius + 1)
    order = random.Random(family).sample(range(BITS), BITS)
    vector = {position: i % (top - 1) + 1 for i, position in enumerate(order)}
    return [sum(1 << p for p, code in vector.items() if (code & v).bit_count() % 2) for v in range(1, top)]


def _keys(fp: Column, masks: list[int]) -> Column:
    """One (table, kept bits) struct per mask."""
    signed = np.array(masks, np.uint64).view(np.int64).tolist()
    return F.explode(F.array(*(F.struct(F.lit(i).alias("table"), fp.bitwiseAND(F.lit(m)).alias("bits"))
                               for i, m in enumerate(signed))))


def join_close(fps: np.ndarray, bucket: np.ndarray, radius: int) -> np.ndarray:
    """Group numbers (an index into ``fps``) joining rows of one bucket linked within ``radius``.

    Rows come sorted by bucket. Each pass compares all rows with those ``d``
    places on, while any bucket is that long. Pairs already joined are skipped.
    """
    group = np.arange(len(fps))
    left = np.arange(len(fps))
    d = 1
    while True:
        left = left[left + d < len(fps)]
        left = left[bucket[left] == bucket[left + d]]
        if not len(left):
            return group
        open_pairs = left[group[left] != group[left + d]]
        near = open_pairs[np.bitwise_count(fps[open_pairs] ^ fps[open_pairs + d]) <= radius]
        a, b = group[near], group[near + d]
        while len(a):  # point the larger root at the smaller until all these pairs agree
            np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
            while (group[group] != group).any():
                group = group[group]
            a, b = group[near], group[near + d]
            split = a != b
            near, a, b = near[split], a[split], b[split]
        d += 1


def _links(buckets: DataFrame, radius: int) -> DataFrame:
    """Edges between ids of ``members`` lists of (id, fp), at most one per member."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            ids = lists.flatten().field(0).to_numpy(zero_copy_only=False)
            fps = lists.flatten().field(1).to_numpy(zero_copy_only=False).view(np.uint64)
            bucket = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
            group = join_close(fps, bucket, radius)
            moved = np.flatnonzero(group != np.arange(len(group)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[group[moved]])], names=["a", "b"])
    return buckets.mapInArrow(run, "a long, b long")


def near_duplicate_groups(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id``: the smallest id reachable over links within ``radius`` bits.

    Equal fingerprints are first merged into one row, so exact copies never
    meet as pairs. A bucket of more than ``BUCKET_ROWS`` fingerprints, such as
    thousands of near copies, is split by a second covering. Its members
    then agree on all but about 15 bits, which bounds a bucket's size.

    A null or wordless text has fingerprint 0 and is linked like any other. A
    repeated row comes back as often as it went in. A row without an id gets
    its group's component, or null if no member has an id. Other columns are
    ignored.
    """
    prints = stage(fingerprints(docs, width), "fingerprints")
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("id")).where("id IS NOT NULL")
    keyed = distinct.select("id", "fp", _keys(F.col("fp"), covering_masks(radius)).alias("key"))
    large = keyed.groupBy("key").count().where(F.col("count") > BUCKET_ROWS)
    keyed = keyed.join(large, "key", "left")
    whole = keyed.where("count IS NULL").withColumn("second", F.struct(F.lit(-1).alias("table"),
                                                                       F.lit(0).cast("long").alias("bits")))
    split = keyed.where("count IS NOT NULL").withColumn(
        "second", _keys(F.col("fp"), covering_masks(radius, family=1)))
    buckets = whole.unionByName(split).groupBy("key", "second") \
        .agg(F.collect_list(F.struct("id", "fp")).alias("members")).where(F.size("members") > 1).select("members")
    components = connected_components(_links(buckets, radius))
    named = distinct.join(components, F.col("id") == F.col("node"), "left") \
        .select("fp", F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, "fp", "left").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Rows without an id stay. Of rows repeating an id, one stays.
    """
    groups = near_duplicate_groups(docs)
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("copy_of_group")).distinct()
    nameless = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    kept = docs.join(copies, F.col("doc_id") == F.col("copy_of_group"), "left_anti")
    return kept.withColumn("row_without_id", nameless).dropDuplicates(["doc_id", "row_without_id"]) \
        .drop("row_without_id")
