"""SimHash near-duplicates against a brute-force comparison of all pairs."""

import random

import numpy as np
import pytest
import xxhash

from tidepool.llm import simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id string"


def _brute_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _brute_components(prints):
    near = [(i, j) for i, a in enumerate(prints) for j in range(i) if (a ^ prints[j]).bit_count() <= 3]
    root, before = list(range(len(prints))), None
    while root != before:
        before = list(root)
        for i, j in near:
            root[i] = root[j] = min(root[i], root[j])
    return root


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = [f"W{i}é" for i in range(300)]
    out = [None, "", " \n\t ", "One", "two words", "one"]
    for _ in range(12):
        base = rng.choices(words, k=150)
        out.append(" ".join(base))
        for _ in range(5):
            base = list(base)
            base[rng.randrange(150)] = rng.choice(words)
            out.append(" ".join(base))
    out += [out[10], "long " * 70_000]
    return out


def test_groups_match_all_pairs(spark, texts):
    rows = [(i, t, None, None, None, "clash") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    prints = [_brute_fingerprint(t) for t in texts]
    assert [got[i].fp & (2**64 - 1) for i in range(len(texts))] == prints
    assert [got[i].component_id for i in range(len(texts))] == _brute_components(prints)


@pytest.mark.parametrize("family", [0, 1])
def test_every_three_positions_leave_a_common_table(family):
    masks = simhash.covering_masks(3, family)
    rng = random.Random(1)
    for _ in range(5000):
        flipped = sum(1 << p for p in rng.sample(range(64), 3))
        assert any(not flipped & m for m in masks)


def test_large_buckets_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 3)
    rng = random.Random(2)
    prints = [rng.getrandbits(64) for _ in range(8)]
    for _ in range(150):
        prints.append(rng.choice(prints) ^ sum(1 << p for p in rng.sample(range(64), 3)))
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, width: docs)
    rows = [(i, int(np.uint64(p).view(np.int64))) for i, p in enumerate(prints)]
    got = simhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, fp long")).collect()
    assert [r.component_id for r in sorted(got)] == _brute_components(prints)


def test_one_document_of_a_group_stays(spark):
    rows = [(3, "a b c d", "en", None, 7, "x"), (1, "a b c d", "en", None, 7, "y"), (1, "a b c d", "en", None, 7, "y"),
            (None, "q r s t", None, None, None, None), (None, None, None, None, None, None), (5, "k l m", "de", None, 5, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 0, 1, 5]
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0
