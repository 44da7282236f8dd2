"""Removal of repeated passages against a search of every 50-byte string."""

import random

import numpy as np
import pytest

from tidepool.llm import passages


def _brute(rows):
    first = {}
    for doc_id, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            first[data[i:i + 50]] = min(doc_id, first.get(data[i:i + 50], doc_id))
    out = {}
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 49):
            if first[data[i:i + 50]] < doc_id:
                gone[i:i + 50] = True
        out[doc_id] = bytes(np.frombuffer(data, np.uint8)[~gone])
    return out


def _rows():
    rng = random.Random(6)

    def prose(n):
        return "".join(rng.choice(["tide", "é", " ", "swell ", "ab", "\n"]) for _ in range(n))
    common = [prose(n) for n in (12, 16, 20, 60, 200)]
    rows = [(50, None), (51, ""), (52, "short"), (53, "a" * 49), (54, "a" * 50), (55, "a" * 120), (56, "ab" * 60), (57, "ab" * 90)]
    for i in range(50):
        text = prose(rng.randrange(80))
        for passage in rng.sample(common, 2):
            text += passage + prose(rng.randrange(40))
        rows.append((i, text))
    return rows + [(70, rows[20][1]), (71, rows[20][1][:100] + "X" + rows[20][1][101:])]


@pytest.mark.parametrize("gram_bytes", [200, 1 << 22])
def test_removed_bytes_match_the_definition(spark, monkeypatch, gram_bytes):
    monkeypatch.setattr(passages, "CHUNK_BYTES", 64)
    monkeypatch.setattr(passages, "GRAM_BYTES", gram_bytes)
    rows = _rows()
    docs = spark.createDataFrame([(d, t, "clash") for d, t in rows], "doc_id long, text string, start string").repartition(4)
    got = passages.remove_repeated_passages(docs).collect()
    assert {r.doc_id: bytes(r.kept) for r in got} == _brute(rows)
    for r in got:
        assert r.n_bytes == len(r.kept) + sum(s.end - s.start for s in r.removed)
        assert all(a.end < b.start for a, b in zip(r.removed, r.removed[1:]))


def test_rows_without_id_and_repeated_rows(spark):
    text = "some passage that is clearly longer than fifty bytes in all"
    docs = spark.createDataFrame([(None, text), (2, text), (2, text), (3, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, len(r.kept)) for r in passages.remove_repeated_passages(docs).collect())
    assert got == [(0, len(text)), (2, len(text)), (2, len(text)), (3, 0)]
    assert passages.remove_repeated_passages(docs.limit(0)).count() == 0


def test_suffixes_are_ordered():
    rng = random.Random(9)
    text = bytes(rng.choice(b"ab") for _ in range(30)) * 6 + bytes(rng.choice(b"abc") for _ in range(300))
    starts = np.arange(len(text) - 49)
    order, new = passages.sort_suffixes(text, starts)
    assert sorted(order.tolist()) == starts.tolist()
    groups = [[text[i:i + 50] for i in g] for g in np.split(order, np.flatnonzero(new)[1:])]
    assert [g[0] for g in groups] == sorted({text[i:i + 50] for i in starts})
    assert all(len(set(g)) == 1 for g in groups)
