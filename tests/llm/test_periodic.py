"""Periodic runs against a search of every period at every word."""

import random

import pytest
from pyspark.sql import functions as F

from tidepool.llm import periodic


def _plain_runs(words, shortest):
    """(start, length, period) of every run, by comparing the whole text with itself at each distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            if not same and start is not None:
                length = i - start + period
                if length >= max(shortest, 2 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def _random_text(draw):
    words = [b"%d" % draw.randrange(draw.choice([1, 2, 3, 8])) for _ in range(draw.choice([0, 1, 5, 13, 40, 90]))]
    if words and draw.random() < 0.5:
        start = draw.randrange(len(words))
        period = draw.randrange(1, len(words) - start + 1)
        words = words[:start] + [words[start + i % period] for i in range(len(words) - start)]
    return words * draw.choice([1, 1, 2])


@pytest.mark.parametrize("at_once", [1, 5, 16, 1 << 17])
def test_runs_equal_those_of_a_plain_search(monkeypatch, at_once):
    monkeypatch.setattr(periodic, "WORDS_AT_ONCE", at_once)
    draw = random.Random(at_once)
    for _ in range(300):
        texts = [_random_text(draw) for _ in range(draw.choice([1, 3]))]
        shortest = draw.choice([1, 2, 12])
        runs, places, repeated = periodic.runs_of_texts(texts, shortest)
        want, covered = [], set()
        for words, place in zip(texts, places.tolist()):
            for start, length, period in _plain_runs(words, shortest):
                want.append((place + start, length, period))
                covered.update(range(place + start + period, place + start + length))
        assert list(zip(*(c.tolist() for c in runs))) == want
        assert set(repeated.nonzero()[0].tolist()) == covered


def test_odd_texts(spark):
    chorus = "row row row your boat " * 4
    texts = {"null": None, "empty": "", "blank": " \t\n", "plain": "the tide is  high", "chorus": "now " + chorus + "gently",
             "short": "ho ho ho", "one word": "ho " * 300_000, "wide": "é ü " * 10}
    rows = [(name, text, i) for i, (name, text) in enumerate(texts.items())] + [("chorus again", texts["chorus"], None)]
    docs = spark.createDataFrame(rows, "name string, text string, runs long").repartition(2)
    got = {r.name: r.found for r in docs.select("name", periodic.periodic_runs(F.col("text")).alias("found")).collect()}
    assert len(got) == len(rows)
    for name in ("null", "empty", "blank"):
        assert (got[name].runs, got[name].kept) == ([], "")
    assert (got["plain"].runs, got["plain"].kept) == ([], "the tide is high")
    assert ([tuple(r) for r in got["chorus"].runs], got["chorus"].kept) == ([(1, 20, 5)], "now row row row your boat gently")
    assert got["chorus again"] == got["chorus"]
    assert got["short"].runs == []
    assert ([tuple(r) for r in got["one word"].runs], got["one word"].kept) == ([(0, 300_000, 1)], "ho")
    assert ([tuple(r) for r in got["wide"].runs], got["wide"].kept) == ([(0, 20, 2)], "é ü")
    assert docs.limit(0).select(periodic.periodic_runs(F.col("text"))).count() == 0
