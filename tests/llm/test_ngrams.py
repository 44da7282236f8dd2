"""Language-model scores: the word part against its definition, the filter against exact counts."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tidepool.llm import bloom, ngrams
from tidepool.sources.tables import load


def _tokens(text):
    return [*(text or "").encode().lower().split(), b"<end>"]


def _base(rows, training):
    counts = Counter(t for _, text in training for t in _tokens(text))
    floor = sum(counts.values()) + len(counts) + 1
    return [(len(_tokens(text)), sum(counts[t] > 0 for t in _tokens(text)),
             sum(math.log10((counts[t] + 1) / floor) for t in _tokens(text))) for _, text in rows]


@pytest.mark.parametrize("frequent", [0, 3, 1 << 18])
def test_word_scores_match_the_definition(spark, monkeypatch, frequent):
    monkeypatch.setattr(ngrams, "FREQUENT_WORDS", frequent)
    monkeypatch.setattr(ngrams, "SHARD_WORDS", 50)
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choice(["The", "tide", f"w{rng.randrange(90)}", "é"]) for _ in range(rng.randrange(60))))
            for i in range(60)] + [(100, None), (101, ""), (None, "The tide"), (1, "new words"), (1, "new words"), (102, "tide " * 30_000)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, row string")
    model, words = ngrams.fit(docs.limit(40).where("doc_id < 40"))
    got = ngrams.score_documents(docs, model, words).collect()
    want = _base(rows, rows[:40])
    key = lambda r: (r[0], r[1], round(r[2], 6))
    assert sorted(key((r.n_tokens, r.n_known, r.base_score)) for r in got) == sorted(map(key, want))


def test_nothing_learned_and_nothing_to_score(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    model, words = ngrams.fit(docs.limit(0))
    assert [r.base_score for r in ngrams.score_documents(docs, model, words).collect()] == [0, 0]
    assert ngrams.score_documents(docs.limit(0), model, words).count() == 0


def test_filter_holds_magnitudes():
    rng = np.random.default_rng(1)
    grams = rng.integers(0, 1 << 63, 20_000).astype(np.uint64) * np.uint64(2)
    level = rng.integers(1, 6, 20_000)
    bits = np.zeros(bloom.FILTER_BITS // 8, np.uint8)
    for j in range(1, 6):
        at = bloom.bit_places(grams[level >= j], j).ravel()
        np.bitwise_or.at(bits, at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))
    model = ngrams.Model(bits, 1, grams[:0], grams[:0], grams[:0], 0, 0)
    assert (model.count(grams) == 1.5 * 2.0 ** level).mean() > 0.999
    assert (model.count(grams + np.uint64(1)) == 0).mean() > 0.999


def test_pairs_help_on_held_out_documents(spark, small_root):
    docs = load(spark, small_root, "documents")
    model, words = ngrams.fit(docs.where("doc_id % 7 <> 2"))
    rows = ngrams.score_documents(docs.where("doc_id % 7 = 2"), model, words).collect()
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_every_pair_has_a_say_whatever_fits_the_broadcast_filter(spark, monkeypatch):
    rows = [(1, "high tide low tide"), (2, "high tide low tide"), (3, "calm sea"), (4, "grey sea")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    asked = spark.createDataFrame([(1, "calm sea"), (2, "calm tide"), (3, "high tide")], "doc_id long, text string")
    monkeypatch.setattr(ngrams, "SHARD_WORDS", 2)

    def scores():
        return {r.doc_id: r.score for r in ngrams.score_documents(asked, *ngrams.fit(docs)).collect()}
    roomy = scores()
    monkeypatch.setattr(ngrams, "ENTRY_BITS", bloom.FILTER_BITS)  # room for one entry
    assert scores() == pytest.approx(roomy)
    floor, unseen = 16 + 7 + 1, math.log10(0.85)
    calm, sea, end = 2 / floor, 3 / floor, 5 / floor
    want = math.log10(0.85 * calm + 0.15 / 5) + math.log10(0.85 * sea + 0.15) + math.log10(0.85 * end + 0.15)
    assert roomy[1] == pytest.approx(want)
    assert roomy[2] == pytest.approx(math.log10(0.85 * calm + 0.15 / 5) + math.log10(5 / floor) + unseen
                                     + math.log10(0.85 * end + 0.15 * 3 / 6))


@pytest.mark.parametrize("frequent", [3, 1 << 18])
def test_scores_are_those_of_probabilities_that_add_up_to_one(spark, monkeypatch, frequent):
    monkeypatch.setattr(ngrams, "FREQUENT_WORDS", frequent)
    monkeypatch.setattr(ngrams, "SHARD_WORDS", 50)
    rng = random.Random(8)
    rows = [(i, " ".join(f"w{int(rng.paretovariate(0.7)) % 60}" for _ in range(rng.randrange(80)))) for i in range(80)]
    texts = [_tokens(text) for _, text in rows[:60]]
    counts = Counter(t for text in texts for t in text)
    pairs = Counter(pair for text in texts for pair in zip([b"<end>", *text], text))
    kept = {pair: math.floor(1.5 * 2 ** (n.bit_length() - 1)) for pair, n in pairs.items()}
    follows = Counter()
    for (before, _), n in kept.items():
        follows[before] += n
    floor = sum(counts.values()) + len(counts) + 1

    def probability(before, word):
        share = (counts[word] + 1) / floor
        return 0.85 * share + 0.15 * kept.get((before, word), 0) / follows[before] if follows[before] else share
    for before in [*counts, b"new"]:
        assert sum(probability(before, word) for word in [*counts, b"new"]) == pytest.approx(1)
    docs = spark.createDataFrame([*rows, (100, "new words w1"), (101, None)], "doc_id long, text string")
    got = {r.doc_id: r.score for r in ngrams.score_documents(docs, *ngrams.fit(docs.where("doc_id < 60"))).collect()}
    for doc_id, text in [*rows, (100, "new words w1"), (101, None)]:
        tokens = _tokens(text)
        assert got[doc_id] == pytest.approx(sum(math.log10(probability(*p)) for p in zip([b"<end>", *tokens], tokens)), abs=0.05)


def test_mixing_can_be_undone():
    values = np.random.default_rng(4).integers(0, 1 << 63, 1000).astype(np.uint64) * np.uint64(2)
    assert (bloom.unmix(bloom.mix(values)) == values).all()
