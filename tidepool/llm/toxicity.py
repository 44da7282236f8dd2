"""Toxicity of texts by a factorization machine over hashed terms.

A text's terms are its distinct words and their first letters, hashed into a fixed number of places. Every place has a weight
and a short vector. A text's score adds up the weights of its terms and, for each pair of terms, the product of their
vectors. So a pair such as an insult and the mention of a group can count for more, or less, than the two words alone.
Only terms that toxic texts have clearly more or less often than others take part; the rest would add up to noise in long texts.
"""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PLACES = 1 << 18
FACTORS = 8
STEM_LETTERS = 4
# The model is fitted to about this many documents of each label.
SAMPLE_DOCUMENTS = 8000
# By how many standard deviations a term's number of toxic documents must differ from chance.
CLEAR_DEVIATIONS = 5
PASSES, TEXTS_AT_ONCE, RATE, SHRINK = 12, 64, 0.1, 1e-4
# Each pass sees this share of a text's terms, so that one strong term learns to stand alone.
SEEN_SHARE = 0.7
WORD = re.compile(r"[^\W_]+")


def hashed_terms(text: str | None) -> np.ndarray:
    """Places of a text's distinct terms; the first, 0, is that of every text."""
    words = set(WORD.findall((text or "").lower()))
    stems = {"^" + w[:STEM_LETTERS] for w in words if len(w) >= STEM_LETTERS}
    places = {1 + crc32(t.encode()) % (PLACES - 1) for t in words | stems}
    return np.fromiter((0, *sorted(places)), np.int32, len(places) + 1)


def clear_terms(texts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Whether each place's terms are in clearly more or fewer toxic texts than chance has it."""
    places = np.concatenate(texts)
    seen = np.maximum(np.bincount(places, minlength=PLACES), 1)
    in_toxic = np.bincount(places, np.repeat(toxic, [len(t) for t in texts]), minlength=PLACES)
    share = toxic.mean()
    return np.abs(in_toxic - seen * share) > CLEAR_DEVIATIONS * np.sqrt(seen * share * (1 - share))


class FactorizationMachine:
    """Weights and vectors of all places, fitted by stochastic gradient steps scaled to how often a place was seen."""

    def __init__(self, seed: int = 7):
        self.weights = np.zeros(PLACES, np.float32)
        self.vectors = np.random.default_rng(seed).normal(0, 0.02, (PLACES, FACTORS)).astype(np.float32)
        self.vectors[0] = 0
        self.used = np.ones(PLACES, bool)

    def margins(self, texts: list[np.ndarray]) -> np.ndarray:
        """Log odds that each text, given by its terms, is toxic."""
        texts = [t[self.used[t]] for t in texts]
        return self._sums(np.concatenate(texts), self._starts(texts))[0]

    @staticmethod
    def _starts(texts: list[np.ndarray]) -> np.ndarray:
        return np.cumsum([0, *map(len, texts[:-1])])

    def _sums(self, terms: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        vectors = self.vectors[terms]
        total = np.add.reduceat(vectors, starts)
        own = np.add.reduceat((vectors * vectors).sum(axis=1), starts)
        return np.add.reduceat(self.weights[terms], starts) + ((total * total).sum(axis=1) - own) / 2, total

    def fit(self, texts: list[np.ndarray], toxic: np.ndarray, importance: np.ndarray, seed: int = 7) -> FactorizationMachine:
        """Fit to texts with labels 0 and 1, each weighing as much as its ``importance``."""
        self.used = clear_terms(texts, toxic)
        self.used[0] = True
        texts = [t[self.used[t]] for t in texts]
        draw, steps = np.random.default_rng(seed), np.full((PLACES, 1 + FACTORS), 1e-6, np.float32)
        for _ in range(PASSES):
            order = draw.permutation(len(texts))
            for begin in range(0, len(order), TEXTS_AT_ONCE):
                rows = order[begin:begin + TEXTS_AT_ONCE]
                seen = [texts[r][(texts[r] == 0) | (draw.random(len(texts[r])) < SEEN_SHARE)] for r in rows]
                self._step(seen, toxic[rows], importance[rows], steps)
        return self

    def _step(self, texts: list[np.ndarray], toxic: np.ndarray, importance: np.ndarray, steps: np.ndarray) -> None:
        terms, sizes = np.concatenate(texts), np.array([len(t) for t in texts])
        margins, total = self._sums(terms, self._starts(texts))
        error = np.repeat(importance * (1 / (1 + np.exp(-margins.clip(-30, 30))) - toxic), sizes)[:, None]
        slopes = np.hstack([error, error * (np.repeat(total, sizes, axis=0) - self.vectors[terms])])
        order = np.argsort(terms, kind="stable")
        places, first = np.unique(terms[order], return_index=True)
        slope = np.add.reduceat(slopes[order], first)
        values = np.hstack([self.weights[places, None], self.vectors[places]])
        slope += SHRINK * values
        slope[places == 0, 1:] = 0
        steps[places] += slope * slope
        values -= RATE * slope / np.sqrt(steps[places])
        self.weights[places], self.vectors[places] = values[:, 0], values[:, 1:]


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> FactorizationMachine | None:
    """A machine fitted to ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic: 0 or 1) covers; None if it covers none.

    The sample is drawn by a hash of the id: the same documents on every run, read whole. Each label weighs as
    much as its share of all labels. Labels of other values and rows without an id are left out.
    """
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "toxic")
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if not counts:
        return None
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    share = F.when(F.col("toxic") == 1, SAMPLE_DOCUMENTS / counts.get(1, 1)).otherwise(SAMPLE_DOCUMENTS / counts.get(0, 1))
    hashed = F.pandas_udf(lambda texts: texts.map(hashed_terms), "array<int>")
    # The sampled labels are few by construction.
    sample = docs.select("doc_id", "text").join(F.broadcast(known.where(draw < share)), "doc_id") \
        .select("toxic", hashed("text").alias("terms")).toPandas()
    # Copies of one text count once, or all its words would look telling.
    sample = sample[~sample["terms"].map(bytes).duplicated()]
    if not len(sample):
        return None
    toxic = sample["toxic"].to_numpy(np.float32)
    importance = np.where(toxic == 1, counts.get(1, 0) / max(toxic.sum(), 1), counts.get(0, 0) / max((1 - toxic).sum(), 1))
    return FactorizationMachine().fit(list(sample["terms"]), toxic, importance / importance.mean())


def toxicity(text: Column, machine: FactorizationMachine | None) -> Column:
    """Probability from 0 to 1 that a whole text is toxic; 0 for every text without a machine.

    A null text counts as empty, and an empty text gets what the machine expects of a text without terms.
    """
    if machine is None:
        return F.lit(0.0)
    shared = SparkSession.active().sparkContext.broadcast(machine)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        parts = [shared.value.margins([hashed_terms(t) for t in texts.iloc[i:i + TEXTS_AT_ONCE]])
                 for i in range(0, len(texts), TEXTS_AT_ONCE)]
        return pd.Series(1 / (1 + np.exp(-np.concatenate([*parts, []]).clip(-30, 30))))
    return score(text)
