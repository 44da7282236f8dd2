"""Language identification by prediction by partial matching over bytes.

Each language has a context tree of up to ``ORDER`` bytes with frozen counts,
learned from a bounded sample of labelled documents. A byte is coded in the longest known context; where that
context has not seen the byte, an escape (as likely as the context has distinct
followers) leads to the next shorter one, and in the end to 8 plain bits.
The language with the shortest code for the whole text wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ORDER = 3
UNDETERMINED = "und"
# The sample: about this many documents of each language, fewer of each when there are very many languages.
SAMPLE_DOCUMENTS = 400
ALL_SAMPLE_DOCUMENTS = 80_000
LEAST_SAMPLE_DOCUMENTS = 20
SLOT_BITS = 21
# Code lengths laid out for direct lookup, of all languages together.
LAID_OUT = 1 << 24
CHUNK_BYTES = 1 << 20
PAD = b" " * ORDER


def byte_grams(text: bytes) -> np.ndarray:
    """Each byte together with the ``ORDER`` bytes before it, as one number; the first ``ORDER`` bytes give only context."""
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    return data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]


class ContextTree:
    """One language's counts: per context length, the grams seen and each context's total and distinct followers."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        self.levels = []
        for size in range(ORDER, -1, -1):
            seen, place = np.unique(grams & np.uint32(2 ** (8 * size + 8) - 1), return_inverse=True)
            times = np.bincount(place, counts)
            contexts, place = np.unique(seen >> np.uint32(8), return_inverse=True)
            self.levels.append((seen, times, contexts, np.bincount(place, times), np.bincount(place)))

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Exact code length of each gram's last byte after the bytes before it."""
        bits, waiting = np.zeros(len(grams)), np.arange(len(grams))
        for size, (seen, times, contexts, total, followers) in zip(range(ORDER, -1, -1), self.levels):
            gram = grams[waiting] & np.uint32(2 ** (8 * size + 8) - 1)
            context = np.minimum(np.searchsorted(contexts, gram >> np.uint32(8)), len(contexts) - 1)
            known = contexts[context] == gram >> np.uint32(8)
            place = np.minimum(np.searchsorted(seen, gram), len(seen) - 1)
            coded = seen[place] == gram
            share = np.where(coded, times[place], followers[context]) / (total[context] + followers[context])
            bits[waiting[known]] -= np.log2(share[known])
            waiting = waiting[~coded]
        bits[waiting] += 8
        return bits


class LanguageModel:
    """Context trees of all languages, with the code lengths of the learned grams laid out for direct lookup."""

    def __init__(self, grams: pd.DataFrame):
        self.languages = sorted(grams["lang"].unique())
        self.trees = []
        for language in self.languages:
            own = grams[grams["lang"] == language]
            self.trees.append(ContextTree(own["gram"].to_numpy(np.uint32), own["n"].to_numpy(float)))
        self.slot_bits = min(SLOT_BITS, (LAID_OUT // max(len(self.trees), 1)).bit_length() - 1)
        known = grams.groupby("gram")["n"].sum().sort_values().index.to_numpy(np.uint32)
        slots = self._slot(known)  # of grams sharing a slot, the most frequent is last and stays
        self.keys = np.zeros(1 << self.slot_bits, np.uint32)
        self.lengths = np.zeros((1 << self.slot_bits, len(self.trees)), np.float32)
        self.keys[slots] = known
        taken = np.unique(slots)
        self.lengths[taken] = self._exact(self.keys[taken])

    def _slot(self, grams: np.ndarray) -> np.ndarray:
        return (grams * np.uint32(2654435761)) >> np.uint32(32 - self.slot_bits)

    def _exact(self, grams: np.ndarray) -> np.ndarray:
        return np.stack([tree.bits(grams) for tree in self.trees], axis=1).astype(np.float32)

    def _lengths(self, grams: np.ndarray) -> np.ndarray:
        slots = self._slot(grams)
        out = self.lengths[slots]
        other = np.flatnonzero((self.keys[slots] != grams) | (grams == 0))
        if len(other):
            distinct, place = np.unique(grams[other], return_inverse=True)
            out[other] = self._exact(distinct)[place]
        return out

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits each language needs for each whole text."""
        total = np.zeros((len(texts), len(self.languages)))
        rows, parts, held = [], [], 0
        for row, text in enumerate(texts):
            text = PAD + text
            for start in range(0, len(text) - ORDER, CHUNK_BYTES):
                rows.append(row)
                parts.append(text[start:start + CHUNK_BYTES + ORDER])
                held += len(parts[-1])
                if held >= CHUNK_BYTES:
                    self._add(total, rows, parts)
                    rows, parts, held = [], [], 0
        if parts:
            self._add(total, rows, parts)
        return total

    def _add(self, total: np.ndarray, rows: list[int], parts: list[bytes]) -> None:
        sizes = np.array([len(p) for p in parts])
        starts = np.cumsum(sizes) - sizes
        bounds = np.stack([starts, starts + sizes - ORDER], axis=1).ravel()[:-1]
        sums = np.add.reduceat(self._lengths(byte_grams(b"".join(parts))), bounds, axis=0, dtype=np.float64)[::2]
        np.add.at(total, rows, sums)


def fit_languages(labelled: DataFrame) -> LanguageModel | None:
    """Context trees from a sample of ``labelled`` (doc_id, text, lang); None if nothing is labelled.

    The sample is drawn by a hash of the id, so it is the same on every run; texts in it are read whole.
    """
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    counts = known.groupBy("lang").agg(F.count("*").alias("n")).collect()
    if not counts:
        return None
    each = min(SAMPLE_DOCUMENTS, max(LEAST_SAMPLE_DOCUMENTS, ALL_SAMPLE_DOCUMENTS // len(counts)))
    shares = known.sparkSession.createDataFrame([(r["lang"], each / r["n"]) for r in counts], "lang string, share double")
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    # One row per language.
    sample = known.join(F.broadcast(shares), "lang").where(draw < F.col("share")).select("lang", F.col("text").cast("binary"))

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                gram, n = np.unique(byte_grams(PAD + text.as_py()), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(gram), pa.string()), pa.array(gram.astype(np.int64)),
                                                  pa.array(n.astype(np.int64))], names=["lang", "gram", "n"])
    counted = sample.mapInArrow(grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    learned = counted.toPandas()
    return LanguageModel(learned) if len(learned) else None


def has_letter(text: Column) -> Column:
    """Whether a text has a letter, without which it is in no language; null for a null text."""
    return text.rlike(r"\p{L}")


def language_of(text: Column, model: LanguageModel | None) -> Column:
    """Struct of ``lang`` and ``score`` (its share of probability among all languages) for a whole text.

    A text that is null or has no letter, or any text without a model, is ``und`` with score 0.
    """
    if model is None:
        return F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"lang": UNDETERMINED, "score": 0.0}, index=range(len(texts)))
        readable = np.flatnonzero(texts.notna().to_numpy())
        if len(readable):
            bits = shared.value.code_lengths([bytes(t) for t in texts.iloc[readable]])
            best = bits.argmin(axis=1)
            out.loc[readable, "lang"] = np.array(shared.value.languages, object)[best]
            out.loc[readable, "score"] = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
        return out
    return predict(F.when(has_letter(text), text).cast("binary"))


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` with a column ``language`` (``lang``, ``score``), learned from ``labelled``.

    Every row comes back, repeated ones included; only ``text`` decides. A column named ``language`` is replaced.
    """
    return docs.withColumn("language", language_of(F.col("text"), fit_languages(labelled)))
