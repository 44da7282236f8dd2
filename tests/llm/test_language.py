"""Language identification: code lengths against the definition, and accuracy on held-out documents."""

import math
import zlib
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tidepool.llm import language
from tidepool.sources.tables import load


def _code_length(text, samples):
    """Bits for ``text`` by the definition, one byte at a time."""
    followers = {}
    for sample in samples:
        data = b"   " + sample
        for i in range(3, len(data)):
            for k in range(4):
                followers.setdefault(data[i - k:i], Counter())[data[i]] += 1
    bits, data = 0.0, b"   " + text
    for i in range(3, len(data)):
        for k in (3, 2, 1, 0):
            seen = followers.get(data[i - k:i])
            if seen is None:
                continue
            whole = sum(seen.values()) + len(seen)
            if data[i] in seen:
                bits -= math.log2(seen[data[i]] / whole)
                break
            bits -= math.log2(len(seen) / whole)
        else:
            bits += 8
    return bits


def test_code_lengths_match_the_definition(monkeypatch):
    monkeypatch.setattr(language, "CHUNK_BYTES", 10)
    samples = {"x": [b"the tide is high", b"\x00\x00\x00\x00 the"], "y": ["die Flut ist höher".encode()]}
    grams = pd.DataFrame([(k, g, 1) for k, texts in samples.items() for t in texts
                          for g in language.byte_grams(b"   " + t)], columns=["lang", "gram", "n"])
    model = language.LanguageModel(grams.groupby(["lang", "gram"], as_index=False).sum())
    texts = [b"t", "die high tide ist höchst zzz".encode(), b"\x00\x00\x00\x00\x00"]
    want = [[_code_length(t, samples[k]) for k in "xy"] for t in texts]
    assert np.allclose(model.code_lengths(texts), want, rtol=1e-5)


def test_held_out_documents_are_recognised(spark, small_root):
    docs = load(spark, small_root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    rows = language.identify_languages(docs, docs.where(~held_out)).where(held_out).collect()
    assert all(zlib.crc32(str(r.doc_id).encode()) % 4 == 2 for r in rows)
    assert sum(r.language.lang == r.lang for r in rows) >= 0.95 * len(rows)


def test_odd_texts(spark):
    rows = [(1, "the tide", "en", "a"), (2, "die Flut", "de", None), (3, None, "de", None), (4, "", None, None),
            (5, "123 !?", "en", None), (None, "tide", None, None), (1, "the tide", "en", "a"), (6, "die Flut " * 200_000, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, language string")
    got = language.identify_languages(docs, docs).collect()
    assert [r.language.lang for r in got] == ["en", "de", "und", "und", "und", "en", "en", "de"]
    assert all(0 <= r.language.score <= 1 for r in got)
    assert {r.language.lang for r in language.identify_languages(docs, docs.limit(0)).collect()} == {"und"}
    assert language.identify_languages(docs.limit(0), docs).count() == 0


def test_every_language_is_learned(spark):
    """201 made-up languages, each with a letter pair of its own."""
    letters = [chr(0x4E00 + i) for i in range(201)]
    docs = spark.createDataFrame([(i, f"{c}{c} " * 20, f"l{i}") for i, c in enumerate(letters)], "doc_id long, text string, lang string")
    assert all(r.language.lang == r.lang for r in language.identify_languages(docs, docs).collect())
