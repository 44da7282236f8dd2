"""Mixing: apportionment against its definition, and a mix near its targets."""

import random

import numpy as np
from pyspark.sql import functions as F

from tidepool.llm import mixing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"


def _documents(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(["Tide", "é", "x"][i % 3] for _ in range(rng.randrange(400))), None,
             rng.choice(["a", "a", "a", "b", "c", None, "é"]), 1, "clash") for i in range(600)]
    rows += [(None, "no id", "en", "b", 5, None), (1000, None, None, "b", None, None), (1001, " long" * 20_000, "en", "c", 9, None)]
    return rows + rows[:3], spark.createDataFrame(rows + rows[:3], SCHEMA)


def test_seats_go_to_the_highest_quotients():
    rng = np.random.default_rng(1)
    for _ in range(200):
        claims, seats = rng.integers(0, 60, 7).astype(float), int(rng.integers(0, 90))
        quotients = sorted((-c / (2 * i + 1), k) for k, c in enumerate(claims) for i in range(seats) if c)[:seats]
        assert mixing.sainte_lague(claims, seats).tolist() == [sum(k == j for _, k in quotients) for j in range(7)]


def test_excess_is_shared_again():
    got = mixing.share_out(np.array([5., 2., 1.]), np.array([10., 100., 100.]), 100.)
    assert np.allclose(got, [10, 60, 30])
    assert mixing.repeating_weights([None, "b", "a", "é"]) == {"a": 5, "b": 2, "é": 1, None: 5}


def test_sources_come_near_their_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_DOCUMENTS", 100)
    rows, docs = _documents(spark)
    mixed = mixing.mix(docs).withColumn("taken", mixing.words_taken("takes")).select("row.*", "*").drop("row") \
        .toDF(*docs.columns, "words", "source_size", "target", "takes", "taken").toPandas()
    assert len(mixed) == len(rows)
    assert mixed.words.sum() == sum(len((r[1] or "").split()) for r in rows)
    assert (mixed.taken <= 2 * mixed.words).all()
    for _, source in mixed.groupby(mixed.source.fillna("")):
        assert abs(source.taken.sum() - source.target.iloc[0]) <= 7 * mixing.BLOCK_WORDS
        assert source.source_size.iloc[0] == source.words.sum()
    targets = mixed.groupby(mixed.source.fillna("")).target.first()
    assert np.isclose(targets.sum(), 1.5 * mixed.words.sum())


def test_mix_holds_the_words_taken(spark):
    _, docs = _documents(spark)
    total = mixing.mix(docs).agg({"size": "sum"}).first()[0]
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    first, again = ([r.text for r in df.orderBy("doc_id", "text").collect()] for df in (mixed, mixing.mixed_documents(docs)))
    assert first == again
    assert abs(sum(len((t or "").split()) for t in first) - 1.5 * total) <= 5 * mixing.BLOCK_WORDS
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_a_small_source_beside_a_large_one(spark, monkeypatch):
    """Shards follow a source's own size, so short documents of a small source are not spread too thin."""
    monkeypatch.setattr(mixing, "SHARD_DOCUMENTS", 100)
    small, large = spark.range(1500), spark.range(1500, 80_000)
    text = F.array_join(F.array_repeat(F.lit("tide"), 20), " ")
    docs = small.select(F.col("id").alias("doc_id"), F.lit("small").alias("source"), text.alias("text")) \
        .unionByName(large.select(F.col("id").alias("doc_id"), F.lit("large").alias("source"), text.alias("text")))
    for r in mixing.mix(docs).groupBy("row.source").agg(F.first("target").alias("target"),
                                                        F.sum(mixing.words_taken(F.col("takes"))).alias("taken")).collect():
        assert abs(r.taken - r.target) <= 0.01 * r.target
