"""Toxicity: pair scores against their definition, learned pairs, held-out accuracy and odd rows. All insults are made up or mild."""

import random

import numpy as np
from pyspark.sql import functions as F

from tidepool.llm import toxicity
from tidepool.llm.queries import document_toxicity
from tidepool.sources.tables import load


def test_margins_add_up_weights_and_pairs():
    machine = toxicity.FactorizationMachine()
    draw = np.random.default_rng(1)
    machine.weights, machine.vectors = draw.normal(size=toxicity.PLACES), draw.normal(size=(toxicity.PLACES, 3))
    texts = [toxicity.hashed_terms(t) for t in ("the tide is high", "", "Tide, TIDE tide!")]
    want = [machine.weights[t].sum() + sum(machine.vectors[a] @ machine.vectors[b] for i, a in enumerate(t) for b in t[:i])
            for t in texts]
    assert np.allclose(machine.margins(texts), want)
    assert len(texts[1]) == 1 and len(texts[2]) == 3


def test_a_pair_can_be_toxic_where_its_words_alone_are_not():
    draw = random.Random(2)
    texts, toxic = [], []
    for _ in range(4000):
        words = [f"w{draw.randrange(300)}" for _ in range(20)]
        insult, group = draw.random() < 0.5, draw.random() < 0.5
        texts.append(toxicity.hashed_terms(" ".join(words + ["rascal"] * insult + ["sailors"] * group)))
        toxic.append(insult and group)
    toxic = np.array(toxic, np.float32)
    machine = toxicity.FactorizationMachine().fit(texts[:3000], toxic[:3000], np.ones(3000))
    assert ((machine.margins(texts[3000:]) > 0) == toxic[3000:]).mean() > 0.99


def test_held_out_documents(spark, small_root):
    root = small_root.replace("sf0.001", "sf0.1")
    scored = document_toxicity(spark, root).join(load(spark, root, "labels"), "doc_id").where("held_out")
    right = {r.toxic: (r.right, r.n) for r in scored.groupBy("toxic").agg(
        F.count_if(F.col("predicted") == F.col("toxic")).alias("right"), F.count("*").alias("n")).collect()}
    assert right[1][0] >= 0.9 * right[1][1] and right[0][0] >= 0.98 * right[0][1]


def test_odd_rows(spark):
    rows = [(i, f"you rascal {i}" if i % 2 else f"you sailor {i}", i) for i in range(400)]
    rows += [(500, None, 0), (501, "", 0), (None, "rascal", 0), (1, "you rascal", 1), (502, "you rascal " * 200_000, 0), (503, "¿?", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(i, i % 2, "x") for i in range(400)] + [(None, 1, "x"), (3, None, "x"), (5, 7, "x")],
                                   "doc_id long, toxic int, text string")
    machine = toxicity.fit_toxicity(docs, labels)
    scored = docs.select("doc_id", "text", toxicity.toxicity(F.col("text"), machine).alias("score")).collect()
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    assert all((r.score > 0.5) == ("rascal" in r.text) for r in scored if r.text and "you" in r.text)
    assert len({r.score for r in scored if not r.text}) == 1
    assert toxicity.fit_toxicity(docs, labels.limit(0)) is None
    assert toxicity.fit_toxicity(docs.limit(0), labels) is None
    one_label = toxicity.fit_toxicity(docs, labels.where("toxic = 0"))
    assert docs.select(toxicity.toxicity(F.col("text"), one_label).alias("s")).where("s >= 0.5").count() == 0
    assert docs.select(toxicity.toxicity(F.col("text"), None).alias("s")).where("s <> 0").count() == 0
    assert docs.limit(0).select(toxicity.toxicity(F.col("text"), machine)).count() == 0
