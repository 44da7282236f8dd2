"""The corpus pipeline's first stage: which documents stay, and in which language."""

import corpus_pipeline
from tidepool.llm.staging import stage
from tidepool.sources.tables import load

SCHEMA = "doc_id long, text string, lang string"


def _languages(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = corpus_pipeline.identify_languages(spark, docs, "")
    assert kept.columns == docs.columns
    return {r.doc_id: r.lang for r in kept.collect()}


def test_unlabelled_documents_stay(spark):
    rows = [(1, "the tide is high", None), (2, "die Flut ist hoch", None), (3, None, None), (4, "12 !?", None)]
    assert _languages(spark, rows) == {1: "und", 2: "und"}


def test_missing_languages_are_filled_in(spark):
    rows = [(1, "the tide is high", "en"), (2, "die Flut ist hoch", "de"), (3, "die Flut ist hoch", None),
            (4, "the tide is high", "und"), (5, "the tide is low", "und"), (7, "12 !?", "en")]
    assert _languages(spark, rows) == {1: "en", 2: "de", 3: "de", 4: "en", 5: "en"}


def test_wrong_labels_are_put_right(spark):
    rows = [(i, f"the tide is high and the wind is low {i}", "en") for i in range(20)]
    rows += [(i, f"die Flut ist hoch und der Wind ist schwach {i}", "de") for i in range(20, 40)] + [(40, "die Flut und der Wind", "en")]
    assert _languages(spark, rows)[40] == "de"


def test_the_whole_pipeline(spark, small_root):
    """Each stage works on what the one before kept; the sequences hold whole documents of the mix."""
    docs = load(spark, small_root, "documents")
    for name, function in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(function(spark, docs, small_root), "test")
        assert docs.columns == before.columns and docs.count() > 0, name
        assert docs.join(before, "doc_id", "left_anti").count() == 0
    sequences = corpus_pipeline.run(spark, small_root)
    assert sequences.where("n_tokens > 1024").count() == 0
    packed = sequences.selectExpr("explode(doc_ids) AS doc_id").distinct()
    assert packed.exceptAll(docs.select("doc_id").distinct()).count() == 0 == docs.select("doc_id").distinct().exceptAll(packed).count()
