"""The corpus operators applied to whole stored tables; each function takes (spark, tables folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import language, mixing, neighbours, ngrams, packing, passages, products, secrets, simhash, toxicity
from tidepool.plans.job import corpus_job
from tidepool.sources.tables import load


def _fold(folds: int) -> Column:
    """A fixed number from 0 to ``folds`` - 1 for each document, the same in every table and run."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(0))


@corpus_job
def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate component."""
    return simhash.near_duplicate_groups(load(spark, root, "documents")) \
        .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


@corpus_job
def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences, with a checksum of its tokens."""
    return packing.pack(load(spark, root, "documents")) \
        .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


@corpus_job
def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets found in each document: counts of strong findings, and all spans with linked weak ones."""
    found = secrets.find_secrets(load(spark, root, "documents").select("doc_id", "text"))
    spans = F.col("secret_spans")

    def count(kind: int) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    strong = F.filter(spans, lambda s: s["kind"] < secrets.KEY)
    return found.select(
        "doc_id", count(secrets.ASSIGN).alias("n_assign"), count(secrets.ACCESS).alias("n_access"),
        count(secrets.HEX).alias("n_hex"), F.sha2(secrets.describe_spans(strong), 256).alias("base_sha256"),
        secrets.describe_spans(spans).alias("spans"))


@corpus_job
def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of each document, and its source's size and target."""
    return mixing.mix(load(spark, root, "documents").select("doc_id", "text", "source")) \
        .select("row.doc_id", "size", "source_size", "target", mixing.words_taken(F.col("takes")).alias("taken"))


@corpus_job
def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of each document; a quarter of the documents is held out from learning."""
    docs = load(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = _fold(4) == 2
    return language.identify_languages(docs, docs.where(~held_out)) \
        .select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")


@corpus_job
def passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document stands in an earlier one, and a checksum of the rest."""
    removed = F.col("removed")
    return passages.remove_repeated_passages(load(spark, root, "documents")).select(
        "doc_id", "n_bytes", F.aggregate(removed, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.size(removed).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


@corpus_job
def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of each document under the language model; a seventh of the documents is held out from learning."""
    docs = load(spark, root, "documents").select("doc_id", "text")
    held_out = _fold(7) == 2
    model, words = ngrams.fit(docs.where(~held_out))
    return ngrams.score_documents(docs, model, words).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"),
        "base_score", "score")


@corpus_job
def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic; a fifth of the documents is held out from learning."""
    docs = load(spark, root, "documents").select("doc_id", "text")
    held_out = _fold(5) == 0
    machine = toxicity.fit_toxicity(docs, load(spark, root, "labels").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), machine).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _every_hundredth(table: DataFrame) -> DataFrame:
    return table.where("vec_id % 100 = 0")


@corpus_job
def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 10 nearest vectors found for every hundredth vector."""
    table = load(spark, root, "embeddings")
    return neighbours.nearest_neighbours(table, _every_hundredth(table))


@corpus_job
def vector_products(spark: SparkSession, root: str) -> DataFrame:
    """The 10 highest inner products of every hundredth vector."""
    table = load(spark, root, "embeddings")
    return products.top_products(table, _every_hundredth(table))
