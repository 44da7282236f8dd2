"""From a table of documents to packed training sequences, one written stage after another.

Run it with ``run(spark, folder)``, where the folder holds ``documents.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import language, mixing, packing, secrets, simhash
from tidepool.llm.staging import stage
from tidepool.session import configure
from tidepool.sources.tables import load


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document the language its text is in, as learned from the labels; drop null texts and texts without a letter.

    So wrong labels are put right and missing ones filled in. The label ``und`` counts as missing. Where no document is
    labelled, all get it.
    """
    labelled = docs.withColumn("lang", F.nullif("lang", F.lit(language.UNDETERMINED)))
    readable = docs.where(language.has_letter(F.col("text")))
    return readable.withColumn("lang", language.language_of(F.col("text"), language.fit_languages(labelled))["lang"])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in texts by a mark; every document stays."""
    return secrets.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents until each source is near its target share of words."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the training sequences, with the documents in each."""
    return packing.packed_sequences(docs)


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("secret masking", mask_secrets),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of all documents; each stage's result is written and read again."""
    docs = load(configure(spark), sf_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
