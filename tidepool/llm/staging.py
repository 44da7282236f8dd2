"""Intermediate tables in the shared folder, so that a lost executor costs one stage, not the whole lineage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.session import fresh_dir


# Spark then deletes a query's shuffle files as soon as its result is written.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Texts go to Python in batches of so many bytes. Spark's usual 10,000 rows of long texts, and what is made of them,
# take hundreds of megabytes beside an executor's heap.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
WHILE_STAGING = {FREE_SHUFFLES: "true", BATCH_BYTES: "4MB"}


class Staged:
    """A DataFrame written to a new shared folder and read back; ``drop`` removes that folder."""

    def __init__(self, df: DataFrame, name: str):
        self.spark = df.sparkSession
        self.path = fresh_dir(self.spark, name)
        before = {name: self.spark.conf.get(name) for name in WHILE_STAGING}
        try:
            for name, value in WHILE_STAGING.items():
                self.spark.conf.set(name, value)
            df.write.option("compression", "zstd").parquet(self.path)
        finally:
            for name, value in before.items():
                self.spark.conf.set(name, value)
        self.df = self.spark.read.schema(df.schema).parquet(self.path)

    def drop(self) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def stage(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back."""
    return Staged(df, name).df


# A broadcast of this many short values takes about 50 MB on every executor.
BROADCAST_VALUES = 500_000


def if_narrow(staged: DataFrame, entries: Column | None = None) -> DataFrame:
    """A stored side of a join: broadcast if its rows and their ``entries`` (array elements, say) are few, else left to a shuffled join."""
    values = staged.agg(F.sum(F.lit(1) + (F.lit(0) if entries is None else entries))).first()[0] or 0
    return F.broadcast(staged) if values <= BROADCAST_VALUES else staged


def narrow_side(df: DataFrame, name: str, entries: Column | None = None) -> DataFrame:
    """``df`` staged for a join and broadcast if ``if_narrow``."""
    return if_narrow(stage(df, name), entries)
