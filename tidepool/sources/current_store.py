"""A Parquet table of current readings, kept up to date by upserts.

The table is partitioned by the UTC month of ``ts``. An upsert rewrites only
the months its rows touch: it merges the stored rows of those months with
the new rows, writes the result as a copy beside the table and then puts the
copy's months in place. Spark removes a month before it moves the new one in,
so a job stopped in between leaves a month missing. The finished copy is still
there, and the next upsert puts it in place before it does anything else.
Because the merge keeps the maximum delivery per key, applying the same rows
twice, or replaying a micro-batch after a failure, leaves the table unchanged.

One upsert runs on a table at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.readings import READING_COLUMNS, current_readings

PARTITION = "ts_month"
COPIES = "_copies"
TYPES = dict(zip(READING_COLUMNS, ("string", "string", "string", "int", "timestamp", "string", "long", "timestamp")))
SCHEMA = ", ".join(f"{name} {kind}" for name, kind in TYPES.items())


def _month(ts):
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def _files(spark: SparkSession, path: str):
    """The file system of ``path`` and a function that makes its path objects."""
    to_path = spark._jvm.org.apache.hadoop.fs.Path
    return to_path(path).getFileSystem(spark._jsc.hadoopConfiguration()), to_path


def _has_rows(spark: SparkSession, path: str) -> bool:
    """Whether the table at ``path`` holds any month partition yet."""
    files, to_path = _files(spark, path)
    return bool(files.globStatus(to_path(f"{path}/{PARTITION}=*")))


def read_current(spark: SparkSession, target: str) -> DataFrame:
    """The stored current readings, in the reading columns; no rows if none were ever stored."""
    if not _has_rows(spark, target):
        return spark.createDataFrame([], SCHEMA)
    return spark.read.schema(f"{SCHEMA}, {PARTITION} int").parquet(target).select(*READING_COLUMNS)


def _write_months(rows: DataFrame, path: str) -> None:
    """Write by month; a month with many rows is split over several tasks and files."""
    rows.withColumn(PARTITION, _month(F.col("ts"))).hint("rebalance", PARTITION) \
        .write.mode("append").partitionBy(PARTITION).parquet(path)


def write_copy(spark: SparkSession, rows: DataFrame, target: str) -> str:
    """Write the new state of whole months beside the table; returns the finished copy's folder."""
    copy = f"{target}/{COPIES}/{uuid.uuid4().hex}"
    _write_months(rows, copy)
    return copy


def put_in_place(spark: SparkSession, copy: str, target: str) -> None:
    """Replace the table's months by those of ``copy`` and note that this is done. Repeating it changes nothing."""
    spark.read.schema(f"{SCHEMA}, {PARTITION} int").parquet(copy).hint("rebalance", PARTITION) \
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION).parquet(target)
    files, to_path = _files(spark, target)
    files.create(to_path(f"{copy}.done"), True).close()


def finish_stopped_upsert(spark: SparkSession, target: str) -> None:
    """Put in place every complete copy that a stopped upsert left behind.

    Such a copy is not removed here, since another run made it; its note keeps it from being used again.
    """
    files, to_path = _files(spark, target)
    for found in files.globStatus(to_path(f"{target}/{COPIES}/*/_SUCCESS")) or []:
        copy = found.getPath().getParent().toString()
        if not files.exists(to_path(f"{copy}.done")):
            put_in_place(spark, copy, target)


def upsert_readings(spark: SparkSession, updates: DataFrame, target: str) -> None:
    """Merge ``updates`` (reading rows) into the current table at ``target``."""
    finish_stopped_upsert(spark, target)
    rows = updates.select(*(F.col(name).cast(kind) for name, kind in TYPES.items()))
    if not _has_rows(spark, target):
        if not rows.isEmpty():
            _write_months(current_readings(rows), target)
        return
    # The months touched: one small row per calendar month, read off the raw rows.
    months = [r[0] for r in rows.select(_month(F.col("ts")).alias("m")).distinct().collect()]
    if not months:
        return
    stored = spark.read.schema(f"{SCHEMA}, {PARTITION} int").parquet(target) \
        .filter(F.col(PARTITION).isin(months)).select(*READING_COLUMNS)
    copy = write_copy(spark, current_readings(stored.unionByName(rows)), target)
    put_in_place(spark, copy, target)
    files, to_path = _files(spark, target)
    files.delete(to_path(copy), True)
    files.delete(to_path(f"{copy}.done"), False)
