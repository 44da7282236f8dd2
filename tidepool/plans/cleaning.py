"""Jobs that merge and clean the reading feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators import cleaning as C
from tidepool.operators import readings as D
from tidepool.operators.readings import current_readings as merge_readings
from tidepool.plans.job import job
from tidepool.session import fresh_dir
from tidepool.sources.current_store import read_current, upsert_readings
from tidepool.sources.tables import load, store, table_path
from tidepool.streaming.current import readings_feed, start_current_readings_stream


# A task sorts about 90 MB to merge this many deliveries, and up to some 500 MB where a step orders them several times.
READINGS_PER_TASK = 500_000


def delivered(spark: SparkSession, root: str) -> DataFrame:
    """The feed's deliveries. The job's shuffles get as many partitions as their number asks for, so tasks stay small.

    Adaptive execution joins partitions that turn out too small; it never splits large ones that hold many keys.
    """
    readings = load(spark, root, "readings")
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + readings.count() // READINGS_PER_TASK)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", partitions)
    return readings


def current(spark: SparkSession, root: str) -> DataFrame:
    """Current readings of the feed, merged lazily."""
    return merge_readings(delivered(spark, root))


def cleaned(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned long table of the feed, which is merged once into a stored table and cleaned lazily."""
    return C.clean_readings(store(current(spark, root), fresh_dir(spark, "merged_readings")))


@job
def current_readings(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Upsert the whole feed into the current table at ``target`` (by default a new one) and return the table."""
    target = target or fresh_dir(spark, "current_readings")
    upsert_readings(spark, delivered(spark, root), target)
    return read_current(spark, target)


def _stream_source(spark: SparkSession, path: str) -> str:
    """A file stream needs a folder or a glob; a single file becomes a one-file glob."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(p):
        return path[:-1] + "[" + path[-1] + "]"
    return path


@job
def stream_current_readings(spark: SparkSession, root: str, target: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    """Run the upserting stream over the feed until it has caught up; return the target.

    Given the ``target`` and ``checkpoint`` of an earlier run, it goes on where that run ended or was stopped.
    """
    path = table_path(root, "readings")
    schema = delivered(spark, root).schema
    run = fresh_dir(spark, "stream_current_readings")
    target, checkpoint = target or f"{run}/current", checkpoint or f"{run}/checkpoint"
    query = start_current_readings_stream(
        spark, readings_feed(spark, _stream_source(spark, path), schema),
        target=target, checkpoint=checkpoint)
    query.awaitTermination()
    return read_current(spark, target)


@job
def infer_field_types(spark: SparkSession, root: str) -> DataFrame:
    return C.infer_field_types(current(spark, root))


@job
def mask_out_of_range(spark: SparkSession, root: str) -> DataFrame:
    return C.mask_out_of_range(current(spark, root))


@job
def mask_int_sentinel(spark: SparkSession, root: str) -> DataFrame:
    return C.mask_int_sentinel(C.mask_out_of_range(current(spark, root)))


@job
def mask_by_field_rule(spark: SparkSession, root: str) -> DataFrame:
    return C.mask_by_field_rule(C.mask_out_of_range(current(spark, root)))


@job
def clean_readings(spark: SparkSession, root: str) -> DataFrame:
    """Clean the current readings and store them partitioned by year and month."""
    months = cleaned(spark, root).hint("rebalance", "year", "month")
    return store(months, fresh_dir(spark, "clean_readings"), "year", "month").select(
        "station", "dataset", "year", "month", "field", "field_pos", "ts", "data_type", "value", "text")


@job
def classify_fields(spark: SparkSession, root: str) -> DataFrame:
    return C.classify_fields(delivered(spark, root))


@job
def unwrap_byte_flags(spark: SparkSession, root: str) -> DataFrame:
    return C.unwrap_byte_flags(cleaned(spark, root))


@job
def sentinel_census(spark: SparkSession, root: str) -> DataFrame:
    return C.sentinel_census(current(spark, root))


@job
def late_delivery_summary(spark: SparkSession, root: str, late_hours: float = 24) -> DataFrame:
    """How many readings of each station and month came late or were corrected, and how late."""
    return D.late_delivery_summary(delivered(spark, root), late_hours)
