"""Session settings and scratch locations.

All times are UTC, adaptive execution re-plans joins and skewed partitions at
run time, and intermediate tables go to the shared folder the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar arithmetic, adaptive joins with
# skew splitting, and Arrow batches for the pandas steps. Broadcasts are
# chosen only at run time from measured shuffle sizes: the planner's
# estimate for a stored table is its compressed size, which can be far
# below its size in memory.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "16MB",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

# Readings shrink to a tenth or less when shuffled or stored, so tasks of Spark's usual size would sort or
# hash gigabytes. With these a task holds one or two million readings, however many there are, and joins
# with per-series facts hash the facts instead of sorting the readings.
READING_TASKS = {
    "spark.sql.files.maxPartitionBytes": "16MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16MB",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "16MB",
}

OUTPUT_DIR_KEY = "tidepool.output.dir"


def configure(spark: SparkSession, more: dict[str, str] | None = None) -> SparkSession:
    """Apply the session settings the operators assume, and those in ``more``."""
    for key, value in (SESSION_DEFAULTS | (more or {})).items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "tidepool",
                  shuffle_partitions: int | None = None, driver_memory: str | None = "8g",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create or reuse a session with the defaults applied.

    ``checkpoint_dir`` names the shared folder if the cluster's settings name none. Like
    ``driver_memory`` it only takes effect when this call starts the JVM; in
    local mode the driver's memory is that of every task.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    builder = builder.config("spark.ui.showConsoleProgress", "false")
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; it must be set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Where jobs write their tables: ``tidepool.output.dir`` or a folder under the checkpoint dir."""
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark) + "/tidepool-output"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, never used folder for one run of job ``name``."""
    return f"{output_root(spark)}/{name}/{uuid.uuid4().hex}"
