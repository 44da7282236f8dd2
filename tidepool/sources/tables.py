"""Stored tables of an archive: one Parquet table per name under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables a profiling and synthesis deployment keeps.
ARCHIVE_TABLES = (
    "readings", "obs_lines", "containers", "archive_files",
    "stored_profiles", "synth_requests", "standard_fields",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored under ``root``."""
    return spark.read.parquet(table_path(root, name))


def store(df: DataFrame, path: str, *partitions: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and read it back. An empty table keeps its columns too."""
    (df.write.partitionBy(*partitions) if partitions else df.write).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
