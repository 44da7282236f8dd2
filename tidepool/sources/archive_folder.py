"""An archive as a folder of files: its listing, its observation files and the profiles kept beside them.

Paths are relative to the folder that holds ``archive/<YYYY>/<MM>/...``. Everything goes through Spark's readers, so
the folder can lie on any file system that Spark reaches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.sources.profile_text import PROFILE_HEADER, PROFILE_TEXT_COLUMNS, profile_line
from tidepool.sources.text_files import write_text_files

LINES_SCHEMA = "path string, line_no int, line string"
STORED_PROFILE_SCHEMA = "path string, line_no int, " + ", ".join(f"{c} string" for c in PROFILE_TEXT_COLUMNS)


def _relative(path: Column) -> Column:
    """A listed file's path from 'archive/' on; empty for files that are nested deeper than the archive's own."""
    return F.regexp_extract(path, r"(?s)^.*/(archive/[0-9]{4}/[^/]+/(?:[^/]+/)?[^/]+)$", 1)


def _decoded(uri: Column) -> Column:
    """A file's URI without escapes; a plus sign is none there."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def _full(folder: str, paths: Sequence[str]) -> list[str]:
    return [f"{folder.rstrip('/')}/{_literal(p)}" for p in paths]


def _literal(path: str) -> str:
    """A path that Spark's readers take as it is, glob characters included."""
    return "".join(f"\\{c}" if c in "*?[]{}\\" else c for c in path)


def list_archive(spark: SparkSession, folder: str, year: int) -> DataFrame:
    """The archive's files of one year: path, size_bytes and modified_at. File contents are not read."""
    root = f"{folder.rstrip('/')}/archive/{year}"
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], "path string, size_bytes long, modified_at timestamp")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return files.select(_relative(F.col("path")).alias("path"), F.col("length").alias("size_bytes"),
                        F.col("modificationTime").alias("modified_at")).where("path <> ''")


def read_file_lines(spark: SparkSession, folder: str, paths: Sequence[str]) -> DataFrame:
    """The lines of the named files: path, line_no (0 for a file's first line) and line."""
    if not paths:
        return spark.createDataFrame([], LINES_SCHEMA)
    whole = spark.read.text(_full(folder, paths), wholetext=True).select(
        _relative(_decoded(F.col("_metadata.file_path"))).alias("path"), "value")
    return whole.select("path", F.posexplode(F.split("value", "\n", -1)).alias("line_no", "line")) \
        .select("path", F.col("line_no").cast("int"), "line")


def read_profile_files(spark: SparkSession, folder: str, paths: Sequence[str]) -> DataFrame:
    """The named profile files as stored profile text: path, line_no from 1, and the fourteen text columns.

    Quoted cells may hold line breaks. An empty cell is NULL.
    """
    if not paths:
        return spark.createDataFrame([], STORED_PROFILE_SCHEMA)
    columns = ", ".join(["_index string", *(f"{c} string" for c in PROFILE_TEXT_COLUMNS)])
    rows = (spark.read.schema(columns).option("header", True).option("enforceSchema", True).option("multiLine", True)
            .option("escape", '"').csv(_full(folder, paths))
            .select(_relative(_decoded(F.col("_metadata.file_path"))).alias("path"), F.monotonically_increasing_id().alias("_row"),
                    *PROFILE_TEXT_COLUMNS))
    # A file of several lines a record is read by one task, from start to end.
    line_no = F.row_number().over(Window.partitionBy("path").orderBy("_row"))
    return rows.select("path", line_no.alias("line_no"), *PROFILE_TEXT_COLUMNS)


def write_profile_files(stored: DataFrame, paths: DataFrame, folder: str) -> DataFrame:
    """Write stored profile text (path, line_no, text columns) as one file for each path of ``paths`` under ``folder``.

    A path without a profiled field gets a header alone. Each file appears under its name only when it is
    complete, so a run that was stopped leaves whole profiles. Returns file and n_lines; the write runs when that is evaluated.
    """
    lines = stored.select(F.col("path").alias("file"), F.col("line_no").cast("long").alias("order"),
                          profile_line(stored).alias("line"))
    header = paths.select(F.col("path").alias("file"), F.lit(-1).cast("long").alias("order"), F.lit(PROFILE_HEADER).alias("line"))
    return write_text_files(header.unionByName(lines), folder)
