"""Headed observation CSV files, read as lines and parsed on the executors.

Each file has its own header, so a multi-file CSV read (which applies one
header to all files by position) would mislabel values. Lines are parsed as
text instead: the header line of each file supplies the field names of that
file's records, joined on the file path. Malformed records go to a
quarantine table instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A comma and the cell after it, read from the left: commas inside double
# quotes belong to the cell, and an unclosed quote reaches to the line's end.
QUOTED_CELL = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Timestamps count microseconds in a long.
LAST_SECOND = 2 ** 63 // 1_000_000 - 1


def split_cells(line: Column) -> Column:
    """Cells of a CSV line; a quote-aware split only for lines that hold a quote."""
    return F.when(line.contains('"'), F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(QUOTED_CELL), F.lit(1))).otherwise(F.split(line, ",", -1))


def unquote(cell: Column) -> Column:
    """A quoted cell loses its quotes and doubled quotes become one; stray quotes are dropped."""
    quoted = cell.startswith('"') & cell.endswith('"') & (F.length(cell) >= 2)
    inner = F.substring(cell, F.lit(2), F.length(cell) - 2)
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(F.regexp_replace(cell, '"', ""))


def _cells(line: Column) -> Column:
    return F.transform(split_cells(line), unquote)


def dataset_of(path: Column) -> Column:
    """File name without its final '.csv'."""
    return F.regexp_replace(F.substring_index(path, "/", -1), r"\.csv$", "")


def parse_observation_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Long readings and quarantined records from (path, line_no, line) rows.

    Returns ``(readings, quarantine)``: readings have path, dataset, line_no,
    field, field_pos, ts and raw (empty cells NULL); quarantine has path,
    line_no and reason ('no_header', 'cell_count' or 'bad_index').
    """
    lines = (lines.dropDuplicates(["path", "line_no"])
             .select("path", "line_no", F.regexp_replace("line", r"\r\z", "").alias("line")))
    headers = lines.filter(F.col("line_no") == 0).select("path", _cells(F.col("line")).alias("header"))
    records = (lines.filter((F.col("line_no") > 0) & (F.col("line") != ""))
               .select("path", "line_no", _cells(F.col("line")).alias("cells")))
    r = records.join(headers, "path", "left")
    index = F.element_at("cells", 1)
    reason = (F.when(F.col("header").isNull(), F.lit("no_header"))
              .when(F.size("cells") != F.size("header"), F.lit("cell_count"))
              .when(~index.rlike(INTEGER_PATTERN) | ~index.try_cast("long").between(-LAST_SECOND, LAST_SECOND)
                    | index.try_cast("long").isNull(), F.lit("bad_index")))
    r = r.withColumn("reason", reason)
    quarantine = r.filter(F.col("reason").isNotNull()).select("path", "line_no", "reason")
    good = r.filter(F.col("reason").isNull())
    width = F.size("cells") - 1
    long = good.select(
        "path", "line_no", F.timestamp_seconds(index.cast("long")).alias("ts"),
        F.posexplode(F.arrays_zip(F.slice("header", 2, width).alias("field"),
                                  F.slice("cells", 2, width).alias("raw"))).alias("_i", "_c"))
    long = long.select(
        "path", dataset_of(F.col("path")).alias("dataset"), "line_no", F.col("_c.field").alias("field"),
        (F.col("_i") + 1).cast("int").alias("field_pos"), "ts", F.nullif(F.col("_c.raw"), F.lit("")).alias("raw"))
    return long, quarantine


def read_observations(lines: DataFrame) -> DataFrame:
    """Long readings of headed observation files, malformed records left out."""
    return parse_observation_lines(lines)[0]


def file_lines(spark: SparkSession, path_glob: str) -> DataFrame:
    """(path, line_no, line) of text files, line 0 being the first line of each file."""
    whole = spark.read.text(path_glob, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value"))
    body = F.regexp_replace("value", "\n$", "")
    return whole.select("path", F.posexplode(F.split(body, "\n", -1)).alias("line_no", "line")).select(
        "path", F.col("line_no").cast("int"), "line")
