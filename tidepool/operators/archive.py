"""The archive listing: which files exist, which station they belong to, and which to use.

Observation files live at ``archive/<YYYY>/<MM>/<subfolder>/<name>.csv`` and
containers at ``archive/<YYYY>/<MM>/<name>.nc``. A path listed twice is one
file. All selection steps are aggregates or top-n windows over small keys
(year, month, station), so they stay cheap however long the listing grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.text import station_from_file_name

ALL_MONTHS = tuple(range(1, 13))
# Files of the near-empty current-profiler kind carry this marker.
PROFILER_MARKER = "_adcp_"
YEAR_PATTERN = "^[0-9]{4}$"


def _parts(path: Column) -> Column:
    return F.split(path, "/", -1)


def _month_text(months: Sequence[int]) -> list[str]:
    return [f"{m:02d}" for m in months]


def listed_files(archive_files: DataFrame) -> DataFrame:
    """Distinct listed paths under a subfolder of a month folder:
    path, file_name, year, month, subfolder."""
    p = _parts(F.col("path"))
    files = archive_files.select("path").distinct().withColumn("_p", p)
    ok = ((F.size("_p") == 5) & (F.element_at("_p", 1) == "archive")
          & F.element_at("_p", 2).rlike(YEAR_PATTERN)
          & F.element_at("_p", 3).isin(*_month_text(ALL_MONTHS))
          & (F.element_at("_p", 4) != "") & (F.element_at("_p", 5) != ""))
    return files.filter(ok).select(
        "path", F.element_at("_p", 5).alias("file_name"),
        F.element_at("_p", 2).cast("int").alias("year"), F.element_at("_p", 3).cast("int").alias("month"),
        F.element_at("_p", 4).alias("subfolder"))


def scan_archive(archive_files: DataFrame, basis_year: int = 2021,
                 months: Sequence[int] = ALL_MONTHS, subfolder: str = "csv") -> DataFrame:
    """Files of one basis year, the chosen months and one subfolder; not recursive."""
    p = _parts(F.col("path"))
    files = archive_files.select("path").distinct().withColumn("_p", p)
    ok = ((F.size("_p") == 5) & (F.element_at("_p", 1) == "archive")
          & (F.element_at("_p", 2) == str(basis_year))
          & F.element_at("_p", 3).isin(*_month_text(months))
          & (F.element_at("_p", 4) == subfolder) & (F.element_at("_p", 5) != ""))
    return files.filter(ok).select(
        "path", F.element_at("_p", 5).alias("file_name"),
        F.element_at("_p", 2).cast("int").alias("year"), F.element_at("_p", 3).cast("int").alias("month"))


def parse_station(archive_files: DataFrame) -> DataFrame:
    """Station id of every observation file in a 'csv' folder, NULL where the name has none."""
    files = listed_files(archive_files).filter(F.col("subfolder") == "csv")
    return files.select("path", "file_name", station_from_file_name(F.col("file_name")).alias("station"))


def _keep(file_name: Column, extension: str) -> Column:
    return (~file_name.contains(PROFILER_MARKER)) & file_name.endswith(extension)


def filter_files(archive_files: DataFrame, extension: str = ".csv") -> DataFrame:
    """Observation files of every year and month with the extension, without profiler files."""
    files = listed_files(archive_files).filter(F.col("subfolder") == "csv")
    return files.filter(_keep(F.col("file_name"), extension)).select(
        "path", "file_name", "year", "month", station_from_file_name(F.col("file_name")).alias("station"))


def _first_per_station(files: DataFrame, group: Sequence[str]) -> DataFrame:
    first = F.min_by(F.struct("path", "file_name"), F.col("file_name"))
    return (files.filter(F.col("station").isNotNull())
            .groupBy(*group, "station").agg(first.alias("_f"))
            .select(*group, "station", F.col("_f.path").alias("path"), F.col("_f.file_name").alias("file_name")))


def first_file_per_station(filtered: DataFrame) -> DataFrame:
    """One file per (year, month, station): the smallest name."""
    return _first_per_station(filtered, ["year", "month"])


def _cap(files: DataFrame, group: Sequence[str], n) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*group).orderBy("file_name"))
    return files.withColumn("_r", rank).filter(F.col("_r") <= n).drop("_r")


def limit_per_month(first: DataFrame, n: int = 5) -> DataFrame:
    """At most ``n`` files per month, the first by name."""
    return _cap(first, ["year", "month"], n).select("year", "month", "station", "path", "file_name")


def basis_candidates(archive_files: DataFrame, extension: str = ".csv") -> DataFrame:
    """For every (year, month, subfolder, station) the first file by name, with its dataset."""
    files = listed_files(archive_files).filter(_keep(F.col("file_name"), extension))
    files = files.withColumn("station", station_from_file_name(F.col("file_name")))
    first = _first_per_station(files, ["year", "month", "subfolder"])
    return first.withColumn("dataset", F.regexp_replace("file_name", r"\.csv$", ""))


def select_basis_files(archive_files: DataFrame, basis_year: int = 2021,
                       months: Sequence[int] = ALL_MONTHS, subfolder: str = "csv", n: int = 5) -> DataFrame:
    """Basis files of a profiling run: listed, filtered, one per station, ``n`` per month."""
    c = basis_candidates(archive_files).filter(
        (F.col("year") == basis_year) & F.col("month").isin(*months) & (F.col("subfolder") == subfolder))
    return _cap(c, ["year", "month"], n).select("year", "month", "station", "dataset", "path", "file_name")


def profile_path(year: Column, month: Column, file_name: Column) -> Column:
    """Where the stored profile of a basis file lives."""
    return F.concat(F.lit("archive/"), year.cast("string"), F.lit("/"), F.lpad(month.cast("string"), 2, "0"),
                    F.lit("/analysis/analysis_"), file_name)


def pending_datasets(selected: DataFrame, stored_profiles: DataFrame) -> DataFrame:
    """Selected basis files without a stored profile (existence is enough)."""
    done = stored_profiles.select(F.col("path").alias("_done")).distinct()
    return (selected.join(done, profile_path(F.col("year"), F.col("month"), F.col("file_name")) == F.col("_done"),
                          "left_anti")
            .select("year", "month", "station", "dataset", "path", "file_name"))


def expand_targets(requests: DataFrame, archive_files: DataFrame) -> DataFrame:
    """Every requested output (year, month) paired with the basis files of that month of the
    request's basis year, at most ``max_stations`` of them."""
    months = requests.select(
        "request_id", "basis_year", "subfolder", "max_stations", "out_year_from", "out_year_to",
        F.explode(F.sequence(F.least("month_from", "month_to"), F.greatest("month_from", "month_to")))
        .alias("month"))
    c = basis_candidates(archive_files).select(
        F.col("year").alias("basis_year"), "month", "subfolder", "station", "path", "dataset", "file_name")
    # Requests are a short table of fixed size: one row per request and month.
    joined = c.join(F.broadcast(months), ["basis_year", "month", "subfolder"])
    rank = F.row_number().over(Window.partitionBy("request_id", "month").orderBy("file_name"))
    chosen = (joined.select("request_id", "month", "out_year_from", "out_year_to",
                            "max_stations", "station", "path", "dataset", "file_name")
              .withColumn("_r", rank).filter(F.col("_r") <= F.col("max_stations")))
    years = F.explode(F.sequence(F.least("out_year_from", "out_year_to"), F.greatest("out_year_from", "out_year_to")))
    return chosen.select("request_id", years.alias("year"), "month", "station",
                         F.col("path").alias("basis_path"), F.col("dataset").alias("basis_dataset")).select(
        "request_id", F.col("year").cast("int"), F.col("month").cast("int"), "station", "basis_path", "basis_dataset")


def archive_inventory(archive_files: DataFrame) -> DataFrame:
    """Observation and container files and their bytes per station and month."""
    dedup = archive_files.groupBy("path").agg(F.max("size_bytes").alias("size_bytes"))
    p = _parts(F.col("path"))
    d = dedup.withColumn("_p", p)
    head = ((F.element_at("_p", 1) == "archive") & F.element_at("_p", 2).rlike(YEAR_PATTERN)
            & F.element_at("_p", 3).isin(*_month_text(ALL_MONTHS)))
    csv = (F.size("_p") == 5) & (F.element_at("_p", 4) == "csv") & F.element_at("_p", 5).endswith(".csv")
    nc = (F.size("_p") == 4) & F.element_at("_p", 4).endswith(".nc")
    name = F.element_at("_p", -1)
    kinds = d.filter(head & (csv | nc)).select(
        station_from_file_name(name).alias("station"),
        F.element_at("_p", 2).cast("int").alias("year"), F.element_at("_p", 3).cast("int").alias("month"),
        csv.alias("_csv"), "size_bytes")
    return (kinds.filter(F.col("station").isNotNull()).groupBy("station", "year", "month")
            .agg(F.count_if("_csv").alias("csv_files"), F.count_if(~F.col("_csv")).alias("nc_files"),
                 F.sum("size_bytes").cast("long").alias("bytes")))
