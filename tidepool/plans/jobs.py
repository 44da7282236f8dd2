"""Whole jobs: profile an archive's basis files, and profile then synthesize.

A basis file that already has a stored profile is skipped. ``profile_folder`` keeps profiles in the archive's own
folder, so a run that was stopped, or is repeated, only does the work that is left. The jobs over stored tables do so too
when they are given a folder to keep profiles in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import archive as R
from tidepool.operators import synth as G
from tidepool.operators.cleaning import clean_long
from tidepool.plans.job import job
from tidepool.plans.profiling import PROFILE_COLUMNS, profile_stored
from tidepool.session import fresh_dir
from tidepool.sources import exports as X
from tidepool.sources.archive_folder import (STORED_PROFILE_SCHEMA, list_archive, read_file_lines, read_profile_files,
                                             write_profile_files)
from tidepool.sources.obs_csv import parse_observation_lines
from tidepool.sources.profile_text import PROFILE_TEXT_COLUMNS, as_stored_profiles, format_profile, read_profile
from tidepool.sources.tables import load, store

# Positions within a file break ties between records with the same time.
FILE_ORDER = ("ts", "line_no")


def profile_files(spark: SparkSession, files: DataFrame, obs_lines: DataFrame, out: str) -> DataFrame:
    """Profile the observation files in ``files`` (year, month, station, dataset, path); ``path`` leads the result's columns.

    Each file's records, read under its own header, form one dataset, also where
    files of several folders have the same name. Malformed records are stored in ``out``/quarantine, and
    the profiles as a Parquet table ``out``/profile, which is returned.
    """
    files = files.select("path", "station", "year", "month", "dataset").dropDuplicates(["path"])
    lines = obs_lines.join(files.select("path"), "path", "left_semi")
    long, quarantine = parse_observation_lines(lines)
    quarantine.write.parquet(f"{out}/quarantine")
    calendar = files.select(F.col("path").alias("dataset"), "year", "month")
    clean = store(clean_long(long.drop("dataset").withColumnRenamed("path", "dataset"), calendar=calendar), f"{out}/_clean")
    profile = profile_stored(clean.withColumn("station", F.lit(None).cast("string")), out, order=FILE_ORDER)
    named = profile.drop("station", "year", "month").withColumnRenamed("dataset", "path").join(files, "path")
    return store(named.select("path", *PROFILE_COLUMNS), f"{out}/profile")


def keep_profiles(profile: DataFrame, files: DataFrame, folder: str) -> None:
    """Store the profiles of ``files`` (path, year, month, file_name) under ``folder``, each in its place in the archive."""
    places = files.select(F.col("path").alias("_of"), R.profile_path(
        F.col("year"), F.col("month"), F.col("file_name")).alias("path")).dropDuplicates(["_of"])
    text = as_stored_profiles(format_profile(profile, "path").withColumnRenamed("path", "_of"), "_of")
    written = write_profile_files(text.join(places, "_of"), places.select("path"), folder)
    written.write.format("noop").mode("overwrite").save()


@job
def profile_archive(spark: SparkSession, root: str, basis_year: int = 2021,
                    months: Sequence[int] = R.ALL_MONTHS, subfolder: str = "csv", n: int = 5,
                    folder: str | None = None) -> DataFrame:
    """Select basis files, skip those already profiled, then read, clean, profile and store the rest.

    Profiles are stored under ``folder``, by default a new one.
    """
    selected = R.select_basis_files(load(spark, root, "archive_files"), basis_year, months, subfolder, n)
    pending = R.pending_datasets(selected, load(spark, root, "stored_profiles"))
    out = fresh_dir(spark, "profile_archive")
    profile = profile_files(spark, pending, load(spark, root, "obs_lines"), out)
    keep_profiles(profile, pending.join(profile.select("path").distinct(), "path", "left_semi"), folder or out)
    return profile.select(*PROFILE_COLUMNS)


@job
def profile_folder(spark: SparkSession, folder: str, basis_year: int = 2021, months: Sequence[int] = R.ALL_MONTHS,
                   subfolder: str = "csv", n: int = 5, files_at_once: int = 500) -> DataFrame:
    """Profile the basis files of the archive in ``folder`` and return the stored profiles of all of them.

    The folder is listed, and at most ``n`` files a month are chosen. Those without a profile under
    archive/<year>/<MM>/analysis/ are profiled, ``files_at_once`` at a time, and every profile is kept there. So a run
    that was stopped goes on where it ended, and a repeated one profiles nothing. ``path`` is that of the observation file.
    """
    listing = list_archive(spark, folder, basis_year)
    chosen = R.select_basis_files(listing, basis_year, months, subfolder, n)
    place = R.profile_path(F.col("year"), F.col("month"), F.col("file_name"))
    done = listing.select(F.col("path").alias("profile")).distinct()
    # At most n rows a month.
    found = chosen.withColumn("profile", place).join(done.withColumn("done", F.lit(True)), "profile", "left") \
        .orderBy("path").collect()
    pending = [f for f in found if not f["done"]]
    for start in range(0, len(pending), files_at_once):
        part = pending[start:start + files_at_once]
        files = spark.createDataFrame([tuple(f[c] for c in chosen.columns) for f in part], chosen.schema)
        lines = read_file_lines(spark, folder, [f["path"] for f in part])
        keep_profiles(profile_files(spark, files, lines, fresh_dir(spark, "profile_folder")), files, folder)
    profiles = spark.createDataFrame([(f["path"], f["profile"]) for f in found], "of string, path string")
    stored = read_profile_files(spark, folder, [f["profile"] for f in found])
    typed = read_profile(stored, "path").join(profiles, "path")
    return typed.select(F.col("of").alias("path"), *(c for c in typed.columns if c not in ("path", "of")))


def kept_profiles(spark: SparkSession, folder: str, years: Sequence[int]) -> DataFrame:
    """The text of all profiles that earlier runs kept under ``folder`` for files of these years."""
    found = spark.createDataFrame([], STORED_PROFILE_SCHEMA)
    for year in years:
        paths = list_archive(spark, folder, year).where(F.col("path").rlike("/analysis/analysis_[^/]*$")).select("path").collect()
        found = found.unionByName(read_profile_files(spark, folder, [p["path"] for p in paths]))
    return found


@job
def profile_and_synthesize(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Profile the pending basis files of every request, then synthesize and write every target.

    Profiles are kept under ``folder`` (by default a new one), where the next run with that folder finds them, and so does one
    after a stop. Returns one row per written file (request_id, path, station, year, month, n_rows, n_fields).
    """
    out = fresh_dir(spark, "profile_and_synthesize")
    folder = folder or f"{out}/profiles"
    requests = load(spark, root, "synth_requests")
    # Requests are a short table of fixed size.
    years = [r["basis_year"] for r in requests.select("basis_year").distinct().orderBy("basis_year").collect()]
    text_columns = ["path", "line_no", *PROFILE_TEXT_COLUMNS]
    stored = load(spark, root, "stored_profiles").select(text_columns)
    targets = store(R.expand_targets(requests, load(spark, root, "archive_files")), f"{out}/_targets")
    basis = (targets.join(requests.select("request_id", "basis_year"), "request_id")
             .select(F.col("basis_year").alias("year"), "month", "station",
                     F.col("basis_dataset").alias("dataset"), F.col("basis_path").alias("path"),
                     F.substring_index("basis_path", "/", -1).alias("file_name"))
             .dropDuplicates(["path"]))
    pending = R.pending_datasets(basis, stored.unionByName(kept_profiles(spark, folder, years)))
    lines = load(spark, root, "obs_lines")
    present = store(pending.join(lines.where("line_no = 0").select("path").distinct(), "path", "left_semi"), f"{out}/_pending")
    if not present.isEmpty():
        keep_profiles(profile_files(spark, present, lines, f"{out}/_run"), present, folder)
    profiles = read_profile(stored.unionByName(kept_profiles(spark, folder, years)))
    attached = store(G.attach_profiles(targets, requests, profiles), f"{out}/_attached")
    return X.write_synthetic(attached, requests, f"{out}/synthetic")
