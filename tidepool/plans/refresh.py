"""Keeping stored profiles up to date with a feed that still gets new, late and corrected deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.operators.archive import profile_path
from tidepool.operators.cleaning import clean_readings
from tidepool.operators.readings import changed_datasets, current_readings
from tidepool.plans.cleaning import delivered
from tidepool.plans.job import job
from tidepool.plans.jobs import kept_profiles
from tidepool.plans.profiling import profile_stored
from tidepool.session import fresh_dir
from tidepool.sources.archive_folder import write_profile_files
from tidepool.sources.profile_text import PROFILE_TEXT_COLUMNS, as_stored_profiles, format_profile, read_profile
from tidepool.sources.tables import load, store


@job
def refresh_profiles(spark: SparkSession, root: str, since: str = "2021-02-01 00:00:00", folder: str | None = None) -> DataFrame:
    """Profile again the datasets whose readings changed after ``since``, and those without a profile; return all profiles.

    ``since`` (UTC) is when the profiles were last up to date. A new profile replaces the whole older one. It is
    written under ``folder`` (by default a new one), whose profiles come before those of the table feed_profiles, so the next
    run finds it there. The result has the profiles' ``path`` first, and last whether this run wrote them (``refreshed``).
    """
    out = fresh_dir(spark, "refresh_profiles")
    folder = folder or out
    readings = delivered(spark, root)
    merged = store(current_readings(readings), f"{out}/_merged")
    first = merged.groupBy("dataset").agg(F.min("ts").alias("t"))
    places = store(first.select("dataset", F.year("t").alias("year"), profile_path(
        F.year("t"), F.month("t"), F.concat("dataset", F.lit(".csv"))).alias("path")), f"{out}/_places")
    years = [r["year"] for r in places.select("year").distinct().orderBy("year").collect()]
    kept = kept_profiles(spark, folder, years)
    table = load(spark, root, "feed_profiles").select("path", "line_no", *PROFILE_TEXT_COLUMNS)
    before = store(table.join(kept.select("path").distinct(), "path", "left_anti").unionByName(kept), f"{out}/_before")

    missing = places.join(before.select("path").distinct(), "path", "left_anti").select("dataset")
    due = store(places.join(missing.unionByName(changed_datasets(readings, F.lit(since).cast("timestamp"))), "dataset", "left_semi"),
                f"{out}/_due")
    # A short row per dataset goes to the readings, so they needn't be dealt out by dataset to find those due.
    clean = store(clean_readings(merged.join(F.broadcast(due.select("dataset")), "dataset", "left_semi")), f"{out}/_clean")
    line_no = F.row_number().over(Window.partitionBy("path").orderBy("line_no", "field_name"))
    text = as_stored_profiles(format_profile(profile_stored(clean, out))).withColumn("line_no", line_no)
    fresh = store(text, f"{out}/_fresh")
    write_profile_files(fresh, due.select("path"), folder).write.format("noop").mode("overwrite").save()
    untouched = before.join(due.select("path"), "path", "left_anti")
    every = untouched.withColumn("refreshed", F.lit(False)).unionByName(fresh.withColumn("refreshed", F.lit(True)))
    typed = read_profile(every, "path", "refreshed")
    return typed.select("path", *(c for c in typed.columns if c not in ("path", "refreshed")), "refreshed")
