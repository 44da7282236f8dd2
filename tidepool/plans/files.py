"""Jobs that read and write the archive's files: observation CSV and stored profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.catalog import validate_containers
from tidepool.plans.cleaning import current
from tidepool.plans.job import job
from tidepool.plans.profiling import PROFILE_COLUMNS, _stored_clean, profile_stored
from tidepool.session import fresh_dir
from tidepool.sources import exports as X
from tidepool.sources import obs_csv as O
from tidepool.sources import profile_text as P
from tidepool.sources.tables import load, store
from tidepool.sources.text_files import write_text_files

FOLDER_PATTERN = r"archive/([0-9]{4})/([0-9]{2})/"


@job
def read_observations(spark: SparkSession, root: str) -> DataFrame:
    """Parse every observation file under its own header; store the long readings by year and
    month and the malformed records as a quarantine table."""
    out = fresh_dir(spark, "read_observations")
    long, quarantine = O.parse_observation_lines(load(spark, root, "obs_lines"))
    quarantine.write.parquet(f"{out}/quarantine")
    dated = long.select("*", F.regexp_extract("path", FOLDER_PATTERN, 1).try_cast("int").alias("year"),
                        F.regexp_extract("path", FOLDER_PATTERN, 2).try_cast("int").alias("month"))
    return store(dated, f"{out}/long", "year", "month").select(
        "path", "dataset", "line_no", "field", "field_pos", "ts", "raw")


@job
def read_profile(spark: SparkSession, root: str) -> DataFrame:
    return P.read_profile(load(spark, root, "stored_profiles"))


@job
def write_observations(spark: SparkSession, root: str) -> DataFrame:
    """Export the current readings as one wide CSV per dataset."""
    out = fresh_dir(spark, "write_observations")
    return X.write_observations(store(current(spark, root), f"{out}/_merged"), out)


@job
def write_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile the readings and store one profile file per dataset."""
    out = fresh_dir(spark, "write_profile")
    profile = profile_stored(_stored_clean(spark, root), out).select(*PROFILE_COLUMNS)
    return X.write_profile(store(profile, f"{out}/_profile"), out)


@job
def convert_containers(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write every nested container as a wide observation file under ``folder`` (by default a new one); return the lines.

    Variables that don't fit their container's time axis are written with a fill value and listed in the table 'misfits'.
    """
    out = fresh_dir(spark, "convert_containers")
    containers = load(spark, root, "containers")
    store(validate_containers(containers), f"{out}/misfits")
    lines = store(X.container_lines(containers), f"{out}/lines")
    files = write_text_files(lines.select(F.col("path").alias("file"), F.col("line_no").alias("order"), "line"), folder or out)
    files.write.format("noop").mode("overwrite").save()
    return lines
