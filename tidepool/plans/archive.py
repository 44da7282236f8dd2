"""Jobs over the archive listing: scans, station names, basis file choice and inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators import archive as R
from tidepool.plans.job import job
from tidepool.sources.tables import load


def _files(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "archive_files")


@job
def scan_archive(spark: SparkSession, root: str) -> DataFrame:
    return R.scan_archive(_files(spark, root))


@job
def parse_station(spark: SparkSession, root: str) -> DataFrame:
    return R.parse_station(_files(spark, root))


@job
def filter_files(spark: SparkSession, root: str) -> DataFrame:
    return R.filter_files(_files(spark, root))


@job
def first_file_per_station(spark: SparkSession, root: str) -> DataFrame:
    return R.first_file_per_station(R.filter_files(_files(spark, root)))


@job
def limit_per_month(spark: SparkSession, root: str) -> DataFrame:
    return R.limit_per_month(R.first_file_per_station(R.filter_files(_files(spark, root))))


@job
def select_basis_files(spark: SparkSession, root: str) -> DataFrame:
    return R.select_basis_files(_files(spark, root))


@job
def pending_datasets(spark: SparkSession, root: str) -> DataFrame:
    return R.pending_datasets(R.select_basis_files(_files(spark, root)), load(spark, root, "stored_profiles"))


@job
def expand_targets(spark: SparkSession, root: str) -> DataFrame:
    return R.expand_targets(load(spark, root, "synth_requests"), _files(spark, root))


@job
def archive_inventory(spark: SparkSession, root: str) -> DataFrame:
    return R.archive_inventory(_files(spark, root))
