"""Jobs over nested sensor containers: catalogs, schema audit and flattening."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import audit as A
from tidepool.operators import catalog as K
from tidepool.plans.job import job
from tidepool.session import fresh_dir
from tidepool.sources.tables import load, store


def _containers(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "containers")


def _standards(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "standard_fields")


@job
def field_catalog(spark: SparkSession, root: str) -> DataFrame:
    return K.field_catalog(_containers(spark, root))


@job
def number_repeated_fields(spark: SparkSession, root: str) -> DataFrame:
    return K.number_repeated_fields(_containers(spark, root), _standards(spark, root))


@job
def variable_multiplicity(spark: SparkSession, root: str) -> DataFrame:
    return K.variable_multiplicity(_containers(spark, root))


@job
def schema_coverage(spark: SparkSession, root: str) -> DataFrame:
    return A.schema_coverage(_containers(spark, root), _standards(spark, root))


@job
def schema_difference(spark: SparkSession, root: str) -> DataFrame:
    return A.schema_difference(_containers(spark, root), _standards(spark, root))


@job
def schema_order_drift(spark: SparkSession, root: str) -> DataFrame:
    return A.schema_order_drift(_containers(spark, root), _standards(spark, root))


@job
def audit_schemas(spark: SparkSession, root: str) -> DataFrame:
    """Audit all containers against all standards and store the report as a table."""
    out = fresh_dir(spark, "audit_schemas")
    A.audit_schemas(_containers(spark, root), _standards(spark, root)).write.parquet(out)
    return spark.read.parquet(out)


@job
def validate_containers(spark: SparkSession, root: str) -> DataFrame:
    return K.validate_containers(_containers(spark, root))


@job
def flatten_nested(spark: SparkSession, root: str) -> DataFrame:
    """Flatten every container into the long table, stored by year and month, with the
    misaligned variables stored beside it as a quarantine list."""
    containers = _containers(spark, root)
    out = fresh_dir(spark, "flatten_nested")
    K.validate_containers(containers).write.parquet(f"{out}/quarantine")
    long = K.flatten_nested(containers, keep_first=True)
    dated = long.select("*", F.year("first_ts").alias("year"), F.month("first_ts").alias("month")).drop("first_ts")
    return store(dated, f"{out}/long", "year", "month").select("dataset", "field", "field_pos", "ts", "raw")


@job
def broadcast_root_fields(spark: SparkSession, root: str) -> DataFrame:
    return K.broadcast_root_fields(_containers(spark, root))


@job
def add_time_fields(spark: SparkSession, root: str) -> DataFrame:
    return K.add_time_fields(_containers(spark, root))
