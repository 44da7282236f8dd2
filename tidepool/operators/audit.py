"""Schema audit: compare every container's field list with every standard list.

Only catalogs are read, never values. Both sides are lists of numbered
names ('<variable>.<n>'); shared names are found with an equi-join on the
name, so the work grows with the catalog sizes and not with their product.
The standards are a short reference list of fixed size, so they are
broadcast; pairing each container with each standard (every pair gets a
report row) is a join against that small side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators.catalog import field_catalog, standard_lists


def _lists(containers: DataFrame, standards: DataFrame) -> tuple[DataFrame, DataFrame]:
    cat = field_catalog(containers).select("dataset", F.col("field_pos").alias("pos_d"), "field")
    std = standard_lists(standards).select("standard", F.col("position").alias("pos_s"), "field")
    return cat, std


def _pairs(cat: DataFrame, std: DataFrame) -> DataFrame:
    sizes_d = cat.groupBy("dataset").agg(F.count(F.lit(1)).alias("n_fields"))
    sizes_s = std.groupBy("standard").agg(F.count(F.lit(1)).alias("n_standard"))
    return sizes_d.crossJoin(F.broadcast(sizes_s))


def _matches(cat: DataFrame, std: DataFrame) -> DataFrame:
    return (cat.join(F.broadcast(std), "field").groupBy("dataset", "standard")
            .agg(F.count(F.lit(1)).alias("n_matched"),
                 F.sum(F.abs(F.col("pos_s") - F.col("pos_d"))).alias("order_deviation")))


def audit_schemas(containers: DataFrame, standards: DataFrame) -> DataFrame:
    """Coverage and order drift of every container against every standard."""
    cat, std = _lists(containers, standards)
    r = _pairs(cat, std).join(_matches(cat, std), ["dataset", "standard"], "left")
    matched = F.coalesce(F.col("n_matched"), F.lit(0))
    deviation = F.coalesce(F.col("order_deviation"), F.lit(0))
    return r.select(
        "dataset", "standard", F.col("n_fields").cast("long").alias("n_fields"),
        F.col("n_standard").cast("long").alias("n_standard"), matched.cast("long").alias("n_matched"),
        F.bround(F.lit(100.0) * matched / F.col("n_standard"), 1).alias("pct_matched"),
        deviation.cast("long").alias("order_deviation"),
        F.bround(F.try_divide(deviation.cast("double"), F.when(matched > 0, matched)), 1).alias("mean_deviation"),
        (F.col("n_standard") - matched).cast("long").alias("n_missing"),
        (F.col("n_fields") - matched).cast("long").alias("n_non_standard"))


def schema_coverage(containers: DataFrame, standards: DataFrame) -> DataFrame:
    return audit_schemas(containers, standards).select(
        "dataset", "standard", "n_fields", "n_standard", "n_matched", "pct_matched")


def schema_order_drift(containers: DataFrame, standards: DataFrame) -> DataFrame:
    return audit_schemas(containers, standards).select(
        "dataset", "standard", "n_standard", "n_matched", "order_deviation", "mean_deviation",
        "n_missing", "n_non_standard", "n_fields")


def schema_difference(containers: DataFrame, standards: DataFrame) -> DataFrame:
    """Names a container lacks against a standard ('missing') and names beyond it ('non_standard')."""
    cat, std = _lists(containers, standards)
    datasets = cat.select("dataset").distinct()
    names = std.select("standard").distinct()
    missing = (datasets.crossJoin(F.broadcast(std.select("standard", "field")))
               .join(cat.select("dataset", "field"), ["dataset", "field"], "left_anti")
               .select("dataset", "standard", "field", F.lit("missing").alias("side")))
    extra = (cat.select("dataset", "field").crossJoin(F.broadcast(names))
             .join(std.select("standard", "field"), ["standard", "field"], "left_anti")
             .select("dataset", "standard", "field", F.lit("non_standard").alias("side")))
    return missing.unionByName(extra)
