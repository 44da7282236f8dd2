"""Merging delivered reading batches into the current table.

The merge keeps, per (dataset, field, ts), the delivery with the latest
``ingested_at`` and then the larger ``batch_id``. Taking that maximum is
associative, commutative and idempotent, so merging in any batch order, in
any micro-batches, or re-merging a merged table gives the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

READING_KEY = ("dataset", "field", "ts")
READING_COLUMNS = ("station", "dataset", "field", "field_pos", "ts", "raw", "batch_id", "ingested_at")


def current_readings(readings: DataFrame) -> DataFrame:
    """One reading per (dataset, field, ts): latest delivery wins, re-deliveries collapse.

    Rows are ordered within their fine key (dataset, field, ts), so the
    shuffle spreads evenly even when one station holds a large share of the
    rows. The winner is the row with none before it. A filter on its rank would
    say the same, but has Spark sort every input split before the shuffle too.
    Rows equal in (batch_id, dataset, field, ts) are copies, so the
    (ingested_at, batch_id) order leaves no ties that matter.
    """
    order = Window.partitionBy(*READING_KEY).orderBy(F.col("ingested_at").desc(), F.col("batch_id").desc())
    ordered = readings.select(*READING_COLUMNS).withColumn("_older", F.lag(F.lit(True)).over(order))
    return ordered.filter(F.col("_older").isNull()).select(*READING_COLUMNS)


def changed_datasets(readings: DataFrame, since: Column) -> DataFrame:
    """``dataset`` of every dataset whose current readings differ from those delivered up to ``since``.

    Deliveries that only repeat known values change nothing.
    """
    cell, order = F.struct("station", "field_pos", "raw"), F.struct("ingested_at", "batch_id")
    latest = readings.groupBy(*READING_KEY).agg(
        F.max_by(cell, order).alias("now"), F.max_by(cell, F.when(F.col("ingested_at") <= since, order)).alias("then"))
    return latest.where(~F.col("now").eqNullSafe(F.col("then"))).select("dataset").distinct()


def late_delivery_summary(readings: DataFrame, late_hours: float = 24) -> DataFrame:
    """Late and corrected readings per station and UTC month of observation, and how long after observation they came.

    A reading's first delivery is its arrival; it's late when it came more than ``late_hours`` after ``ts``. A later delivery
    is a correction when its raw text differs from the one just before it. Columns: station, year, month, n_readings, n_late,
    n_corrections, and over late arrivals and corrections together p95_delay_hours (the smallest delay that at
    least 95% of them do not exceed) and max_delay_hours, NULL without any.
    """
    history = Window.partitionBy(*READING_KEY).orderBy("ingested_at", "batch_id", "raw")
    delay = (F.unix_micros("ingested_at") - F.unix_micros("ts")) / F.lit(3_600_000_000)
    deliveries = readings.select(
        "station", F.year("ts").alias("year"), F.month("ts").alias("month"), delay.alias("delay"),
        (F.row_number().over(history) == 1).alias("arrival"),
        (~F.col("raw").eqNullSafe(F.lag("raw").over(history))).alias("changed"))
    group = ["station", "year", "month"]
    counted = deliveries.where("arrival OR changed").groupBy(
        *group, "arrival", F.when(~F.col("arrival") | (F.col("delay") > late_hours), F.col("delay")).alias("delay")) \
        .agg(F.count("*").alias("n"))
    late = F.when(F.col("delay").isNotNull(), F.col("n"))
    upto = F.sum(late).over(Window.partitionBy(*group).orderBy("delay"))
    return counted.select("*", upto.alias("upto"), F.sum(late).over(Window.partitionBy(*group)).alias("all")).groupBy(*group).agg(
        F.coalesce(F.sum(F.when(F.col("arrival"), F.col("n"))), F.lit(0)).alias("n_readings"),
        F.coalesce(F.sum(F.when(F.col("arrival"), late)), F.lit(0)).alias("n_late"),
        F.coalesce(F.sum(F.when(~F.col("arrival"), F.col("n"))), F.lit(0)).alias("n_corrections"),
        F.min(F.when(100 * F.col("upto") >= 95 * F.col("all"), F.col("delay"))).alias("p95_delay_hours"),
        F.max("delay").alias("max_delay_hours"))
