"""Per-field statistics of cleaned series and the assembled profile.

Three intermediate tables carry all statistics, each built with partial
(map-side) aggregation so a hot station or a long series never sits in one
task:

* moments: one aggregate per series (counts, extremes, mean, deviation);
* value counts: one row per (series, distinct value) with its count, which
  gives mode, distinct count, distribution and the exact median;
* the positional scan of ``series`` for autocorrelation and gap filling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.text import is_categorical_field, unwrap_byte_flag
from tidepool.operators import series as S
from tidepool.operators.archive import profile_path

SERIES_KEY = ("dataset", "field")
TEXT = "object"
# Largest distinct count for which a field's value distribution is kept.
DISTRIBUTION_CAP = 8
# Buckets between the lowest and the highest hundredth of a series' distinct values, for the exact median.
MEDIAN_BUCKETS = 1024

DISTRIB_TYPE = "array<struct<value:double,text:string,prob:double>>"


def moments(clean: DataFrame, key: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Counts, extremes, mean and sample deviation per series, plus its identity columns."""
    key = list(key)
    value, text = F.col("value"), F.col("text")
    extra = [c for c in ("station", "year", "month", "field_pos", "data_type") if c in clean.columns]
    return clean.groupBy(*key).agg(
        *[F.min(c).alias(c) for c in extra],
        F.count(F.lit(1)).alias("num_values"),
        F.count_if(value.isNull() & text.isNull()).alias("num_nulls"),
        F.min(value).alias("min"), F.max(value).alias("max"),
        F.min(text).alias("min_text"), F.max(text).alias("max_text"),
        F.avg(value).alias("mean"), F.stddev_samp(value).alias("stddev"),
    )


def value_counts(clean: DataFrame, key: Sequence[str] = SERIES_KEY) -> DataFrame:
    """One row per series and distinct non-NULL value (numeric) or text (object), with its count."""
    key = list(key)
    present = clean.filter(F.col("value").isNotNull() | F.col("text").isNotNull())
    return present.groupBy(*key, "value", "text").agg(F.count(F.lit(1)).alias("cnt"))


def field_min_max(clean: DataFrame) -> DataFrame:
    return moments(clean).select("dataset", "field", "min", "max", "min_text", "max_text")


def field_mean(clean: DataFrame) -> DataFrame:
    return moments(clean).select("dataset", "field", "mean")


def field_stddev(clean: DataFrame) -> DataFrame:
    return moments(clean).select("dataset", "field", "stddev")


def field_counts(clean: DataFrame) -> DataFrame:
    return moments(clean).select("dataset", "field", "num_values", "num_nulls")


def _all_series(clean: DataFrame, key: Sequence[str]) -> DataFrame:
    return clean.select(*key).distinct()


def mode_of_counts(vc: DataFrame, key: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Most frequent value or text per series; the smallest wins ties."""
    rank = F.struct((-F.col("cnt")).alias("c"), F.col("value").alias("v"), F.col("text").alias("t"))
    best = F.min_by(F.struct("value", "text"), rank)
    return vc.groupBy(*key).agg(best.alias("_m")).select(
        *key, F.col("_m.value").alias("mode"), F.col("_m.text").alias("mode_text"))


def field_mode(clean: DataFrame) -> DataFrame:
    key = list(SERIES_KEY)
    return (_all_series(clean, key).join(mode_of_counts(value_counts(clean)), key, "left")
            .select(*key, "mode", "mode_text"))


def distinct_of_counts(vc: DataFrame, key: Sequence[str] = SERIES_KEY) -> DataFrame:
    return vc.groupBy(*key).agg(F.count(F.lit(1)).alias("num_unique"))


def field_distinct(clean: DataFrame) -> DataFrame:
    key = list(SERIES_KEY)
    return (_all_series(clean, key).join(distinct_of_counts(value_counts(clean)), key, "left")
            .select(*key, F.coalesce("num_unique", F.lit(0)).cast("long").alias("num_unique")))


def distribution_of_counts(vc: DataFrame, totals: DataFrame, cap: int = DISTRIBUTION_CAP,
                           key: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Value shares of series with at most ``cap`` distinct values, NULL as its own category.

    ``totals`` holds key, num_values and num_nulls. Only low-cardinality
    series are collected, so each list is at most ``cap + 1`` entries.
    Entries run by share descending, then value or text ascending, the NULL
    category last among equals.
    """
    key = list(key)
    small = (distinct_of_counts(vc, key).join(totals, key, "right")
             .select(*key, F.coalesce("num_unique", F.lit(0)).alias("num_unique"),
                     "num_values", "num_nulls")
             .filter(F.col("num_unique") <= cap))
    entries = (vc.join(small.select(*key, "num_values"), key)
               .select(*key, F.lit(0).alias("_null"), "cnt", "value",
                       unwrap_byte_flag(F.col("text")).alias("text"), "num_values"))
    nulls = (small.filter(F.col("num_nulls") > 0)
             .select(*key, F.lit(1).alias("_null"), F.col("num_nulls").alias("cnt"),
                     F.lit(None).cast("double").alias("value"), F.lit(None).cast("string").alias("text"),
                     "num_values"))
    item = F.struct((-F.col("cnt")).alias("c"), F.col("_null").alias("n"), F.col("value").alias("v"),
                    F.col("text").alias("t"),
                    (F.col("cnt") / F.col("num_values")).alias("p"))
    lists = (entries.unionByName(nulls).groupBy(*key)
             .agg(F.sort_array(F.collect_list(item)).alias("_l")))
    distrib = F.transform("_l", lambda e: F.struct(e["v"].alias("value"), e["t"].alias("text"),
                                                    e["p"].alias("prob")))
    return small.select(*key).join(lists, key, "left").select(*key, distrib.alias("distrib"))


def field_distribution(clean: DataFrame, cap: int = DISTRIBUTION_CAP) -> DataFrame:
    key = list(SERIES_KEY)
    totals = moments(clean).select(*key, "num_values", "num_nulls")
    d = distribution_of_counts(value_counts(clean), totals, cap)
    return (_all_series(clean, key).join(d, key, "left")
            .select(*key, F.col("distrib").cast(DISTRIB_TYPE).alias("distrib")))


def value_buckets(num: DataFrame, key: Sequence[str] = SERIES_KEY) -> DataFrame:
    """``num`` with ``_bk``, a bucket that never decreases as the value grows, spread over each series' own range.

    Values beyond the outer hundredths fall into the first or last bucket, so a few extreme values don't crowd the rest into one.
    """
    range_ = num.groupBy(*key).agg(F.percentile_approx("value", [0.01, 0.99], 1000).alias("_q"))
    low, high = F.col("_q")[0], F.col("_q")[1]
    place = F.when(high > low, F.least(F.greatest((F.col("value") - low) / (high - low), F.lit(0.0)), F.lit(1.0)))
    return num.join(range_, list(key)).withColumn(
        "_bk", F.floor(F.coalesce(place, F.lit(0.0)) * MEDIAN_BUCKETS).cast("int")).drop("_q")


def median_of_counts(vc: DataFrame, key: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Exact median per numeric series from its value counts.

    Values fall into order-preserving buckets; running counts over the
    bucket totals (one small row per bucket) locate the one or two buckets
    holding the middle ranks, and only those are ranked value by value.
    """
    key = list(key)
    num = value_buckets(vc.filter(F.col("value").isNotNull()).select(*key, "value", "cnt"), key)
    buckets = num.groupBy(*key, "_bk").agg(F.sum("cnt").alias("_bn"))
    w = Window.partitionBy(*key).orderBy("_bk")
    buckets = buckets.select(
        *key, "_bk", "_bn",
        (F.sum("_bn").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("_bn")).alias("_before"),
        F.sum("_bn").over(Window.partitionBy(*key)).alias("_total"))
    lo = F.floor((F.col("_total") + 1) / 2)
    hi = F.floor(F.col("_total") / 2) + 1
    holds = lambda r: (F.col("_before") < r) & (r <= F.col("_before") + F.col("_bn"))
    buckets = buckets.filter(holds(lo) | holds(hi)).select(
        *key, "_bk", "_before", lo.alias("_lo"), hi.alias("_hi"))
    inside = num.join(buckets, [*key, "_bk"])
    wv = Window.partitionBy(*key, "_bk").orderBy("value")
    inside = inside.withColumn(
        "_upto", F.col("_before") + F.sum("cnt").over(wv.rowsBetween(Window.unboundedPreceding,
                                                                      Window.currentRow)))
    at = lambda r: (F.col("_upto") - F.col("cnt") < r) & (r <= F.col("_upto"))
    picked = inside.groupBy(*key).agg(
        F.max(F.when(at(F.col("_lo")), F.col("value"))).alias("_vlo"),
        F.max(F.when(at(F.col("_hi")), F.col("value"))).alias("_vhi"))
    return picked.select(*key, ((F.col("_vlo") + F.col("_vhi")) / 2).alias("median"))


def field_median(clean: DataFrame) -> DataFrame:
    key = list(SERIES_KEY)
    return (_all_series(clean, key).join(median_of_counts(value_counts(clean)), key, "left")
            .select(*key, "median"))


def profile_series(clean: DataFrame, cap: int = DISTRIBUTION_CAP, include_dc: bool = True,
                   order: Sequence[str] = ("ts",), counts: DataFrame | None = None,
                   scan: DataFrame | None = None) -> DataFrame:
    """Every statistic of every series of a cleaned table, one row per (dataset, field).

    Four statistics come from the value counts and two from the rows in ``order`` (see ``series.filled_scan``): give them
    as ``counts`` and ``scan``, stored, or they are computed for each.
    """
    key = list(SERIES_KEY)
    base = moments(clean)
    vc = value_counts(clean) if counts is None else counts
    mode = mode_of_counts(vc)
    uniq = distinct_of_counts(vc)
    distrib = distribution_of_counts(vc, base.select(*key, "num_values", "num_nulls"), cap)
    median = median_of_counts(vc)
    auto, filled = S.autocorrelation_and_fill(S.filled_scan(clean, order=order) if scan is None else scan)
    step = S.sampling_interval(clean)
    period = S.series_period(filled, step, include_dc)
    numeric = F.col("data_type") != TEXT
    out = (base.join(mode, key, "left").join(uniq, key, "left").join(distrib, key, "left")
           .join(median, key, "left").join(auto, key, "left").join(period, key, "left"))
    return out.select(
        "dataset", "station", "year", "month", "field", "field_pos", "data_type",
        "min", "max", "mean", "stddev", "median", "mode", "min_text", "max_text", "mode_text",
        "num_values", "num_nulls",
        F.coalesce("num_unique", F.lit(0)).cast("long").alias("num_unique"),
        F.when(numeric, F.col("autocorr")).alias("autocorr"),
        F.when(numeric, F.col("period_hours")).alias("period_hours"),
        F.col("distrib").cast(DISTRIB_TYPE).alias("distrib"))


def profile_drift(clean: DataFrame, stored: DataFrame) -> DataFrame:
    """Mean, deviation and share of NULLs of every field now and in its dataset's stored profile, and the differences.

    ``stored`` has typed profile rows with their file's ``path``. A dataset is compared when it has a profile in the place
    its year and month give; a field that only one side has gets NULLs for the other. A repeated stored field counts once,
    by its first line.
    """
    now = moments(clean).select("dataset", "year", "month", "field", "mean", "stddev", _null_share().alias("null_share"))
    places = now.select("dataset", "year", "month").distinct().select(
        F.col("dataset").alias("_of"), profile_path(F.col("year"), F.col("month"), F.concat("dataset", F.lit(".csv"))).alias("path"))
    first = F.min_by(F.struct("mean", "stddev", _null_share().alias("null_share")), F.col("field_pos"))
    before = stored.join(places, "path").groupBy(F.col("_of").alias("dataset"), "field").agg(first.alias("_s"))
    compared = before.select("dataset").distinct()
    both = now.join(compared, "dataset", "left_semi").join(before, ["dataset", "field"], "full")
    columns = []
    for name in ("mean", "stddev", "null_share"):
        was = F.col(f"_s.{name}")
        columns += [F.col(name), was.alias(f"stored_{name}"), (F.col(name) - was).alias(f"{name}_diff")]
    return both.select("dataset", "field", *columns)


def _null_share():
    return F.try_divide(F.col("num_nulls"), F.col("num_values"))


def approx_profile(clean: DataFrame, accuracy: int = 10000, lg_k: int = 14) -> DataFrame:
    """Numeric series: exact count and mean, sketch-based median and distinct count.

    Both sketches have a fixed size per series, so the cost stays flat for
    any series length; the distinct sketch is exact at low counts.
    """
    num = S.numeric_series(clean)
    canonical = (F.col("value") + F.lit(0.0)).cast("string")
    return num.groupBy("dataset", "field").agg(
        F.count(F.lit(1)).alias("num_values"),
        F.avg("value").alias("mean"),
        F.percentile_approx("value", 0.5, accuracy).alias("approx_median"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(canonical, lg_k)), F.lit(0))
        .cast("long").alias("approx_unique"),
    )


def field_quality_summary(clean: DataFrame) -> DataFrame:
    """Per station and field, over all the station's datasets: rows, NULLs and value statistics."""
    value = F.col("value")
    return S.numeric_series(clean).groupBy("station", "field").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(value.isNull()).alias("n_nulls"),
        F.min(value).alias("min"), F.max(value).alias("max"),
        F.avg(value).alias("mean"), F.stddev_samp(value).alias("stddev"))


def flag_text(value, text):
    """A flag as text: numbers without a trailing '.0', byte flags unwrapped."""
    number = F.regexp_replace(value.cast("string"), r"\.0$", "")
    return F.when(value.isNotNull(), number).otherwise(unwrap_byte_flag(text))


def qc_flag_shares(clean: DataFrame) -> DataFrame:
    """How often each flag value occurs per station, month and quality-flag field."""
    group = ["station", "year", "month", "field"]
    flags = clean.filter(is_categorical_field(F.col("field")))
    counts = (flags.select(*group, flag_text(F.col("value"), F.col("text")).alias("flag"))
              .groupBy(*group, "flag").agg(F.count(F.lit(1)).alias("n")))
    share = F.col("n") / F.sum("n").over(Window.partitionBy(*group))
    return counts.select(*group, "flag", "n", share.alias("share"))
