"""Cleaning of long readings: type inference, fill-value masking and sentinels.

A series is one (dataset, field). Everything the rules need to know about a
series (is any value text, missing, out of range, fractional or a sentinel)
comes from one partial aggregate over the readings. That small per-series
table is joined back to the rows; adaptive execution broadcasts it when it is
small and otherwise splits skewed keys, so one huge series never lands in a
single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.text import (
    is_categorical_field,
    is_missing_raw,
    is_numeric_raw,
    parse_raw_number,
    unwrap_byte_flag,
)

SERIES_KEY = ("dataset", "field")

# Fill values of the archive: anything strictly above the upper bound or
# strictly below the lower bound is missing; the bounds themselves are data.
FILL_UPPER = 1e34
FILL_LOWER = -1e6
# Integer sentinel for a missing reading in whole-number fields.
INT_SENTINEL = -32767.0

# Name rule of older archive versions: (substring of the field name, lowest
# valid value). Values strictly below the bound become missing.
WIND_DIRECTION_RULES = (("wind_direction.", -32500.0),)

TEXT, INTEGER, FLOAT = "object", "int64", "float64"


def _in_range(v: Column) -> Column:
    return (v <= F.lit(FILL_UPPER)) & (v >= F.lit(FILL_LOWER))


def with_parsed_raw(long: DataFrame) -> DataFrame:
    """Add the parse of ``raw`` once: _miss (missing), _txt (present but not numeric), _v (number)."""
    raw = F.col("raw")
    missing = is_missing_raw(raw)
    return long.select("*", missing.alias("_miss"), ((~missing) & ~is_numeric_raw(raw)).alias("_txt"),
                       parse_raw_number(raw).alias("_v"))


def _facts_of_parsed(parsed: DataFrame, key: Sequence[str]) -> DataFrame:
    v = F.col("_v")
    facts = parsed.groupBy(*key).agg(
        F.min("field_pos").alias("field_pos"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("_miss")).alias("n_missing"),
        F.count_if(F.col("_txt")).alias("n_text"),
        F.count_if(v > F.lit(FILL_UPPER)).alias("n_above"),
        F.count_if(v < F.lit(FILL_LOWER)).alias("n_below"),
        F.count_if(_in_range(v) & (v != F.rint(v))).alias("n_fraction"),
        F.count_if(v == F.lit(INT_SENTINEL)).alias("n_sentinel"),
        F.min("ts").alias("min_ts"),
    )
    complete_whole = ((F.col("n_missing") == 0) & (F.col("n_above") == 0)
                      & (F.col("n_below") == 0) & (F.col("n_fraction") == 0))
    return facts.select(
        "*",
        F.when(F.col("n_text") > 0, F.lit(TEXT))
        .when(complete_whole & (F.col("n_sentinel") == 0), F.lit(INTEGER))
        .otherwise(F.lit(FLOAT)).alias("data_type"),
        ((F.col("n_text") == 0) & complete_whole).alias("mask_sentinel"),
    )


def series_facts(long: DataFrame, key: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Per-series facts behind every cleaning rule, from one aggregate pass.

    Columns: the key, field_pos, n_rows, n_missing, n_text, n_above, n_below,
    n_fraction, n_sentinel, min_ts, data_type and mask_sentinel (whether
    -32767 is nulled in this series).
    """
    return _facts_of_parsed(with_parsed_raw(long), key)


def infer_field_types(current: DataFrame) -> DataFrame:
    """Type of each field per dataset after cleaning: 'object', 'int64' or 'float64'."""
    return series_facts(current).select("dataset", "field", "field_pos", "data_type")


def sentinel_census(current: DataFrame) -> DataFrame:
    """Per numeric series: rows, missing cells, cells above or below the fill bounds,
    and -32767 sentinels nulled or kept as data."""
    f = series_facts(current).filter(F.col("data_type") != TEXT)
    return f.select(
        "dataset", "field", "n_rows", "n_missing", "n_above", "n_below",
        F.when(F.col("mask_sentinel"), F.col("n_sentinel")).otherwise(F.lit(0)).cast("long")
        .alias("n_sentinel_masked"),
        F.when(F.col("mask_sentinel"), F.lit(0)).otherwise(F.col("n_sentinel")).cast("long")
        .alias("n_sentinel_kept"),
    )


def mask_out_of_range(current: DataFrame) -> DataFrame:
    """Numeric series only: the parsed value, NULL when missing or outside the fill bounds."""
    types = series_facts(current).filter(F.col("data_type") != TEXT).select(*SERIES_KEY)
    v = parse_raw_number(F.col("raw"))
    return (current.join(types, list(SERIES_KEY), "left_semi")
            .select("dataset", "field", "ts", F.when(_in_range(v), v).alias("value")))


def mask_int_sentinel(masked: DataFrame) -> DataFrame:
    """Null -32767 in series that are complete and whole after range masking."""
    value = F.col("value")
    flags = masked.groupBy(*SERIES_KEY).agg(
        (F.count_if(value.isNull() | (value != F.rint(value))) == 0).alias("mask_sentinel"))
    return (masked.join(flags, list(SERIES_KEY))
            .select("dataset", "field", "ts",
                    F.when(F.col("mask_sentinel") & (value == F.lit(INT_SENTINEL)), F.lit(None))
                    .otherwise(value).cast("double").alias("value")))


def mask_by_field_rule(masked: DataFrame,
                       rules: Sequence[tuple[str, float]] = WIND_DIRECTION_RULES) -> DataFrame:
    """Older name-based rule: in fields whose name contains the substring, values below the bound are missing."""
    value = F.col("value")
    drop = F.lit(False)
    for substring, lowest in rules:
        drop = drop | (F.col("field").contains(substring) & (value < F.lit(lowest)))
    return masked.select("dataset", "field", "ts",
                         F.when(drop, F.lit(None)).otherwise(value).cast("double").alias("value"))


def clean_long(long: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Attach type, masked value and text to every row of a long table.

    ``long`` needs dataset, field, field_pos, ts and raw; other columns pass
    through. Year and month are the UTC month of each dataset's earliest ts
    unless ``calendar`` (dataset, year, month) gives them.
    """
    parsed = with_parsed_raw(long)
    facts = _facts_of_parsed(parsed, SERIES_KEY)
    if calendar is None:
        first_ts = F.min("min_ts").over(Window.partitionBy("dataset"))
        series = facts.select("dataset", "field", "data_type", "mask_sentinel",
                              F.year(first_ts).alias("year"), F.month(first_ts).alias("month"))
    else:
        series = (facts.select("dataset", "field", "data_type", "mask_sentinel")
                  .join(calendar, "dataset", "left"))
    v = F.col("_v")
    numeric = F.col("data_type") != TEXT
    value = F.when(numeric & _in_range(v)
                   & ~(F.col("mask_sentinel") & (v == F.lit(INT_SENTINEL))), v)
    text = F.when((~numeric) & ~F.col("_miss"), F.col("raw"))
    rest = [c for c in long.columns if c not in ("dataset", "field", "raw", "year", "month")]
    return (parsed.join(series, list(SERIES_KEY))
            .select("dataset", "field", *rest,
                    F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
                    "data_type", value.alias("value"), text.alias("text")))


def clean_readings(current: DataFrame) -> DataFrame:
    """The cleaned long table of current readings."""
    c = clean_long(current)
    return c.select("station", "dataset", "year", "month", "field", "field_pos", "ts",
                    "data_type", "value", "text")


def classify_fields(readings: DataFrame) -> DataFrame:
    """Quality-flag fields, drawn from their value distribution when synthesizing."""
    return (readings.select(*SERIES_KEY).distinct()
            .select("dataset", "field", is_categorical_field(F.col("field")).alias("categorical")))


def unwrap_byte_flags(clean: DataFrame) -> DataFrame:
    """Bare content of byte-literal flag text, for text rows of 'object' fields."""
    return (clean.filter((F.col("data_type") == TEXT) & F.col("text").isNotNull())
            .select("dataset", "field", "ts", "text",
                    unwrap_byte_flag(F.col("text")).alias("unwrapped")))
