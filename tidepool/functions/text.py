"""Text rules of the archive: raw cell parsing, field names and file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A numeric cell: optional sign, digits with an optional fraction (or a
# fraction alone), optional exponent. Spark's own cast also accepts '1f' or
# '1d', which must stay text, so the pattern gates the cast.
NUMERIC_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Prefixes stripped from observation file names, at most once each and in
# this order, before the station id.
STATION_PREFIXES = ("simdata_", "sim_", "NDBC_")
STATION_PATTERN = "^(?:simdata_)?+(?:sim_)?+(?:NDBC_)?+([^_]*)_"


def _trimmed(raw: Column) -> Column:
    return F.trim(raw)


def is_missing_raw(raw: Column) -> Column:
    """NULL, empty after trimming spaces, or 'NaN' in any case."""
    t = _trimmed(raw)
    return raw.isNull() | (t == "") | (F.lower(t) == "nan")


def is_numeric_raw(raw: Column) -> Column:
    """Present and matching the numeric pattern once trimmed."""
    return (~is_missing_raw(raw)) & _trimmed(raw).rlike(NUMERIC_PATTERN)


def parse_raw_number(raw: Column) -> Column:
    """The parsed double of a numeric cell, else NULL."""
    return F.when(is_numeric_raw(raw), _trimmed(raw).try_cast("double"))


def unwrap_byte_flag(text: Column) -> Column:
    """b'x' becomes x; anything else is returned unchanged."""
    wrapped = text.startswith("b'") & text.endswith("'") & (F.length(text) >= 3)
    return F.when(wrapped, F.substring(text, F.lit(3), F.length(text) - 3)).otherwise(text)


def field_base_name(field: Column) -> Column:
    """The field name less its last '.' and what follows; the whole name when it has no '.'."""
    return F.regexp_replace(field, r"\.[^.]*$", "")


def is_categorical_field(field: Column) -> Column:
    """Quality-flag fields: the base name ends with '_qc' (so '_detail_qc' too)."""
    return field_base_name(field).endswith("_qc")


def station_from_file_name(name: Column) -> Column:
    """Station id by the archive naming rule, NULL when there is none."""
    return F.nullif(F.regexp_extract(name, STATION_PATTERN, 1), F.lit(""))


def last_path_segment(path: Column, sep: str = ".") -> Column:
    """Text after the last separator."""
    return F.substring_index(path, sep, -1)
