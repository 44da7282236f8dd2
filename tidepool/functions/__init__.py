"""Column expressions shared by the operators: text parsing, names, time and hashing."""

from tidepool.functions.text import (
    NUMERIC_PATTERN,
    is_missing_raw,
    is_numeric_raw,
    parse_raw_number,
    unwrap_byte_flag,
    field_base_name,
    is_categorical_field,
    station_from_file_name,
    last_path_segment,
)

__all__ = [
    "NUMERIC_PATTERN", "is_missing_raw", "is_numeric_raw", "parse_raw_number",
    "unwrap_byte_flag", "field_base_name", "is_categorical_field", "station_from_file_name",
    "last_path_segment",
    
]
