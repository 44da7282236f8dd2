"""Sensor time-series profiling and synthesis on Spark.

The package works on archives of monthly station files: it merges delivered
readings, flattens nested sensor containers, audits field lists against
standards, cleans and profiles every field, and generates synthetic tables
from stored profiles. Every operator is a function from DataFrames to a
DataFrame; the ``plans`` modules wire them to stored tables.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "session"]
