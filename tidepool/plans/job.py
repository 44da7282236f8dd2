"""Decorators for jobs: every job runs with the session settings the operators assume."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidepool.session import READING_TASKS, configure


def _job(fn: Callable[..., DataFrame], settings: dict[str, str] | None) -> Callable[..., DataFrame]:
    @functools.wraps(fn)
    def run(spark: SparkSession, root: str, *args, **kwargs) -> DataFrame:
        configure(spark, settings)
        return fn(spark, root, *args, **kwargs)
    return run


def job(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """A job over the sensor archive."""
    return _job(fn, READING_TASKS)


def corpus_job(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """A job over documents or vectors, whose tasks keep the session's sizes."""
    return _job(fn, None)
