"""Jobs that profile the cleaned readings: statistics, series and the whole profile."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators import history as H
from tidepool.operators import quality as Q
from tidepool.operators import series as S
from tidepool.operators import stats as T
from tidepool.plans.cleaning import cleaned
from tidepool.plans.job import job
from tidepool.session import fresh_dir
from tidepool.sources.profile_text import read_profile
from tidepool.sources.tables import load, store


def _stored_clean(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned table written once, so the many branches of a profile read it instead of recomputing."""
    return store(cleaned(spark, root), fresh_dir(spark, "clean_readings"))


@job
def field_min_max(spark: SparkSession, root: str) -> DataFrame:
    return T.field_min_max(cleaned(spark, root))


@job
def field_mean(spark: SparkSession, root: str) -> DataFrame:
    return T.field_mean(cleaned(spark, root))


@job
def field_stddev(spark: SparkSession, root: str) -> DataFrame:
    return T.field_stddev(cleaned(spark, root))


@job
def field_median(spark: SparkSession, root: str) -> DataFrame:
    return T.field_median(cleaned(spark, root))


@job
def field_mode(spark: SparkSession, root: str) -> DataFrame:
    return T.field_mode(cleaned(spark, root))


@job
def field_counts(spark: SparkSession, root: str) -> DataFrame:
    return T.field_counts(cleaned(spark, root))


@job
def field_distinct(spark: SparkSession, root: str) -> DataFrame:
    return T.field_distinct(cleaned(spark, root))


@job
def field_distribution(spark: SparkSession, root: str) -> DataFrame:
    return T.field_distribution(cleaned(spark, root))


@job
def sampling_interval(spark: SparkSession, root: str) -> DataFrame:
    return S.sampling_interval(cleaned(spark, root))


@job
def autocorrelation(spark: SparkSession, root: str) -> DataFrame:
    return S.autocorrelation(cleaned(spark, root))


@job
def interpolate_gaps(spark: SparkSession, root: str) -> DataFrame:
    return S.interpolate_gaps(cleaned(spark, root))


@job
def amplitude_spectrum(spark: SparkSession, root: str) -> DataFrame:
    clean = _stored_clean(spark, root)
    return S.amplitude_spectrum(S.interpolate_gaps(clean, with_length=True), S.sampling_interval(clean))


@job
def dominant_period(spark: SparkSession, root: str) -> DataFrame:
    """The period of each numeric series' strongest bin, found without materialising the spectrum.

    Every numeric series gets a row; one without values has a NULL period.
    """
    clean = _stored_clean(spark, root)
    period = S.series_period(S.interpolate_gaps(clean, with_length=True), S.sampling_interval(clean))
    series = S.numeric_series(clean).select("dataset", "field").distinct()
    return series.join(period, ["dataset", "field"], "left")


def profile_stored(clean: DataFrame, out: str, order: Sequence[str] = ("ts",)) -> DataFrame:
    """The profile of a stored cleaned table, its values counted and its series put in order once, into tables under ``out``."""
    return T.profile_series(clean, counts=store(T.value_counts(clean), f"{out}/_counts"),
                            scan=store(S.filled_scan(clean, order=order), f"{out}/_scan"))


@job
def profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile every series and store the profiles partitioned by year and month."""
    out = fresh_dir(spark, "profile")
    profiles = profile_stored(_stored_clean(spark, root), out)
    return store(profiles, f"{out}/profile", "year", "month").select(*PROFILE_COLUMNS)


PROFILE_COLUMNS = (
    "dataset", "station", "year", "month", "field", "field_pos", "data_type", "min", "max",
    "mean", "stddev", "median", "mode", "min_text", "max_text", "mode_text", "num_values",
    "num_nulls", "num_unique", "autocorr", "period_hours", "distrib")


@job
def approx_profile(spark: SparkSession, root: str) -> DataFrame:
    return T.approx_profile(cleaned(spark, root))


@job
def field_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    return T.field_quality_summary(cleaned(spark, root))


@job
def qc_flag_shares(spark: SparkSession, root: str) -> DataFrame:
    return T.qc_flag_shares(cleaned(spark, root))


@job
def series_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Holes in every numeric series' time axis against its dataset's step."""
    return S.series_gaps(cleaned(spark, root))


@job
def flagged_measurements(spark: SparkSession, root: str) -> DataFrame:
    """Each cleaned measurement beside its quality, detail and release flags."""
    return Q.flagged_measurements(_stored_clean(spark, root))


@job
def sensor_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How far sensors that measure the same variable in one dataset agree."""
    return Q.sensor_agreement(_stored_clean(spark, root))


@job
def profile_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each dataset's stored profile is from one of its current readings."""
    return T.profile_drift(cleaned(spark, root), read_profile(load(spark, root, "feed_profiles"), "path"))


@job
def station_history(spark: SparkSession, root: str, good_qc: str = H.GOOD_QC) -> DataFrame:
    """One continuous history per station and variable, stored as a table."""
    flagged = Q.flagged_measurements(_stored_clean(spark, root))
    return store(H.station_history(flagged, good_qc), fresh_dir(spark, "station_history"))


@job
def storm_log(spark: SparkSession, root: str, min_speed: float = 10.8, max_gap_hours: float = 6) -> DataFrame:
    """Each station's spells of strong wind."""
    return H.storm_log(station_history(spark, root), min_speed, max_gap_hours)


@job
def sensor_faults(spark: SparkSession, root: str, min_hours: float = 3) -> DataFrame:
    """Spells in which sensors were silent or stuck, and spikes."""
    flagged = store(Q.flagged_measurements(_stored_clean(spark, root)), fresh_dir(spark, "flagged_measurements"))
    return H.sensor_faults(flagged, min_hours)
