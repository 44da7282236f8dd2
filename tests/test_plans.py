"""Physical plans: Python runs only in the FFT step, and nothing pairs every row with every row."""

import re

import pytest

from conftest import data_root
from tidepool.operators import archive as R
from tidepool.operators import audit as A
from tidepool.operators import cleaning as C
from tidepool.operators import series as S
from tidepool.operators import stats as T
from tidepool.operators.readings import current_readings
from tidepool.sources.tables import load

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def clean(spark):
    return C.clean_readings(current_readings(load(spark, f"{data_root()}/sf0.001", "readings")))


def test_cleaning_and_statistics_stay_on_the_jvm(clean):
    for df in (clean, T.moments(clean), T.field_median(clean), T.field_distribution(clean),
               S.autocorrelation(clean), S.interpolate_gaps(clean), T.approx_profile(clean)):
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES), plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_only_the_fft_step_uses_python(clean):
    plan = _plan(T.profile_series(clean))
    assert "MapInPandas" in plan
    assert not any(node in plan for node in PYTHON_NODES if node != "MapInPandas")


def test_windows_are_keyed(spark, clean):
    files = load(spark, f"{data_root()}/sf0.001", "archive_files")
    for df in (S.interpolate_gaps(clean), T.field_median(clean), current_readings(clean.withColumn(
            "raw", clean["text"]).withColumn("batch_id", clean["field_pos"].cast("long"))
            .withColumn("ingested_at", clean["ts"])), R.limit_per_month(R.first_file_per_station(
            R.filter_files(files)))):
        windows = re.findall(r"Window \[[^\n]*", _plan(df))
        assert windows
        for window in windows:
            # Window [functions], [partition keys], [order keys]: the partition list must not be empty.
            parts = re.findall(r"\], \[([^\]]*)\]", window)
            assert parts and parts[0].strip(), window


def test_audit_pairs_only_with_the_small_standards_side(spark):
    root = f"{data_root()}/sf0.001"
    plan = _plan(A.audit_schemas(load(spark, root, "containers"), load(spark, root, "standard_fields")))
    assert "CartesianProduct" not in plan
