"""Jobs over tables without rows give results without rows, with their usual columns."""

import tempfile

import pytest

from tidepool.plans import cleaning, containers, files, profiling
from tidepool.sources.tables import load

JOBS = [cleaning.current_readings, cleaning.clean_readings, profiling.profile, files.read_observations,
        containers.flatten_nested]


@pytest.fixture(scope="module")
def empty_root(spark, small_root):
    root = tempfile.mkdtemp(prefix="tidepool-empty-")
    for name in ("readings", "obs_lines", "containers"):
        load(spark, small_root, name).limit(0).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_no_rows_in_no_rows_out(spark, empty_root, job):
    result = job(spark, empty_root)
    assert result.columns and result.count() == 0
