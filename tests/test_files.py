"""Files in the archive layout: written files read back to what was written, and jobs resume."""

import csv
import glob
import tempfile

import pytest

from conftest import data_root
from tidepool.operators import archive as R
from tidepool.operators import stats as T
from tidepool.operators.readings import current_readings
from tidepool.plans.jobs import profile_files
from tidepool.sources import profile_text as P
from tidepool.sources.tables import load


@pytest.fixture(scope="module")
def root():
    return f"{data_root()}/sf0.001"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_profiling_resumes(spark, root):
    files = load(spark, root, "archive_files")
    stored = load(spark, root, "stored_profiles")
    selected = R.select_basis_files(files)
    pending = R.pending_datasets(selected, stored)
    out = tempfile.mkdtemp(prefix="tidepool-run-")
    profile = profile_files(spark, pending, load(spark, root, "obs_lines"), out)
    found = {r["dataset"] for r in profile.select("dataset").distinct().collect()}
    assert found <= {r["dataset"] for r in pending.collect()}
    more = stored.unionByName(P.as_stored_profiles(P.format_profile(profile)))
    left = R.pending_datasets(selected, more).join(profile.select("dataset").distinct(), "dataset", "left_semi")
    assert left.count() == 0
