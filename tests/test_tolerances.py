"""Approximate and random outputs stay within their stated error bounds on the stored tables."""

import math

import numpy as np
import pytest

from conftest import data_root
from tidepool.operators import stats as T
from tidepool.plans.cleaning import cleaned


@pytest.fixture(scope="module")
def root():
    return f"{data_root()}/sf0.01"


def test_approx_profile_bounds(spark, root):
    clean = cleaned(spark, root)
    approx = {(r["dataset"], r["field"]): r for r in T.approx_profile(clean).collect()}
    exact = {(r["dataset"], r["field"]): r for r in T.field_distinct(clean).collect()}
    values = {}
    for r in clean.filter("data_type <> 'object' AND value IS NOT NULL").select("dataset", "field", "value").collect():
        values.setdefault((r["dataset"], r["field"]), []).append(r["value"])
    for key, a in approx.items():
        u = exact[key]["num_unique"]
        if u <= 8:
            assert a["approx_unique"] == u
        else:
            assert abs(a["approx_unique"] - u) <= 0.05 * u
        vals = sorted(values.get(key, []))
        if not vals:
            assert a["approx_median"] is None
            continue
        n = len(vals)
        # 1-based rank of the exact median, and the ranks the approximate value can have.
        median_rank = (n + 1) / 2
        lo = np.searchsorted(vals, a["approx_median"], side="left") + 1
        hi = np.searchsorted(vals, a["approx_median"], side="right")
        assert a["approx_median"] in vals
        slack = max(1.0, 0.01 * n)
        assert lo - slack <= median_rank <= hi + slack
