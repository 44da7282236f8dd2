"""Synthetic tables: repeatable under any partitioning and faithful to the basis moments and shares."""

import math

import pytest
from tidepool.sources import profile_text as P

ATTACHED = ("request_id long, year int, month int, station string, field string, field_pos int, "
            "data_type string, mean double, stddev double, "
            "distrib array<struct<value:double,text:string,prob:double>>, categorical boolean")


@pytest.fixture(scope="module")
def inputs(spark):
    # Made-up profiles of one target month for the test.
    attached = spark.createDataFrame([
        (1, 2024, 1, "S1", "datetime.1", 1, "object", None, None, None, False),
        (1, 2024, 1, "S1", "time.1", 2, "int64", 1.0, 1.0, None, False),
        (1, 2024, 1, "S1", "wind_speed.1", 3, "float64", 7.5, 2.0, None, False),
        (1, 2024, 1, "S1", "wind_speed_qc.1", 4, "int64", -0.2, 1.0,
         [(0.0, None, 0.9), (-9.0, None, 0.07), (None, None, 0.03)], True),
        (1, 2024, 1, "S1", "wind_speed_detail_qc.1", 5, "object", None, None,
         [(None, "0", 0.6), (None, "f", 0.3)], True),
        (1, 2024, 1, "S1", "calm.1", 6, "float64", 3.0, 0.0, None, False),
        (1, 2024, 1, "S1", "gap.1", 7, "float64", None, 1.0, None, False),
    ], ATTACHED)
    requests = spark.createDataFrame([(1, 1, 77, "sim_", "csv")],
                                     "request_id long, step_hours int, draw_key long, prefix string, subfolder string")
    return attached, requests


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_profile_text_round_trip(spark):
    profile = spark.createDataFrame([
        ("D", 2021, 1, "a.1", 1, "int64", 0.0, 1.0, 0.5, 0.5, 0.5, 0.0, None, None, None, 10, 0, 2, None,
         float("inf"), [(0.0, None, 0.5), (1.0, None, 0.5)]),
        ("D", 2021, 1, "b_qc.1", 2, "object", None, None, None, None, None, None, "b'0'", "b'f'", "b'0'", 10, 1, 2,
         None, None, [(None, "0", 0.8), (None, "it's", 0.1), (None, None, 0.1)]),
        ("D", 2021, 1, "c.1", 3, "float64", -1.5e-7, 1e20, 3.25, 1.0, 2.0, 2.0, None, None, None, 10, 0, 9, 0.25, 6.5,
         None),
    ], "dataset string, year int, month int, field string, field_pos int, data_type string, min double, "
       "max double, mean double, stddev double, median double, mode double, min_text string, max_text string, "
       "mode_text string, num_values long, num_nulls long, num_unique long, autocorr double, period_hours double, "
       "distrib array<struct<value:double,text:string,prob:double>>")
    back = P.read_profile(P.as_stored_profiles(P.format_profile(profile)))
    cols = [c for c in profile.columns if c in back.columns]
    assert _rows(back.select(*cols)) == _rows(profile.select(*cols))
