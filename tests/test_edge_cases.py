"""Known answers and edge cases of the cleaning, statistics, series and audit operators."""

import datetime as dt
import math

import numpy as np
import pytest

from tidepool.operators import archive as R
from tidepool.operators import audit as A
from tidepool.operators import cleaning as C
from tidepool.operators import series as S
from tidepool.operators import stats as T

T0 = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
LONG = "dataset string, field string, field_pos int, ts timestamp, raw string, station string"


def _long(spark, series, step_seconds=600, dataset="D1", station="S1"):
    """A long table from {field: [raw, ...]}, all fields on one time axis."""
    rows = []
    for pos, (field, values) in enumerate(series.items(), start=1):
        for i, raw in enumerate(values):
            rows.append((dataset, field, pos, T0 + dt.timedelta(seconds=i * step_seconds), raw, station))
    return spark.createDataFrame(rows, LONG)


def _by_field(df, col):
    return {r["field"]: r[col] for r in df.collect()}


def test_station_names(spark):
    names = ["NDBC_K01002_202101_D4_v00.csv", "simdata_K01002_202201.csv",
             "sim_NDBC_K01002_202301_D4_v00.csv", "readme.csv", "NDBC_K01002.csv", "readme_3.csv", "sim_x"]
    files = spark.createDataFrame([(f"archive/2021/01/csv/{n}", 1, T0) for n in names],
                                  "path string, size_bytes long, modified_at timestamp")
    got = {r["file_name"]: r["station"] for r in R.parse_station(files).collect()}
    assert got == {names[0]: "K01002", names[1]: "K01002", names[2]: "K01002", "readme.csv": None,
                   "NDBC_K01002.csv": None, "readme_3.csv": "readme", "sim_x": None}


def test_field_types(spark):
    long = _long(spark, {"a.1": ["1", "2"], "b.1": ["1", None], "c.1": ["1", "2.5"], "d.1": ["1", "x"],
                         "e.1": ["1", "1f"], "f.1": [" 5 ", "-32767"], "g.1": [None, "NaN"]})
    got = _by_field(C.infer_field_types(long), "data_type")
    assert got == {"a.1": "int64", "b.1": "float64", "c.1": "float64", "d.1": "object",
                   "e.1": "object", "f.1": "float64", "g.1": "float64"}


def test_fill_bounds_and_sentinel(spark):
    long = _long(spark, {"a.1": ["1e34", "1.1e34", "-1e6", "-1000001"],
                         "b.1": ["5", "-32767", "7", "8"], "c.1": ["5.5", "-32767", "7", "8"]})
    masked = C.mask_out_of_range(long)
    a = [r["value"] for r in masked.filter("field = 'a.1'").orderBy("ts").collect()]
    assert a == [1e34, None, -1e6, None]
    sent = {(r["field"], r["value"]) for r in C.mask_int_sentinel(masked).collect()}
    assert ("b.1", None) in sent and ("c.1", -32767.0) in sent


def test_wind_direction_rule(spark):
    long = _long(spark, {"wind_direction.2": ["-32600", "10"], "mean_wave_direction.1": ["-32600", "10"]})
    got = {(r["field"], r["value"]) for r in C.mask_by_field_rule(C.mask_out_of_range(long)).collect()}
    assert ("wind_direction.2", None) in got and ("mean_wave_direction.1", -32600.0) in got


def _clean(spark, series, **kw):
    return C.clean_readings(_long(spark, series, **kw))


def test_mode_smallest_wins(spark):
    clean = _clean(spark, {"a.1": ["3", "3", "1", "1", "2"]})
    assert T.field_mode(clean).collect()[0]["mode"] == 1.0


def test_distribution_cap_and_nulls(spark):
    eight = [str(v) for v in range(8)] + [None, None]
    nine = [str(v) for v in range(9)]
    clean = _clean(spark, {"a.1": eight, "b.1": nine + [None]})
    d = _by_field(T.field_distribution(clean), "distrib")
    assert len(d["a.1"]) == 9 and d["b.1"] is None
    # The NULL category holds two of ten rows, so it leads; equal shares run by value.
    assert d["a.1"][0]["value"] is None and math.isclose(d["a.1"][0]["prob"], 0.2)
    assert [e["value"] for e in d["a.1"][1:]] == [float(v) for v in range(8)]
    assert math.isclose(sum(e["prob"] for e in d["a.1"]), 1.0)


def test_byte_flags(spark):
    flags = ["b'0'"] * 419 + ["b'_'", "b'f'"]
    clean = _clean(spark, {"q_detail_qc.1": flags})
    row = T.profile_series(clean).collect()[0]
    assert row["min_text"] == "b'0'" and row["max_text"] == "b'f'" and row["mode_text"] == "b'0'"
    assert [e["text"] for e in row["distrib"]] == ["0", "_", "f"]
    assert row["data_type"] == "object" and row["period_hours"] is None


def test_known_answers_from_a_stored_profile(spark):
    n = 421
    epochs = [str(1609459200 + 600 * i) for i in range(n)]
    flag = ["0"] * n
    flag[200] = "-9"
    release = ["1"] * n
    release[100] = "-9"
    neg = ["-9"] * (n - 1) + ["0"]
    clean = _clean(spark, {"time.1": epochs, "zero.1": ["0"] * n, "x_qc.1": flag, "x_release.1": release,
                           "y_qc.1": neg})
    p = {r["field"]: r for r in T.profile_series(clean).collect()}
    t = p["time.1"]
    assert t["mean"] == 1609585200 and t["median"] == 1609585200 and t["mode"] == 1609459200
    assert math.isclose(t["stddev"], 73005.89017332779, rel_tol=1e-9)
    assert math.isclose(t["autocorr"], 1.0, rel_tol=1e-9) and t["period_hours"] == math.inf
    z = p["zero.1"]
    assert z["stddev"] == 0 and z["num_unique"] == 1 and z["autocorr"] is None and z["period_hours"] == math.inf
    q = p["x_qc.1"]
    assert math.isclose(q["mean"], -0.021377672209026127, rel_tol=1e-9)
    assert math.isclose(q["stddev"], 0.43863316094572147, rel_tol=1e-9)
    assert math.isclose(q["autocorr"], -1 / 419, rel_tol=1e-9)
    assert [round(e["prob"] * n) for e in q["distrib"]] == [420, 1]
    r = p["x_release.1"]
    assert math.isclose(r["mean"], 0.9762470308788599, rel_tol=1e-9)
    assert math.isclose(r["stddev"], 0.487370178828579, rel_tol=1e-9) and r["period_hours"] == math.inf
    y = p["y_qc.1"]
    assert math.isclose(y["mean"], -8.978622327790974, rel_tol=1e-9) and y["autocorr"] is None


def test_interpolation_by_position(spark):
    clean = _clean(spark, {"a.1": [None, "2", None, None, "8", None]})
    got = [r["filled"] for r in S.interpolate_gaps(clean).orderBy("pos").collect()]
    assert got == [2.0, 2.0, 4.0, 6.0, 8.0, 8.0]


def test_scan_crosses_day_buckets(spark):
    """Positions and neighbours carry over bucket edges: a 10-hour step spans many days."""
    values = [None, "1", None, None, None, "5", "6", None, None]
    clean = _clean(spark, {"a.1": values}, step_seconds=36000)
    rows = S.interpolate_gaps(clean).orderBy("pos").collect()
    assert [r["pos"] for r in rows] == list(range(1, 10))
    assert [r["filled"] for r in rows] == [1.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 6.0, 6.0]
    lagged = S.positional_scan(clean.select("dataset", "field", "ts", "value")).orderBy("pos").collect()
    assert [r["prev_value"] for r in lagged] == [None, None, 1.0, None, None, None, 5.0, 6.0, None]


def test_dominant_period(spark):
    values = [str(10 + math.sin(2 * math.pi * i / 12)) for i in range(96)]
    clean = _clean(spark, {"s.1": values, "n.1": [None, None], "one.1": ["3"]}, step_seconds=3600)
    filled, step = S.interpolate_gaps(clean), S.sampling_interval(clean)
    spec = S.amplitude_spectrum(filled, step)
    with_dc = _by_field(S.dominant_period(spec), "period_hours")
    without = _by_field(S.dominant_period(spec, include_dc=False), "period_hours")
    assert with_dc["s.1"] == math.inf and math.isclose(without["s.1"], 12.0, rel_tol=1e-9)
    assert with_dc.get("n.1") is None and with_dc["one.1"] is None
    fused = _by_field(S.series_period(filled, step, include_dc=False), "period_hours")
    assert math.isclose(fused["s.1"], 12.0, rel_tol=1e-9)
    mags = [r["magnitude"] for r in spec.filter("field = 's.1'").orderBy("k").collect()]
    assert np.allclose(mags, np.abs(np.fft.rfft([float(v) for v in values])))


def test_median_against_numpy(spark):
    rng = np.random.default_rng(7)
    values = {f"f{i}.1": [f"{v:.3f}" for v in rng.normal(i, 10 ** (i % 5), size=int(rng.integers(1, 60)))]
              for i in range(12)}
    values["neg.1"] = ["-3", "-1", "-2", "0", "5", "-1e5"]
    clean = _clean(spark, values)
    got = _by_field(T.field_median(clean), "median")
    for f, vals in values.items():
        assert math.isclose(got[f], float(np.median([float(v) for v in vals])), rel_tol=1e-12, abs_tol=1e-12)


def test_audit_example(spark):
    containers = spark.createDataFrame(
        [("D", [0], [("time", ["0"])], [("p", [("s", [("temp", ["1"]), ("wind", ["1"]),
                                                        ("salt", ["1"]), ("salt", ["1"])])])])],
        "dataset string, time array<bigint>, root array<struct<name:string, values:array<string>>>, "
        "payloads array<struct<name:string, sensors:array<struct<name:string, "
        "variables:array<struct<name:string, values:array<string>>>>>>>")
    std = spark.createDataFrame(
        [("X", 1, "base0.base1.datetime"), ("X", 2, "base0.base1.time"), ("X", 3, "p.a.wind"),
         ("X", 4, "p.b.wind"), ("X", 5, "p.c.temp")], "standard string, field_pos int, path string")
    row = A.audit_schemas(containers, std).collect()[0]
    assert (row["n_fields"], row["n_standard"], row["n_matched"]) == (6, 5, 4)
    assert row["pct_matched"] == 80.0 and row["order_deviation"] == 3 and row["mean_deviation"] == 0.8
    diff = {(r["field"], r["side"]) for r in A.schema_difference(containers, std).collect()}
    assert diff == {("wind.2", "missing"), ("salt.1", "non_standard"), ("salt.2", "non_standard")}


def test_series_gaps_against_brute_force(spark):
    rows = []
    rng = np.random.default_rng(3)
    for d in range(3):
        # A 10-minute axis with holes cut out at random.
        keep = sorted(rng.choice(400, size=300, replace=False))
        for i in keep:
            rows.append((f"D{d}", "a.1", 1, T0 + dt.timedelta(minutes=10 * int(i)), str(float(i)), "S"))
    long = spark.createDataFrame(rows, LONG)
    got = {r["dataset"]: r for r in S.series_gaps(C.clean_readings(long)).collect()}
    for d in range(3):
        ts = sorted(r[3] for r in rows if r[0] == f"D{d}")
        diffs = [(b - a).total_seconds() / 3600 for a, b in zip(ts, ts[1:])]
        step = diffs[0]
        gaps = [x for x in diffs if x > step * (1 + 1e-9)]
        g = got[f"D{d}"]
        assert g["n_rows"] == len(ts) and g["n_gaps"] == len(gaps)
        assert g["missing_instants"] == sum(round(x / step) - 1 for x in gaps)
        assert math.isclose(g["longest_gap_hours"], max(diffs))


def test_spectrum_matches_numpy_at_every_length(spark):
    """Single values, primes, and lengths whose transform takes one or several blocks."""
    rng = np.random.default_rng(11)
    series = {n: 5 + np.sin(np.arange(n) * 2 * np.pi / 7) + rng.normal(0, 0.3, n) for n in (1, 2, 3, 97, 100, 4464)}
    filled = spark.createDataFrame(
        [("D", f"s{n}.1", i + 1, float(v)) for n, values in series.items() for i, v in enumerate(values)],
        "dataset string, field string, pos int, filled double")
    step = spark.createDataFrame([("D", 1.0)], "dataset string, step_hours double")
    spec = S.amplitude_spectrum(filled, step).toPandas().sort_values("k")
    periods = _by_field(S.series_period(filled, step, include_dc=False), "period_hours")
    for n, values in series.items():
        got, want = spec[spec["field"] == f"s{n}.1"], np.abs(np.fft.rfft(values))
        assert got["k"].tolist() == list(range(n // 2 + 1)) and set(got["n"]) == {n}
        assert np.allclose(got["magnitude"], want, rtol=1e-9, atol=1e-9)
        assert periods[f"s{n}.1"] == (None if n == 1 else pytest.approx(n / (1 + want[1:].argmax())))
    assert set(_by_field(S.series_period(filled, step), "period_hours").values()) == {None, math.inf}
