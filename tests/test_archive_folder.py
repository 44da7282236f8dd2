"""Profiling an archive folder: what is chosen, what is kept, and going on after a stop."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tidepool.plans import jobs
from tidepool.sources.archive_folder import list_archive, read_profile_files

# Made-up observation files; the last record of the second one is cut short.
FILES = {
    "archive/2021/01/csv/NDBC_K01001_202101_D1_v00.csv": ",wind_speed.1,flag_qc.1\n0,1.5,b'0'\n600,2.5,b'1'\n1200,,b'0'\n",
    "archive/2021/01/csv/NDBC_K01002_202101_D1_v00.csv": ',"a, b.1"\r\n0,"1,5"\r\n600\r\n',
    "archive/2021/01/csv/NDBC_K01002_202101_D2_v00.csv": ",x.1\n0,1\n",
    "archive/2021/02/csv/NDBC_K01001_202101_D1_v00.csv": ",wind_speed.1\n0,7\n600,9\n",
    "archive/2021/02/csv/NDBC_K+1 %41_202102_D1_v00.csv": ",x.1\n",
    "archive/2021/02/csv/NDBC_K01003_202102_adcp_D1.csv": ",x.1\n0,1\n",
    "archive/2020/02/csv/NDBC_K01001_202002_D1_v00.csv": ",x.1\n0,1\n",
    "archive/2021/03/csv/NDBC_K01009_202103_D1_v00.csv": ",x.1\n0,1\n",
    "archive/2021/03/analysis/analysis_NDBC_K01009_202103_D1_v00.csv":
        ",FieldName,DataType,Min,Max,Mean,StdDev,Median,Mode,NumValues,NumNulls,NumUnique,AutoCorr,FFT,Distrib\n"
        "old.1,old.1,object,\"say \"\"hi\"\"\nthere\",z,NA,NA,NA,z,5,0,2,NA,NA,\"{'z': 0.8, 'y': 0.2}\"\n",
}


@pytest.fixture
def folder():
    root = tempfile.mkdtemp(prefix="tidepool-archive-")
    for path, text in FILES.items():
        os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
        with open(f"{root}/{path}", "w", newline="") as f:
            f.write(text)
    return root


def _profiles(folder):
    return {os.path.join(at, f): os.stat(os.path.join(at, f)).st_mtime_ns
            for at, _, files in os.walk(folder) for f in files if f.startswith("analysis_")}


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_profiles_are_kept_and_read_back(spark, folder):
    before = _profiles(folder)
    got = jobs.profile_folder(spark, folder)
    rows = {(r.path.split("/", 2)[2], r.field): r for r in got.collect()}
    assert set(rows) == {("01/csv/NDBC_K01001_202101_D1_v00.csv", "wind_speed.1"), ("01/csv/NDBC_K01001_202101_D1_v00.csv", "flag_qc.1"),
                         ("01/csv/NDBC_K01002_202101_D1_v00.csv", "a, b.1"), ("02/csv/NDBC_K01001_202101_D1_v00.csv", "wind_speed.1"),
                         ("03/csv/NDBC_K01009_202103_D1_v00.csv", "old.1")}
    january, february = (rows[f"0{m}/csv/NDBC_K01001_202101_D1_v00.csv", "wind_speed.1"] for m in (1, 2))
    assert (january["min"], january["max"], january.num_values, january.num_nulls, january.month) == (1.5, 2.5, 3, 1, 1)
    assert (february["min"], february["max"], february.num_values, february.month) == (7.0, 9.0, 2, 2)
    assert rows["01/csv/NDBC_K01002_202101_D1_v00.csv", "a, b.1"].min_text == "1,5"
    old = rows["03/csv/NDBC_K01009_202103_D1_v00.csv", "old.1"]
    assert old.min_text == 'say "hi"\nthere' and [tuple(e) for e in old.distrib] == [(None, "z", 0.8), (None, "y", 0.2)]
    after = _profiles(folder)
    # The file without records has an empty profile, so that it isn't read again either.
    assert len(after) == 5 and all(after[path] == time for path, time in before.items())
    assert _rows(jobs.profile_folder(spark, folder)) == _rows(got)
    assert _profiles(folder) == after


def test_a_stopped_run_goes_on(spark, folder, monkeypatch):
    plain = jobs.profile_files
    profiled = []

    def stops(spark, files, lines, out):
        profiled.append({r.path for r in files.collect()})
        if len(profiled) == 2:
            raise KeyboardInterrupt
        return plain(spark, files, lines, out)

    monkeypatch.setattr(jobs, "profile_files", stops)
    with pytest.raises(KeyboardInterrupt):
        jobs.profile_folder(spark, folder, files_at_once=2)
    kept = _profiles(folder)
    assert len(kept) == 3
    got = jobs.profile_folder(spark, folder)
    assert len(profiled) == 3 and not profiled[0] & profiled[2] and len(profiled[0] | profiled[2]) == 4
    assert got.count() == 5
    assert kept.items() <= _profiles(folder).items()


def test_no_such_year_or_files(spark, folder):
    assert jobs.profile_folder(spark, folder, basis_year=1999).count() == 0
    assert jobs.profile_folder(spark, folder, subfolder="none").count() == 0
    assert list_archive(spark, folder, 2021).where(F.col("path").contains("K+1 %41")).count() == 1
    assert read_profile_files(spark, folder, []).count() == 0
