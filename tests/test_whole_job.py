"""Profiling and synthesizing from end to end, and what later runs and long keys cost."""

import re
import tempfile

from pyspark.sql import functions as F

from tidepool.operators import stats
from tidepool.plans import cleaning, jobs, profiling
from tidepool.session import fresh_dir
from tidepool.sources.profile_text import parse_distribution
from tidepool.sources.tables import store


def test_a_second_run_profiles_nothing(spark, small_root, monkeypatch):
    folder = tempfile.mkdtemp(prefix="tidepool-kept-")
    plain, calls = jobs.profile_files, []
    monkeypatch.setattr(jobs, "profile_files", lambda *args: calls.append(args) or plain(*args))

    def files(result):
        found = {}
        for r in result.collect():
            with open(r["path"]) as f:
                lines = f.read().splitlines()
            assert len(lines) == r["n_rows"] + 1 and all(line.count(",") >= r["n_fields"] for line in lines)
            found[r["path"].split("/synthetic/")[1]] = lines
        return found
    first = files(jobs.profile_and_synthesize(spark, small_root, folder))
    assert len(calls) == 1 and first
    assert files(jobs.profile_and_synthesize(spark, small_root, folder)) == first
    assert len(calls) == 1


def test_values_are_counted_once(spark, small_root):
    """The four statistics read the stored counts, and the feed is merged before anything reads it."""
    clean = store(cleaning.cleaned(spark, small_root), fresh_dir(spark, "clean"))
    plan = profiling.profile_stored(clean, fresh_dir(spark, "profile"))._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"FileScan parquet \[[^\]]*cnt#", plan)) >= 3
    assert not re.search(r"HashAggregate\(keys=\[dataset[^\]]*value[^\]]*text", plan)
    merged = cleaning.cleaned(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" in merged and "row_number" not in merged and "lag(" not in merged


def test_values_of_a_month_spread_over_buckets(spark):
    rows = spark.range(0, 4464).select(F.lit("d").alias("dataset"), F.lit("time.1").alias("field"),
                                       (1_600_000_000 + 600 * F.col("id")).cast("double").alias("value"), F.lit(1).alias("cnt"))
    extreme = rows.unionByName(rows.limit(1).withColumn("value", F.lit(1e30)))
    buckets = stats.value_buckets(extreme).groupBy("_bk").count()
    assert buckets.count() > 500 and buckets.agg(F.max("count")).first()[0] < 100
    assert stats.median_of_counts(rows).first()["median"] == 1_600_000_000 + 600 * 2231.5
    same = rows.withColumn("value", F.lit(7.0)).limit(3)
    assert stats.median_of_counts(same).first()["median"] == 7.0


def test_a_very_long_distribution_key(spark):
    key = "a\\'b" * 250_000
    text = spark.createDataFrame([("{'" + key + "': 0.5, 'x': 0.25, nan: 0.25}",)], "d string")
    got = text.select(parse_distribution(F.col("d")).alias("d")).first()["d"]
    assert [(e.value, e.prob) for e in got] == [(None, 0.5), (None, 0.25), (None, 0.25)]
    assert got[0].text == "a'b" * 250_000 and got[1].text == "x" and got[2].text is None
