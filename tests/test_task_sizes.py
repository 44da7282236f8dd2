"""What keeps a task small, however many readings there are: where rows are sorted, and what is sent between tasks."""

import re

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tidepool.operators import  readings, series
from tidepool.plans import cleaning, files, profiling
from tidepool.session import fresh_dir
from tidepool.sources.tables import load


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_merging_sorts_no_input_splits(spark, small_root):
    """Deliveries are sorted after they were dealt out by key, not before as well."""
    below = plan_of(readings.current_readings(load(spark, small_root, "readings"))).split("Exchange")[-1]
    assert "Window" not in below and "Sort" not in below


def test_cleaning_reads_the_merged_table_twice(spark, small_root):
    """Once for the facts of each series, its month included, and once for the rows."""
    assert plan_of(cleaning.cleaned(spark, small_root)).count("FileScan") == 2


def test_jobs_over_readings_run_small_tasks(spark, small_root):
    cleaning.infer_field_types(spark, small_root)
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "16MB"


def test_the_shared_clean_table_is_stored_as_it_comes(spark, small_root):
    """Months as folders would have every task sort its rows first."""
    assert "PartitionFilters: []" in plan_of(profiling._stored_clean(spark, small_root))
    assert not any("year=" in f for f in profiling._stored_clean(spark, small_root).inputFiles())


def test_a_short_series_sends_only_its_magnitudes(spark):
    n = 440
    values = np.sin(np.arange(n) / 7)
    rows = pd.DataFrame({"dataset": "d", "field": "f", "n": n, "block": 0, "j": np.arange(n), "filled": values})
    (*_, piece, data), = series._by_columns([rows])
    assert piece == series.FINISHED and len(data) == 8 * (n // 2 + 1)
    assert np.allclose(np.frombuffer(data), np.abs(np.fft.rfft(values)))


def test_series_of_one_length_share_their_preparation(monkeypatch):
    lengths, prepare = [], series._single_block
    monkeypatch.setattr(series, "_single_block", lambda n: lengths.append(n) or prepare(n))
    rows = pd.concat(pd.DataFrame({"dataset": "d", "field": f, "n": n, "block": 0, "j": np.arange(n), "filled": np.arange(n) % 5.0})
                     for f, n in (("a", 70), ("b", 70), ("c", 71)))
    found = [np.frombuffer(data) for *_, data in series._by_columns([rows])]
    assert lengths == [70, 71]
    assert all(np.allclose(m, np.abs(np.fft.rfft(np.arange(n) % 5.0))) for m, n in zip(found, (70, 70, 71)))


def test_observation_files_are_written_from_merged_readings(spark, small_root, monkeypatch):
    monkeypatch.setattr(files.X, "write_observations", lambda current, root: current)
    plan = plan_of(files.write_observations(spark, small_root))
    assert "FileScan" in plan and "Window" not in plan


def test_more_readings_are_dealt_out_to_more_tasks(spark, small_root, monkeypatch):
    monkeypatch.setattr(cleaning, "READINGS_PER_TASK", 50)
    tasks = 1 + load(spark, small_root, "readings").count() // 50
    assert tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert f"hashpartitioning(dataset, field, ts, {tasks})" in re.sub(r"#\d+", "", plan_of(cleaning.current(spark, small_root)))


def test_the_stream_sizes_its_tasks_too(spark, small_root, monkeypatch):
    monkeypatch.setattr(cleaning, "READINGS_PER_TASK", 50)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
    cleaning.stream_current_readings(spark, small_root)
    tasks = 1 + load(spark, small_root, "readings").count() // 50
    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum") == str(tasks)


def test_a_profile_puts_series_in_order_once(spark, small_root):
    """Autocorrelation and spectrum read the same stored rows."""
    plan = plan_of(profiling.profile_stored(profiling._stored_clean(spark, small_root), fresh_dir(spark, "profile")))
    assert "prev_value" in plan and "lag(" not in plan and "row_number" not in plan


def test_a_scan_deals_rows_out_once(spark, small_root):
    """Positions and the summary of each day are made from the same shuffle."""
    clean = profiling._stored_clean(spark, small_root)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(series.interpolate_gaps(clean))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "ReusedExchange" in plan


def test_undated_rows_count_but_are_left_out(spark):
    rows = spark.createDataFrame([("d", "f", None, 1.0), ("d", "f", "2021-01-01", 2.0), ("d", "f", "2021-01-02", 3.0)],
                                 "dataset string, field string, ts string, value double").withColumn("ts", F.col("ts").cast("timestamp"))
    found = series.positional_scan(rows, fill=True).orderBy("pos").collect()
    assert [(r["pos"], r["series_rows"], r["value"], r["prev_value"]) for r in found] == [(2, 3, 2.0, 1.0), (3, 3, 3.0, 2.0)]


def test_the_sampling_interval_deals_out_no_readings(spark, small_root):
    plan = plan_of(series.sampling_interval(profiling._stored_clean(spark, small_root)))
    assert "BroadcastHashJoin" in plan
