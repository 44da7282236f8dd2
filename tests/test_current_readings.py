"""Merging deliveries: latest wins, repeats change nothing, any batch order gives the same table."""

import datetime as dt
import glob
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tidepool.operators.readings import current_readings
from tidepool.plans import cleaning
from tidepool.sources import current_store
from tidepool.sources.current_store import read_current, upsert_readings
from tidepool.streaming.current import readings_feed, start_current_readings_stream

SCHEMA = ("station string, dataset string, field string, field_pos int, ts timestamp, raw string, "
          "batch_id long, ingested_at timestamp")
T0 = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)


def _deliveries(spark):
    h = dt.timedelta(hours=1)
    rows = [
        ("S", "D", "a.1", 1, T0, "1", 1, T0 + h),
        ("S", "D", "a.1", 1, T0, "1", 1, T0 + h),                      # exact re-delivery
        ("S", "D", "a.1", 1, T0, "2", 2, T0 + 2 * h),                  # correction
        ("S", "D", "a.1", 1, T0 + h, "3", 3, T0 + 3 * h),
        ("S", "D", "a.1", 1, T0 + h, None, 4, T0 + 3 * h),             # same time, larger batch, NULL raw
        ("S", "D", "b.1", 2, T0 + 40 * 24 * h, "late", 5, T0 + 90 * 24 * h),  # weeks late, next month
        ("S", "D", "b.1", 2, T0 + 40 * 24 * h, "old", 1, T0 + 41 * 24 * h),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_latest_delivery_wins(spark):
    got = [(r["field"], r["raw"]) for r in current_readings(_deliveries(spark)).orderBy("field", "ts").collect()]
    assert got == [("a.1", "2"), ("a.1", None), ("b.1", "late")]


def test_upsert_is_idempotent_and_order_free(spark):
    d = _deliveries(spark)
    one = tempfile.mkdtemp(prefix="tidepool-up-")
    upsert_readings(spark, d, one)
    first = _rows(read_current(spark, one))
    upsert_readings(spark, d, one)
    assert _rows(read_current(spark, one)) == first
    two = tempfile.mkdtemp(prefix="tidepool-up-")
    for b in (5, 4, 3, 2, 1):
        upsert_readings(spark, d.filter(F.col("batch_id") == b), two)
    assert _rows(read_current(spark, two)) == first
    assert _rows(current_readings(d)) == first


def test_stream_survives_restart(spark):
    d = _deliveries(spark)
    src = tempfile.mkdtemp(prefix="tidepool-feed-")
    run = tempfile.mkdtemp(prefix="tidepool-stream-")
    for b in (3, 1):
        d.filter(F.col("batch_id") == b).coalesce(1).write.mode("append").parquet(src)
    q = start_current_readings_stream(spark, readings_feed(spark, src, d.schema, 1), f"{run}/t", f"{run}/c")
    q.awaitTermination()
    for b in (5, 2, 4):
        d.filter(F.col("batch_id") == b).coalesce(1).write.mode("append").parquet(src)
    d.filter(F.col("batch_id") == 1).coalesce(1).write.mode("append").parquet(src)  # a repeated delivery
    q = start_current_readings_stream(spark, readings_feed(spark, src, d.schema, 1), f"{run}/t", f"{run}/c")
    q.awaitTermination()
    assert _rows(read_current(spark, f"{run}/t")) == _rows(current_readings(d))


def test_a_stop_while_a_month_is_replaced_loses_nothing(spark, monkeypatch):
    d = _deliveries(spark)
    target = tempfile.mkdtemp(prefix="tidepool-up-")
    upsert_readings(spark, d.where("batch_id < 3"), target)

    def stop(spark, copy, table):
        shutil.rmtree(f"{table}/ts_month=202101")
        raise KeyboardInterrupt
    with monkeypatch.context() as patch:
        patch.setattr(current_store, "put_in_place", stop)
        with pytest.raises(KeyboardInterrupt):
            upsert_readings(spark, d.where("batch_id = 3"), target)
    assert not glob.glob(f"{target}/ts_month=202101")
    upsert_readings(spark, d.where("batch_id >= 4"), target)
    assert _rows(read_current(spark, target)) == _rows(current_readings(d))
    # Only the copy of the stopped run is left, and it isn't used again.
    assert len(glob.glob(f"{target}/_copies/*/_SUCCESS")) == len(glob.glob(f"{target}/_copies/*.done")) == 1
    upsert_readings(spark, d, target)
    assert _rows(read_current(spark, target)) == _rows(current_readings(d))


def test_jobs_go_on_with_a_given_target(spark, small_root):
    run = tempfile.mkdtemp(prefix="tidepool-up-")
    first = _rows(cleaning.current_readings(spark, small_root, f"{run}/batch"))
    assert _rows(cleaning.current_readings(spark, small_root, f"{run}/batch")) == first
    for _ in range(2):
        got = cleaning.stream_current_readings(spark, small_root, f"{run}/stream", f"{run}/checkpoint")
        assert got.count() == len(first)
