"""Flags beside measurements, agreement of sensors, late deliveries and profile drift, each against a plain loop."""

import math
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from tidepool.operators import readings, stats
from tidepool.plans.cleaning import cleaned
from tidepool.sources.profile_text import read_profile
from tidepool.sources.tables import load, store


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark):
    from conftest import data_root
    from tidepool.session import fresh_dir

    root = f"{data_root()}/{request.param}"
    clean = store(cleaned(spark, root), fresh_dir(spark, "quality"))
    return root, clean, clean.collect()


def _flag(r):
    if r is None:
        return None
    if r.value is not None:
        return str(int(r.value)) if r.value == int(r.value) else str(r.value)
    return r.text[2:-1] if r.text and r.text.startswith("b'") and r.text.endswith("'") and len(r.text) > 2 else r.text


def test_late_deliveries(spark, tables):
    root = tables[0]
    feed = load(spark, root, "readings")
    groups, late_hours = defaultdict(lambda: [0, 0, 0, []]), 24
    deliveries = defaultdict(set)
    for r in feed.collect():
        deliveries[r.dataset, r.field, r.ts].add((r.ingested_at, r.batch_id, r.raw, r.station))
    for (_, _, ts), found in deliveries.items():
        before = None
        for i, (at, _, raw, station) in enumerate(sorted(found, key=lambda d: d[:2])):
            group, delay = groups[station, ts.year, ts.month], (at - ts) / timedelta(hours=1)
            if i == 0:
                group[0] += 1
                if delay > late_hours:
                    group[1] += 1
                    group[3].append(delay)
            elif raw != before:
                group[2] += 1
                group[3].append(delay)
            before = raw
    shuffled = feed.repartition(5, "raw")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in readings.late_delivery_summary(shuffled).collect()}
    assert got.keys() == groups.keys()
    for key, (n, late, corrected, delays) in groups.items():
        delays.sort()
        p95 = delays[-(-95 * len(delays) // 100) - 1] if delays else None
        assert got[key] == pytest.approx((n, late, corrected, p95, delays[-1] if delays else None))


def test_profile_drift(spark, tables):
    root, clean, rows = tables
    stored = read_profile(load(spark, root, "feed_profiles"), "path")
    calendar = {r.dataset: (r.year, r.month) for r in rows}
    values = defaultdict(list)
    for r in rows:
        values[r.dataset, r.field].append(r)
    before = {}
    for r in sorted(stored.collect(), key=lambda r: r.field_pos):
        if r.dataset in calendar and r.path == "archive/{}/{:02d}/analysis/analysis_{}.csv".format(*calendar[r.dataset], r.dataset):
            before.setdefault((r.dataset, r.field), r)
    compared = {d for d, _ in before}
    got = {(r.dataset, r.field): r for r in stats.profile_drift(clean, stored).collect()}
    assert got.keys() == before.keys() | {k for k in values if k[0] in compared} and got
    for key, r in got.items():
        own, old = values.get(key), before.get(key)
        numbers = [v.value for v in own or () if v.value is not None]
        mean = np.mean(numbers) if numbers else None
        share = sum(v.value is None and v.text is None for v in own) / len(own) if own else None
        assert r["mean"] == (mean if mean is None else pytest.approx(mean, rel=1e-9)) and r.null_share == share
        assert r.stored_mean == (old and old["mean"]) and r.stored_stddev == (old and old.stddev)
        assert (r.mean_diff is None) == (r["mean"] is None or r.stored_mean is None)
        assert r.mean_diff is None or r.mean_diff == r["mean"] - r.stored_mean
