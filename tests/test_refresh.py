"""Refreshing stored profiles: which datasets are due, what is replaced, and a second run."""

import tempfile
from collections import defaultdict
from datetime import datetime

from pyspark.sql import functions as F

from tidepool.operators.readings import changed_datasets
from tidepool.plans.refresh import refresh_profiles
from tidepool.sources.tables import load

SINCE = datetime(2021, 6, 1)


def _changed(rows):
    """Datasets with a reading whose latest delivery differs from the latest one by ``SINCE``."""
    deliveries, found = defaultdict(list), set()
    for r in rows:
        deliveries[r.dataset, r.field, r.ts].append((r.ingested_at, r.batch_id, (r.station, r.field_pos, r.raw)))
    for (dataset, _, _), own in deliveries.items():
        own.sort(key=lambda d: d[:2])
        known = [d[2] for d in own if d[0] <= SINCE]
        if not known or known[-1] != own[-1][2]:
            found.add(dataset)
    return found


def test_only_due_datasets_are_profiled(spark, small_root):
    readings, stored = load(spark, small_root, "readings"), load(spark, small_root, "feed_profiles")
    rows = readings.collect()
    changed = _changed(rows)
    assert {r.dataset for r in changed_datasets(readings, F.lit(SINCE)).collect()} == changed
    first = {}
    for r in rows:
        first[r.dataset] = min(first.get(r.dataset, r.ts), r.ts)
    places = {d: f"archive/{t.year}/{t.month:02d}/analysis/analysis_{d}.csv" for d, t in first.items()}
    before = {r.path for r in stored.select("path").distinct().collect()}
    due = {places[d] for d in first if d in changed or places[d] not in before}
    assert 0 < len(due) and before - due

    folder = tempfile.mkdtemp(prefix="tidepool-refresh-")
    got = refresh_profiles(spark, small_root, str(SINCE), folder).collect()
    assert {r.path for r in got if r.refreshed} == due
    assert {r.path for r in got} == before | due
    assert {r.path for r in got if not r.refreshed} == before - due
    fields = defaultdict(set)
    for r in rows:
        fields[places[r.dataset]].add(r.field)
    lines = defaultdict(list)
    for r in got:
        if r.refreshed:
            lines[r.path].append((r.field_pos, r.field))
    for path, own in lines.items():
        assert {f for _, f in own} == fields[path] and sorted(p for p, _ in own) == list(range(1, len(own) + 1))

    newest = max(r.ingested_at for r in rows)
    again = refresh_profiles(spark, small_root, str(newest), folder).collect()
    assert not any(r.refreshed for r in again)
    assert sorted(map(repr, (tuple(r)[:-1] for r in again))) == sorted(map(repr, (tuple(r)[:-1] for r in got)))
