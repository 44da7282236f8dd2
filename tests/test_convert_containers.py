"""Containers written as observation files: every byte of small made-up ones, and stored ones against their flattened cells."""

import os
import tempfile
from collections import defaultdict

from pyspark.sql import functions as F

from tidepool.operators.catalog import flatten_nested
from tidepool.plans import files
from tidepool.sources.tables import load

SCHEMA = ("dataset string, path string, time array<long>, root array<struct<name:string,values:array<string>>>, "
          "payloads array<struct<name:string,sensors:array<struct<name:string,variables:array<struct<name:string,values:array<string>>>>>>>")


def test_stored_containers(spark, small_root):
    """Files hold the returned lines, which hold the flattened cells."""
    folder = tempfile.mkdtemp(prefix="tidepool-convert-")
    lines = files.convert_containers(spark, small_root, folder)
    by_path = defaultdict(list)
    for r in lines.orderBy("path", "line_no").collect():
        by_path[r.path].append(r.line)
    containers = load(spark, small_root, "containers")
    assert len(by_path) == containers.count()
    for path, own in by_path.items():
        with open(os.path.join(folder, path), newline="") as f:
            assert f.read() == "".join(line + "\n" for line in own)
    cells = defaultdict(dict)
    for r in flatten_nested(containers).select("dataset", "field_pos", "field", F.unix_seconds("ts").alias("t"), "raw").collect():
        cells[r.dataset][r.t, r.field_pos] = (r.field, r.raw)
    for path, (header, *records) in by_path.items():
        own = cells[path.rsplit("/", 1)[1].removesuffix(".csv")]
        names = header.split(",")
        for record in records:
            t, *values = record.split(",")
            assert len(values) == len(names) - 1
            assert all(own[int(t), i] == (names[i], v or None) for i, v in enumerate(values, 1))
        assert len(own) == len(records) * (len(names) - 1)
