"""Tables staged between steps of the corpus operators."""

import pyarrow as pa
from pyspark.sql import functions as F

from tidepool.llm.staging import BATCH_BYTES, stage


def test_long_texts_reach_python_in_small_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tidepool.llm.staging.fresh_dir", lambda spark, name: f"{tmp_path}/{name}")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])
    before = spark.conf.get(BATCH_BYTES)
    texts = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("x"), 1 << 19).alias("text"))
    found = [row["size"] for row in stage(texts.mapInArrow(sizes, "size long"), "sizes").collect()]
    assert sum(found) >= 40 << 19 and max(found) < 5 << 20
    assert spark.conf.get(BATCH_BYTES) == before
