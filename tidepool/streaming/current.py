"""Keep the current readings table up to date from the reading feed.

The feed is read as a file stream; each micro-batch is upserted into the
target with the same merge as the batch job. The merge is idempotent, so a
micro-batch replayed after a restart from the checkpoint changes nothing,
and no lateness bound is needed: a row weeks late simply wins or loses by
its delivery order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidepool.sources.current_store import upsert_readings


def start_current_readings_stream(spark: SparkSession, feed: DataFrame, target: str,
                                  checkpoint: str, available_now: bool = True,
                                  processing_time: str | None = None) -> StreamingQuery:
    """Start the upserting stream from the streaming DataFrame ``feed``.

    With ``available_now`` the query processes everything present and stops;
    otherwise it runs every ``processing_time`` (default '1 minute').
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_readings(batch.sparkSession, batch, target)

    writer = feed.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def readings_feed(spark: SparkSession, path_glob: str, schema, max_files_per_trigger: int | None = None
                  ) -> DataFrame:
    """A streaming read of reading files matching ``path_glob``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path_glob)
