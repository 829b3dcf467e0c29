"""Streaming file sources and helpers for running micro-batch jobs.

The streaming jobs accept any streaming DataFrame with the expected columns, so a message queue can replace
the file source.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logloom.sources.tables import SCHEMAS


def read_stream(
    spark: SparkSession, path: str, table: str = "stream_records", **options: str | int
) -> DataFrame:
    """Stream Parquet files recursively from ``path``, using the schema of ``table``.

    ``options`` are passed to the file source; use ``maxBytesPerTrigger`` to limit the micro-batch size.
    """
    return (
        spark.readStream.schema(SCHEMAS[table])
        .options(recursiveFileLookup=True, **options)
        .parquet(path)
    )


def start_batches(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch, triggered every ``interval`` or with ``availableNow`` if it is None.

    After a restart, Spark replays the last uncommitted batch with the same rows and batch ID.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir)
    return writer.foreachBatch(process_batch).trigger(**trigger).start()


def get_batch_step_name(batch: DataFrame, batch_id: int) -> str:
    """Return a micro-batch name that is stable across restarts and unique among queries writing to the same sink."""
    return f"{batch.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id:012d}"
