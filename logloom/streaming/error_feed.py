"""Maintain a continuously updated table of recent error events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.operators.events import parse_events
from logloom.sources.snapshots import SnapshotStore
from logloom.sources.streams import start_batches

# A sentinel row with a null record_id stores the latest arrival time of any record, which is used to expire errors.
_SCHEMA = "record_id bigint, arrived_at timestamp, ts timestamp, service string, request_id string, message string"


def start_error_feed(
    records: DataFrame,
    output: str,
    progress: str,
    interval: str | None = None,
    hours: int = 6,
) -> StreamingQuery:
    """Retain errors that arrived less than ``hours`` before the latest record, saving a new snapshot per batch."""
    snapshots = SnapshotStore(records.sparkSession, output, _SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        fields = ["ts", "service", "request_id", "message"]
        errors = parse_events(batch, ["level", *fields], column="payload").filter(
            F.col("level") == "ERROR"
        )
        entries = errors.select("record_id", "arrived_at", *fields)
        arrivals = batch.select("arrived_at")
        if (previous_snapshot := snapshots.latest(before=batch_id)) is not None:
            entries = entries.union(previous_snapshot.dropna(subset="record_id"))
            arrivals = arrivals.union(previous_snapshot.select("arrived_at"))
        latest_arrival = arrivals.agg(F.max("arrived_at").alias("arrived_at"))
        unexpired = entries.filter(
            F.col("arrived_at")
            > latest_arrival.scalar() - F.make_dt_interval(hours=F.lit(hours))
        )
        snapshots.save(
            batch_id, unexpired.unionByName(latest_arrival, allowMissingColumns=True)
        )

    return start_batches(records, process_batch, progress, interval)


def read_error_feed(spark: SparkSession, output: str) -> DataFrame:
    return SnapshotStore(spark, output, _SCHEMA).read().dropna(subset="record_id")
