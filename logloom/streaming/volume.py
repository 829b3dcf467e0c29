"""Track ingestion volume per sender and landing interval, for buffer sizing and spike detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.functions.times import utc_date
from logloom.streaming.landing import BUFFER_INTERVAL, get_rejection_reason
from logloom.streaming.merging import PartialAggregateTable

_METRIC_COLUMNS = ("record_count", "payload_bytes", "failed_count")


def get_volume_table(spark: SparkSession, path: str) -> PartialAggregateTable:
    schema = (
        "window_start timestamp, sender string, record_count bigint, payload_bytes bigint, failed_count bigint,"
        " arrival_date date"
    )
    return PartialAggregateTable(
        spark, path, schema, ["arrival_date"], _sum_volume_metrics
    )


def start_arrival_volume(
    records: DataFrame, output: str, progress: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that counts records, bytes and failures per sender and arrival window.

    Backlogged records are counted regardless of how late they are.
    """

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        record_columns = {
            "arrival_date": utc_date(F.col("arrived_at")),
            "window_start": F.window("arrived_at", BUFFER_INTERVAL)["start"],
            "record_count": F.lit(1),
            "payload_bytes": F.coalesce(F.octet_length("payload"), F.lit(0)),
            "failed_count": get_rejection_reason(F.col("payload"))
            .isNotNull()
            .cast("int"),
        }
        return _sum_volume_metrics(batch_df.withColumns(record_columns))

    return get_volume_table(records.sparkSession, output).start(
        records, aggregate_batch, progress, interval
    )


def _sum_volume_metrics(counts: DataFrame) -> DataFrame:
    grouped = counts.groupBy("arrival_date", "window_start", "sender")
    return grouped.agg(*(F.sum(name).alias(name) for name in _METRIC_COLUMNS))
