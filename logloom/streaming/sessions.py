"""Sessionize a stream of out-of-order events by request ID."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.functions.times import time_bucket, utc_date
from logloom.operators.episodes import assign_episode_ids
from logloom.operators.events import parse_events
from logloom.streaming.merging import PartialAggregateTable

GAP_SECONDS = 300

_SCHEMA = (
    "request_id string, started_at timestamp, ended_at timestamp, event_count bigint, error_count bigint,"
    " last_event struct<ts timestamp, record_id bigint, is_error boolean>, event_date date"
)


def start_request_sessions(
    records: DataFrame, output: str, progress: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that maintains sessions per request.

    Each micro-batch appends partial sessions without rewriting existing data. Partial sessions are merged
    on read, so a late event can extend a session or merge two sessions.
    """

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        parsed_df = parse_events(
            batch_df, ["ts", "level", "request_id"], column="payload"
        )
        events_df = parsed_df.dropna(subset=["ts", "request_id"])
        ts = F.col("ts")
        is_error = F.col("level").eqNullSafe("ERROR")
        event_columns = {
            "event_date": utc_date(ts),
            "started_at": ts,
            "ended_at": ts,
            "event_count": F.lit(1),
            "error_count": is_error.cast("int"),
            "last_event": F.struct(ts, "record_id", is_error.alias("is_error")),
        }
        bucket = time_bucket(ts, GAP_SECONDS).alias("slot")
        return (
            events_df.withColumns(event_columns)
            .groupBy("event_date", "request_id", bucket)
            .agg(*_totals())
            .drop("slot")
        )

    return _get_partial_sessions_table(records.sparkSession, output).start(
        records, aggregate_batch, progress, interval
    )


def read_sessions(spark: SparkSession, output: str) -> DataFrame:
    """Read the merged sessions and add an ``outcome`` column: ok, failed or recovered."""
    sessions_df = _get_partial_sessions_table(spark, output).read().drop("event_date")
    ends_with_error = F.col("last_event.is_error")
    outcome = (
        F.when(F.col("error_count") == 0, "ok")
        .when(ends_with_error, "failed")
        .otherwise("recovered")
    )
    return sessions_df.withColumn("outcome", outcome).drop("last_event")


def _totals() -> list[Column]:
    aggregations = {
        "started_at": F.min,
        "ended_at": F.max,
        "event_count": F.sum,
        "error_count": F.sum,
        "last_event": F.max,
    }
    return [agg_func(name).alias(name) for name, agg_func in aggregations.items()]


def _get_partial_sessions_table(
    spark: SparkSession, output: str
) -> PartialAggregateTable:
    return PartialAggregateTable(
        spark, output, _SCHEMA, ["event_date"], _merge_sessions
    )


def _merge_sessions(spans: DataFrame) -> DataFrame:
    sessions_df = (
        assign_episode_ids(spans, ["request_id"], GAP_SECONDS)
        .groupBy("request_id", "episode")
        .agg(*_totals())
    )
    return sessions_df.withColumn("event_date", utc_date(F.col("started_at")))
