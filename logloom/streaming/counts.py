"""Streaming counts by event time. Late events update their window or date, however late they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.functions.times import HOUR, time_bucket, utc_date
from logloom.operators.events import parse_events
from logloom.operators.patterns import with_pattern
from logloom.operators.trends import filter_rows_with_time_and_template
from logloom.settings import DEFAULTS, Settings
from logloom.sources.partitioned import PartitionedTable
from logloom.streaming.merging import PartialAggregateTable, start_merging


def get_pattern_counts_table(spark: SparkSession, path: str) -> PartialAggregateTable:
    schema = "window_start timestamp, service string, pattern string, record_count bigint, event_date date"
    return PartialAggregateTable(
        spark, path, schema, ["event_date"], _sum_pattern_counts
    )


def start_pattern_counts(
    records: DataFrame,
    output: str,
    progress: str,
    interval: str | None = None,
    window: str = "5 minutes",
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Count message patterns per window and service, falling back to arrival time when event time is missing."""

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        events = parse_events(batch, ["ts", "service", "message"], column="payload")
        patterns = with_pattern(events, "message", settings).filter(
            F.col("pattern") != ""
        )
        timestamped = patterns.withColumn("ts", F.coalesce("ts", "arrived_at"))
        agg_inputs = {
            "event_date": utc_date(F.col("window_start")),
            "record_count": F.lit(1),
        }
        return _sum_pattern_counts(
            _with_window_start(timestamped, window, window).withColumns(agg_inputs)
        )

    return get_pattern_counts_table(records.sparkSession, output).start(
        records, aggregate_batch, progress, interval
    )


def get_error_rates_table(spark: SparkSession, path: str) -> PartitionedTable:
    schema = (
        "window_start timestamp, service string, event_count bigint, error_count bigint, error_rate double,"
        " flagged boolean, hour bigint"
    )
    return PartitionedTable(spark, path, schema, ["hour"])


def start_error_rates(
    records: DataFrame,
    output: str,
    progress: str,
    interval: str | None = None,
    min_errors: int = 3,
    min_rate: float = 0.25,
) -> StreamingQuery:
    """Maintain each service's error rate over 15-minute sliding windows, marking high rates as ``flagged``.

    Unflagged windows are stored too, because a late event can set or clear the flag. The table is partitioned
    by hour, so a batch rewrites twelve rows per service for each affected hour.
    """

    def compute_error_rates(counts: DataFrame) -> DataFrame:
        totals = (F.sum(name).alias(name) for name in ("event_count", "error_count"))
        rate = F.col("error_count") / F.col("event_count")
        flagged = (F.col("error_count") >= min_errors) & (rate >= min_rate)
        hour = time_bucket(F.col("window_start"), HOUR).alias("hour")
        windows = counts.groupBy(hour, "window_start", "service").agg(*totals)
        return windows.withColumns({"error_rate": rate, "flagged": flagged})

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        events = parse_events(
            batch, ["ts", "service", "level"], column="payload"
        ).dropna(subset=["ts", "service"])
        agg_inputs = {
            "event_count": F.lit(1),
            "error_count": F.col("level").eqNullSafe("ERROR").cast("int"),
        }
        return compute_error_rates(
            _with_window_start(
                events.withColumns(agg_inputs), "15 minutes", "5 minutes"
            )
        )

    table = get_error_rates_table(records.sparkSession, output)
    return start_merging(
        records, table, progress, interval, aggregate_batch, compute_error_rates
    )


def read_flagged_windows(spark: SparkSession, output: str) -> DataFrame:
    return (
        get_error_rates_table(spark, output)
        .read()
        .filter("flagged")
        .drop("flagged", "hour")
    )


def get_daily_counts_table(spark: SparkSession, path: str) -> PartitionedTable:
    schema = (
        "event_date date, template_id string, service string, line_count bigint, first_ts timestamp,"
        " last_ts timestamp, last_run_at timestamp"
    )
    return PartitionedTable(spark, path, schema, ["event_date"])


def start_daily_counts(
    rows: DataFrame, output: str, progress: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update counts per date, template and service from a stream of structured log rows."""

    def merge_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("event_date", "template_id", "service").agg(
            F.sum("line_count").alias("line_count"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.max("last_run_at").alias("last_run_at"),
        )

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        ts = F.col("ts")
        agg_inputs = {
            "event_date": utc_date(ts),
            "line_count": F.lit(1),
            "first_ts": ts,
            "last_ts": ts,
        }
        return merge_counts(
            filter_rows_with_time_and_template(batch)
            .withColumns(agg_inputs)
            .withColumnRenamed("run_at", "last_run_at")
        )

    table = get_daily_counts_table(rows.sparkSession, output)
    return start_merging(rows, table, progress, interval, aggregate_batch, merge_counts)


def _sum_pattern_counts(counts: DataFrame) -> DataFrame:
    keys = ["event_date", "window_start", "service", "pattern"]
    return counts.groupBy(*keys).agg(F.sum("record_count").alias("record_count"))


def _with_window_start(
    events: DataFrame, window_duration: str, slide_duration: str
) -> DataFrame:
    return events.withColumn(
        "window_start", F.window("ts", window_duration, slide_duration)["start"]
    )
