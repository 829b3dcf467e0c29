"""Monitor streaming events for messages that match no known template or match a critical one."""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.functions.times import MICROS_PER_SECOND, utc_date
from logloom.operators.core.groups import map_sorted_groups
from logloom.operators.events import parse_events
from logloom.operators.mining.matching import TemplateMatcher
from logloom.operators.patterns import with_pattern
from logloom.settings import DEFAULTS, Settings
from logloom.sources.partitioned import PartitionedTable
from logloom.sources.streams import start_batches
from logloom.streaming.merging import start_merging


def start_unknown_messages(
    records: DataFrame,
    known: DataFrame,
    output: str,
    progress: str,
    interval: str | None = None,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Store patterns that match no ``template`` in ``known``, marking each first occurrence as ``announced``.

    First occurrences have their own partition, so a batch reads only one row per previously seen pattern.
    """
    matcher = TemplateMatcher(known.select("template").distinct(), settings=settings)
    table = _get_occurrences_table(records.sparkSession, output)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        patterns = (
            _extract_event_patterns(batch, settings)
            .groupBy("pattern")
            .agg(
                F.count("*").alias("record_count"),
                F.min(F.struct("arrived_at", "record_id", "service")).alias("first"),
            )
        )
        unmatched = matcher.match(patterns).filter(F.col("template").isNull())
        seen = (
            table.read()
            .filter(_is_announcement() & (F.col("batch") < batch_id))
            .select("pattern", "batch")
        )
        partition_cols = {
            "kind": F.when(F.col("batch").isNull(), "announced").otherwise("repeated"),
            "batch": F.lit(batch_id),
        }
        table.replace_partitions(
            unmatched.join(seen, "pattern", "left").withColumns(partition_cols)
        )

    return start_batches(records, process_batch, progress, interval)


def read_announcements(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per unknown pattern, with the ``batch`` and record in which it was first seen."""
    return (
        _get_occurrences_table(spark, output)
        .read()
        .filter(_is_announcement())
        .select("batch", "pattern", "first.*")
    )


def read_unknown_messages(spark: SparkSession, output: str) -> DataFrame:
    """Return the total record count and the earliest record for each unknown pattern."""
    first_cols = (
        F.min("first")[name].alias(f"first_{name}")
        for name in ("record_id", "arrived_at", "service")
    )
    occurrences = _get_occurrences_table(spark, output).read()
    return occurrences.groupBy("pattern").agg(
        F.sum("record_count").alias("record_count"), *first_cols
    )


def get_alerts_table(spark: SparkSession, path: str) -> PartitionedTable:
    schema = "record_id bigint, service string, raised_at timestamp, hit_count bigint, raised_on date"
    return PartitionedTable(spark, path, schema, ["raised_on"])


def start_critical_alerts(
    records: DataFrame,
    verdicts: DataFrame,
    output: str,
    progress: str,
    interval: str | None = None,
    quiet_seconds: int = 900,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Raise an alert when an event matches a CRITICAL template, throttled per service.

    Further hits within ``quiet_seconds`` are added to the open alert. Batches must be in arrival order. A stored
    alert is treated as a single hit at ``raised_at``, weighted by ``hit_count``, so the table is the only state.
    """
    matcher = TemplateMatcher(
        verdicts.filter(F.col("level") == "CRITICAL").select("template"),
        settings=settings,
    )

    def count_hits(batch: DataFrame) -> DataFrame:
        hits = matcher.match(_extract_event_patterns(batch, settings)).filter(
            F.col("template").isNotNull()
        )
        return hits.groupBy("service", F.col("arrived_at").alias("raised_at")).agg(
            F.min("record_id").alias("record_id"), F.count("*").alias("hit_count")
        )

    def get_open_alert_dates(hits: DataFrame) -> DataFrame:
        earliest = F.col("raised_at") - F.make_dt_interval(secs=F.lit(quiet_seconds))
        return hits.select(
            F.explode(
                F.sequence(utc_date(earliest), utc_date(F.col("raised_at")))
            ).alias("raised_on")
        )

    table = get_alerts_table(records.sparkSession, output)
    throttle = partial(_throttle_alerts, quiet_seconds=quiet_seconds)
    return start_merging(
        records, table, progress, interval, count_hits, throttle, get_open_alert_dates
    )


def _throttle_alerts(hits: DataFrame, quiet_seconds: int) -> DataFrame:
    """Merge each service's hits into alerts in timestamp order, since each alert determines when the next can start."""

    def generate_alerts(sorted_hits: Iterator[tuple]) -> Iterator[tuple]:
        alert = list(next(sorted_hits))
        for hit in sorted_hits:
            if hit[0] - alert[0] < quiet_seconds * MICROS_PER_SECOND:
                alert[1] += hit[1]
            else:
                yield alert
                alert = list(hit)
        yield alert

    hit_counts = hits.select(
        F.unix_micros("raised_at").alias("micros"), "hit_count", "service", "record_id"
    )
    alerts = map_sorted_groups(
        hit_counts,
        ["service"],
        ["micros", "record_id"],
        generate_alerts,
        hit_counts.schema,
    )
    raised_at = F.timestamp_micros("micros")
    return alerts.withColumns(
        {"raised_at": raised_at, "raised_on": utc_date(raised_at)}
    )


def _extract_event_patterns(batch: DataFrame, settings: Settings) -> DataFrame:
    events = parse_events(batch, ["service", "message"], column="payload").filter(
        "is_event"
    )
    patterns = with_pattern(events, "message", settings).filter(F.col("pattern") != "")
    return patterns.select("record_id", "arrived_at", "service", "pattern")


def _is_announcement() -> Column:
    return F.col("kind") == "announced"


def _get_occurrences_table(spark: SparkSession, path: str) -> PartitionedTable:
    schema = (
        "pattern string, record_count bigint, first struct<arrived_at timestamp, record_id bigint, service string>,"
        " kind string, batch bigint"
    )
    return PartitionedTable(spark, path, schema, ["kind", "batch"])
