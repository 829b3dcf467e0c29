"""Maintain the ``template_stats`` table with daily loads, backfills and merges of late-arriving rows."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.times import end_of_day
from logloom.operators.core.joins import null_safe_join
from logloom.operators.statistics import (
    STATS_COLUMNS,
    daily_counts,
    daily_counts_in,
    stats_of_day,
    trailing_stats,
)
from logloom.session import materialize, materialize_with_metrics
from logloom.sources.partitioned import PartitionedTable
from logloom.sources.tables import empty_table

TABLE_NAME = "template_stats"

_SCHEMA = (
    "date string, template_id string, service string, template_text string, cnt_24h bigint, cnt_7d bigint,"
    " rarity double, first_seen timestamp, last_seen timestamp"
)
_CHANGES_SCHEMA = (
    "date string, template_id string, service string, change string, cnt_24h bigint, cnt_7d bigint,"
    " cnt_7d_before bigint"
)
_KEY = STATS_COLUMNS[:3]
_VALUES = STATS_COLUMNS[3:]


def get_stats_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, _SCHEMA, ["date"])


def run_daily_stats(rows: DataFrame, path: str, day: date) -> DataFrame:
    """Write and return the statistics for ``day``, overwriting only that partition."""
    table = get_stats_table(rows.sparkSession, path)
    table.replace_partition(day.isoformat(), stats_of_day(rows, day))
    table.register(TABLE_NAME)
    return table.read().filter(F.col("date") == day.isoformat())


def backfill_stats(rows: DataFrame, path: str, end_date: date) -> DataFrame:
    """Backfill statistics through ``end_date`` in a single pass over the rows, and return the table."""
    table = get_stats_table(rows.sparkSession, path)
    table.replace_partitions(trailing_stats(daily_counts(rows), end_date))
    table.register(TABLE_NAME)
    return table.read()


def merge_late_rows(
    rows: DataFrame, path: str, run_at: datetime, stored_end_date: date, end_date: date
) -> DataFrame:
    """Merge the run at ``run_at`` into a table that covers earlier runs through ``stored_end_date``.

    Only that run's rows and rows dated after ``stored_end_date`` are read from the log table; history comes from
    the stored statistics. Dates before the earliest of those rows are not recomputed, and unchanged partitions
    are not rewritten. Returns the rows that were inserted or whose ``cnt_7d`` changed, or an empty DataFrame if
    the run was already merged.
    """
    table = get_stats_table(rows.sparkSession, path)
    step_id = f"run-{run_at.astimezone(UTC):%Y%m%dT%H%M%S%f}"
    if table.has_merged(step_id):
        return empty_table(rows.sparkSession, _CHANGES_SCHEMA)

    is_newly_in_range = (F.col("run_at") < run_at) & (
        F.col("ts") >= end_of_day(stored_end_date)
    )
    new_counts = daily_counts(
        rows.filter((F.col("run_at") == run_at) | is_newly_in_range)
    )
    start_date = F.greatest(
        F.least(F.min("day"), F.lit(end_date)).cast("string"),
        F.lit(date.min.isoformat()),
    )
    new_counts, metrics = materialize_with_metrics(new_counts, since=start_date)
    history = daily_counts_in(table.read()).unionByName(new_counts)
    merged = trailing_stats(history, end_date, date.fromisoformat(metrics["since"]))
    stored = table.read().filter(F.col("date") >= metrics["since"])
    comparison = materialize(
        null_safe_join(
            merged,
            stored.select(*_KEY, F.struct(*_VALUES).alias("before")),
            _KEY,
            "left",
        )
    )
    changed_dates = (
        comparison.filter(~F.struct(*_VALUES).eqNullSafe(F.col("before")))
        .select("date")
        .distinct()
    )
    table.merge_once(
        step_id, lambda: comparison.join(changed_dates, "date", "left_semi")
    )
    table.register(TABLE_NAME)

    previous_count = F.col("before.cnt_7d")
    change_type = (
        F.when(previous_count.isNull(), "inserted").otherwise("updated").alias("change")
    )
    changed_rows = comparison.filter(~F.col("cnt_7d").eqNullSafe(previous_count))
    return changed_rows.select(
        *_KEY, change_type, "cnt_24h", "cnt_7d", previous_count.alias("cnt_7d_before")
    )
