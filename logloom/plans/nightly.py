"""Nightly pipeline that turns new log files into structured rows, statistics and triage labels."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from logloom.operators.enrichment.calls import Caller
from logloom.plans.statistics import run_daily_stats
from logloom.plans.structured_rows import load_new_files, read_rows_for_statistics
from logloom.plans.triage import run_triage
from logloom.settings import DEFAULTS, Settings


def run_nightly_pipeline(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    state_root: str,
    day: date,
    caller: Caller,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally load new files, then write and return the labelled statistics for ``day``.

    The output folder contains ``processed_rows``, ``template_stats`` and ``interesting``. A template keeps its
    counts and first-seen time when it is generalized. Only one week of the log table is read. Reruns are idempotent,
    even after an interruption: no line is counted twice, and no label is lost or requested from the model again.
    """
    rows_path = f"{output_root}/processed_rows"
    stats_path = f"{output_root}/template_stats"
    run_at = datetime.combine(day + timedelta(days=1), time(), UTC)
    load_new_files(spark, input_root, rows_path, run_at, settings, state_root)
    daily_stats = run_daily_stats(
        read_rows_for_statistics(spark, rows_path, day, state_root), stats_path, day
    )
    return daily_stats.join(
        run_triage(spark, stats_path, output_root, day, caller),
        ["date", "template_id"],
        "left",
    )
