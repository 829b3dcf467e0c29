"""Temporal error analysis: burst detection and co-occurrence."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    time_bucket,
)
from logloom.operators.core.joins import null_safe_join, salted_join
from logloom.operators.trends import filter_rows_with_time_and_template
from logloom.session import materialize, materialize_counted

_PAIRS_PER_TILE = 1_000_000


def assign_episode_ids(
    intervals: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Sessionize intervals (``started_at`` to ``ended_at``) per key: those within the gap share an ``episode`` ID.

    Pre-aggregate events to one interval per ``gap_seconds`` time bucket. Events in a bucket always share an episode,
    and the window then reads at most one row per key and bucket, regardless of the event count.
    """
    window = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_episode = (
        micros_between(max_previous_end, F.col("started_at"))
        > gap_seconds * MICROS_PER_SECOND
    )
    return intervals.withColumn("episode", is_new_episode).withColumn(
        "episode", F.count_if("episode").over(window)
    )


def error_bursts(
    df: DataFrame, gap_seconds: int = 300, min_lines: int = 3
) -> DataFrame:
    """Find bursts of the same error template, across all services, with no gap longer than ``gap_seconds``."""
    time_bounds = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
    bucket_stats = materialize(
        _filter_errors(df)
        .groupBy(
            "template_id",
            time_bucket(F.col("ts"), gap_seconds).alias("slot"),
            "service",
        )
        .agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            F.count("*").alias("lines"),
        )
    )
    bucket_episodes = assign_episode_ids(
        bucket_stats.groupBy("template_id", "slot").agg(*time_bounds),
        ["template_id"],
        gap_seconds,
    )
    return (
        bucket_stats.join(
            bucket_episodes.drop("started_at", "ended_at"), ["template_id", "slot"]
        )
        .groupBy("template_id", "episode")
        .agg(
            *time_bounds,
            F.sum("lines").alias("line_count"),
            F.count_distinct("service").alias("service_count"),
        )
        .filter(F.col("line_count") >= min_lines)
        .drop("episode")
    )


def cooccurring_errors(df: DataFrame, min_lift: float = 2.0) -> DataFrame:
    """Find pairs of error templates that co-occur in at least two minutes, with a lift of at least ``min_lift``.

    Templates are pruned before the self-join if they are active in fewer than two minutes, or in too many to reach
    ``min_lift``. Each template's *peak*, its minute with the most active templates, is also left out of the join,
    since a qualifying pair must co-occur in another minute too; peaks are looked up afterwards. An outage that
    triggers every template at once therefore costs only one row per template.
    """
    active_minutes = materialize(
        _filter_errors(df)
        .select("template_id", time_bucket(F.col("ts"), MINUTE).alias("minute"))
        .distinct()
    )
    templates_per_minute, total_minutes = materialize_counted(
        active_minutes.groupBy("minute").agg(F.count("*").alias("crowd"))
    )
    occurrences = null_safe_join(active_minutes, templates_per_minute, ["minute"])
    candidates = materialize(
        occurrences.groupBy("template_id")
        .agg(
            F.count("*").alias("minutes"),
            F.max(F.struct("crowd", "minute")).alias("peak"),
        )
        .filter(
            (F.col("minutes") >= 2) & (F.col("minutes") * min_lift <= total_minutes)
        )
    )
    off_peak = null_safe_join(occurrences, candidates, ["template_id"]).filter(
        F.col("minute") != F.col("peak.minute")
    )
    num_salts = F.ceil(F.col("crowd") * F.col("crowd") / _PAIRS_PER_TILE).alias("tiles")
    join_input = materialize(off_peak.select("minute", num_salts, "template_id"))
    left, right = (
        join_input.withColumnRenamed("template_id", f"template_{side}") for side in "ab"
    )
    pairs = (
        salted_join(left, right, "minute", F.col("tiles"), F.col("template_a"))
        .filter(F.col("template_a") < F.col("template_b"))
        .groupBy("template_a", "template_b")
        .agg(F.count("*").alias("off_peak"))
    )
    for side in "ab":
        side_stats = candidates.toDF(
            f"template_{side}", f"minutes_{side}", f"peak_{side}"
        )
        pairs = null_safe_join(pairs, side_stats, [f"template_{side}"])

    # No template is active in a minute that ranks above its own peak, so only the lower peak can be shared.
    join_keys = {
        "minute": F.least("peak_a", "peak_b")["minute"],
        "template_id": F.when(
            F.col("peak_a") < F.col("peak_b"), F.col("template_b")
        ).otherwise(F.col("template_a")),
    }
    joined = null_safe_join(
        pairs.withColumns(join_keys),
        active_minutes.withColumn("at_peak", F.lit(1)),
        list(join_keys),
        "left",
    )
    shared_minutes = F.col("off_peak") + F.coalesce("at_peak", F.lit(0))
    lift = shared_minutes * total_minutes / (F.col("minutes_a") * F.col("minutes_b"))
    return joined.filter((shared_minutes >= 2) & (lift >= min_lift)).select(
        "template_a",
        "template_b",
        shared_minutes.alias("minutes_together"),
        lift.alias("lift"),
    )


def _filter_errors(df: DataFrame) -> DataFrame:
    return filter_rows_with_time_and_template(df).filter(F.col("level") == "ERROR")
