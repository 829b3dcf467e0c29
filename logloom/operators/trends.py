"""Detect new, rare, frequent and spiking templates in the structured log table."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.times import (
    HOUR,
    end_of_day,
    in_trailing_days,
    time_bucket_start,
    time_bucket,
    utc_date,
)
from logloom.operators.core.joins import null_safe_join, sized_for_join
from logloom.operators.core.ordering import top_per_group
from logloom.operators.statistics import WEEK
from logloom.session import materialize


def filter_rows_with_time_and_template(rows: DataFrame) -> DataFrame:
    """Keep rows with a non-null timestamp and template ID."""
    return rows.filter(F.col("ts").isNotNull() & F.col("template_id").isNotNull())


def detect_template_novelty(
    rows: DataFrame, day: date, min_active_days: int = 5
) -> DataFrame:
    """Flag templates as *new*, *returned* or *silent* on ``day``.

    New templates first appear on ``day``. Returned templates reappear after a week of inactivity. Silent templates
    are absent on ``day`` but were active on at least ``min_active_days`` days of the preceding week.
    """
    days_ago = F.date_diff(F.lit(day), utc_date(F.col("ts")))
    history = (
        filter_rows_with_time_and_template(rows)
        .filter(F.col("ts") < end_of_day(day))
        .withColumn(
            "day_bit",
            F.when(days_ago.between(1, WEEK), F.pow(2, days_ago).cast("int")).otherwise(
                0
            ),
        )
        .groupBy("template_id")
        .agg(
            F.count_if(days_ago == 0).alias("cnt_24h"),
            F.bit_count(F.bit_or("day_bit")).alias("recent_days"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
        )
    )
    is_active = F.col("cnt_24h") > 0
    status = (
        F.when(in_trailing_days(F.col("first_seen"), day, 1), "new")
        .when(is_active & (F.col("recent_days") == 0), "returned")
        .when(~is_active & (F.col("recent_days") >= min_active_days), "silent")
    )
    classified = history.select(
        "template_id", status.alias("status"), "cnt_24h", "first_seen", "last_seen"
    )
    return classified.dropna(subset="status")


def find_rarest_templates(rows: DataFrame, day: date, limit: int = 10) -> DataFrame:
    """Return each service's least frequent templates in the week ending on ``day``, with their latest message."""
    week_rows = filter_rows_with_time_and_template(rows).filter(
        in_trailing_days(F.col("ts"), day, WEEK)
    )
    latest_first = F.struct(-F.unix_micros("ts"), F.col("message").isNull(), "message")
    counts = week_rows.groupBy("service", "template_id").agg(
        F.count("*").alias("cnt_7d"),
        F.max("ts").alias("last_seen"),
        F.min(latest_first)["message"].alias("example"),
    )
    ranked = top_per_group(
        counts, ["service"], ["cnt_7d", F.desc("last_seen"), "template_id"], limit
    )
    return ranked.select(
        "service", "place", "template_id", "cnt_7d", "last_seen", "example"
    )


def find_most_frequent_templates(rows: DataFrame, limit: int = 5) -> DataFrame:
    """Return the most frequent templates per service and day, with their message bytes and share of lines."""
    group_keys = ["event_date", "service"]
    counts = materialize(
        filter_rows_with_time_and_template(rows)
        .groupBy(utc_date(F.col("ts")).alias("event_date"), "service", "template_id")
        .agg(
            F.count("*").alias("line_count"),
            F.coalesce(F.sum(F.octet_length("message")), F.lit(0)).alias(
                "message_bytes"
            ),
        )
    )
    totals = counts.groupBy(*group_keys).agg(F.sum("line_count").alias("total"))
    top_templates = null_safe_join(
        top_per_group(counts, group_keys, [F.desc("line_count"), "template_id"], limit),
        totals,
        group_keys,
    )
    share = (F.col("line_count") / F.col("total")).alias("share")
    return top_templates.select(
        *group_keys, "place", "template_id", "line_count", "message_bytes", share
    )


def detect_spikes(
    rows: DataFrame,
    start_time: datetime,
    baseline_hours: int = 168,
    z_threshold: int = 4,
    min_lines: int = 3,
) -> DataFrame:
    """Find hours where a template's count is more than ``z_threshold`` standard deviations above its trailing mean.

    Hourly counts are sparse: empty hours are not stored. The baseline is a difference of two running sums, so the
    cost is linear in a template's active hours. The threshold check uses integer arithmetic so that borderline
    cases are exact.
    """
    hourly_counts = (
        filter_rows_with_time_and_template(rows)
        .groupBy("template_id", time_bucket(F.col("ts"), HOUR).alias("hour"))
        .count()
    )
    count = F.col("count").cast("decimal(14, 0)")
    # Emit three events per hour: evaluate it (0), add it to the baseline an hour later (+1), remove it on expiry (-1).
    offsets_and_signs = [(0, 0), (1, 1), (baseline_hours + 1, -1)]
    window_events = F.array(
        *(
            F.struct((F.col("hour") + offset).alias("at"), F.lit(sign).alias("sign"))
            for offset, sign in offsets_and_signs
        )
    )
    running_window = Window.partitionBy("template_id").orderBy("at")
    baselines = (
        hourly_counts.select("*", F.inline(window_events))
        .withColumns(
            {
                "total": F.sum(F.col("count") * F.col("sign"))
                .over(running_window)
                .cast("decimal(16, 0)"),
                "squares": F.sum(count * (F.col("count") * F.col("sign")))
                .over(running_window)
                .cast("decimal(32, 0)"),
            }
        )
        .filter((F.col("sign") == 0) & (F.col("count") >= min_lines))
    )
    scaled_excess = count * baseline_hours - F.col("total")
    scaled_variance = F.col("squares") * baseline_hours - F.col("total") * F.col(
        "total"
    )
    return (
        baselines.filter(
            (scaled_excess > 0)
            & (scaled_excess * scaled_excess > scaled_variance * z_threshold**2)
        )
        .select(
            "template_id",
            time_bucket_start(F.col("hour"), HOUR).alias("hour_start"),
            F.col("count").alias("line_count"),
            (F.col("total").cast("double") / baseline_hours).alias("baseline_mean"),
            (F.sqrt(scaled_variance) / baseline_hours).alias("baseline_sd"),
        )
        .filter(F.col("hour_start") >= start_time)
    )


def sample_per_template(
    rows: DataFrame, sample_size: int = 10, seed: int = 1
) -> DataFrame:
    """Sample up to ``sample_size`` rows per ``template_id`` uniformly without replacement, adding a ``weight``.

    A template's n rows are hashed by content into about sqrt(n) buckets and ordered by bucket and hash. Distinct
    row indices are sampled and located using the bucket sizes, so only rows in the selected buckets are shuffled.
    The sample is independent of row order and task retries, and duplicate rows have separate indices.
    """
    template_key = ["template_id"]
    bucket_key = ["template_id", "_slot"]
    row_hash = F.xxhash64(
        F.lit(seed), *rows.columns, *(F.col(name).isNull() for name in rows.columns)
    )
    totals, _ = sized_for_join(
        rows.groupBy(*template_key).agg(F.count("*").alias("_total"))
    )
    bucketed = null_safe_join(rows, totals, template_key).withColumns(
        {"_content": row_hash, "_slot": F.pmod(row_hash, F.ceil(F.sqrt("_total")))}
    )

    def sample_next_index(indices: Column, max_index: Column) -> Column:
        """Append a random index up to ``max_index``, or ``max_index`` itself on a collision (Floyd's algorithm)."""
        index = F.pmod(F.xxhash64(F.lit(seed), "template_id", max_index), max_index + 1)
        return F.array_append(
            indices,
            F.when(F.array_contains(indices, index), max_index).otherwise(index),
        )

    def locate_indices(
        counts: DataFrame, indices: Column, partition_cols: list[str], order_col: str
    ) -> DataFrame:
        """Map indices to offsets (``_places``) in consecutive ranges of ``count`` rows, dropping unsampled ranges."""
        start = F.sum("count").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - F.col("count")
        offsets = F.transform(indices, lambda index: index - F.col("_start"))
        valid_offsets = F.filter(
            offsets, lambda offset: (offset >= 0) & (offset < F.col("count"))
        )
        return (
            counts.withColumn("_start", start)
            .withColumn("_places", valid_offsets)
            .filter(F.size("_places") > 0)
        )

    upper_bounds = F.sequence(
        F.greatest(F.col("_total") - sample_size, F.lit(0)), F.col("_total") - 1
    )
    sampled_indices = F.aggregate(
        upper_bounds, F.array().cast("array<bigint>"), sample_next_index
    )
    sampled_buckets = locate_indices(
        bucketed.groupBy(*bucket_key, "_total").count(),
        sampled_indices,
        template_key,
        "_slot",
    )
    bucket_lookup, _ = sized_for_join(sampled_buckets.select(*bucket_key, "_places"))
    candidates = null_safe_join(bucketed, bucket_lookup, bucket_key).withColumn(
        "_row", F.struct("_content", *rows.columns)
    )
    row_counts = candidates.groupBy(*bucket_key, "_total", "_places", "_row").count()
    sampled = locate_indices(
        row_counts, F.col("_places"), bucket_key, "_row"
    ).withColumn("_place", F.explode("_places"))
    return sampled.select(
        "_row.*", F.greatest(F.col("_total") / sample_size, F.lit(1.0)).alias("weight")
    ).drop("_content")
