"""Data quality and profiling reports for the raw zone."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.json_values import as_text, json_type
from logloom.functions.times import MICROS_PER_SECOND, micros_between, utc_date
from logloom.functions.tokens import fingerprint
from logloom.operators.core.joins import null_safe_join
from logloom.operators.core.ordering import exact_quantiles
from logloom.operators.events import parse_events, with_json_object
from logloom.session import materialize
from logloom.sources.log_files import ERRORS_FOLDER

MAX_RECORD_LENGTH = 4096
BUFFER_SECONDS = 300


def build_file_manifest(lines: DataFrame) -> DataFrame:
    """Return text size statistics for each ``file_path``, with the error type and landing date parsed from the path."""
    file_stats = lines.groupBy("file_path").agg(
        F.count("*").alias("line_count"),
        F.sum(F.octet_length("raw")).alias("text_bytes"),
        F.max(F.length("raw")).alias("longest_line"),
    )
    segments = F.split("file_path", "/")
    date_partition = F.regexp_extract(
        "file_path", r"(?:^|/)(\d{4}/\d\d/\d\d)/[^/]*\z", 1
    )
    return file_stats.select(
        "file_path",
        F.when(F.get(segments, 0) == ERRORS_FOLDER, F.get(segments, 1)).alias(
            "error_type"
        ),
        F.translate(date_partition, "/", "-").try_cast("date").alias("landed_on"),
        *file_stats.columns[1:],
    )


def build_quality_report(
    lines: DataFrame, group_column: str = "sender", max_length: int = MAX_RECORD_LENGTH
) -> DataFrame:
    """Count each group's lines by type, plus those that are oversized, duplicated or missing a timestamp or level.

    Quality checks run in the scan stage, so only a hash and a few flags are shuffled.
    """
    raw, is_event = F.col("raw"), F.col("is_event")
    is_blank = raw.rlike(r"^[ \t]*+\z")
    looks_like_json = raw.rlike(r"^[ \t]*+\{")
    flags = {
        "event_lines": is_event,
        "blank_lines": is_blank,
        "broken_json": ~is_event & looks_like_json,
        "text_lines": ~(is_event | is_blank | looks_like_json),
        "bad_time": is_event & F.col("ts").isNull(),
        "bad_level": is_event & F.col("level").isNull(),
        "oversize": F.length(raw) > max_length,
    }
    flagged_lines = parse_events(lines, ["ts", "level"]).withColumns(flags)
    line_counts = flagged_lines.groupBy(group_column, fingerprint(raw), *flags).agg(
        F.count("*").alias("copies")
    )
    return line_counts.groupBy(group_column).agg(
        F.sum("copies").alias("line_count"),
        *(
            F.sum(F.col("copies") * F.col(flag).cast("int")).alias(flag)
            for flag in flags
        ),
        F.sum(F.col("copies") - 1).alias("repeated_lines"),
    )


def profile_json_fields(lines: DataFrame) -> DataFrame:
    """Profile each service's top-level JSON keys: their types and the fraction of events that contain them."""
    events = with_json_object(lines.select("raw"), "raw").filter(
        F.col("object").isNotNull()
    )
    entries = events.select(
        as_text(F.col("object")["service"]).alias("service"), "object"
    ).select("service", F.posexplode_outer("object").alias("place", "field", "value"))
    # Every event, even an empty object, has exactly one first entry, so events can be counted in the same pass.
    counts = materialize(
        entries.groupBy(
            "service", "field", json_type(F.col("value")).alias("json_type")
        ).agg(
            F.count("*").alias("line_count"),
            F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("opened"),
        )
    )
    totals = counts.groupBy("service").agg(F.sum("opened").alias("events"))
    type_count = F.count_if(F.col("json_type") != "null")
    conflicts = counts.groupBy("service", "field").agg(
        (type_count > 1).alias("conflicting")
    )
    profile = null_safe_join(
        null_safe_join(counts.dropna(subset="field"), conflicts, ["service", "field"]),
        totals,
        ["service"],
    )
    share = (F.col("line_count") / F.col("events")).alias("share")
    return profile.select(
        "service", "field", "json_type", "line_count", share, "conflicting"
    )


def compute_arrival_delays(
    records: DataFrame, late_threshold_seconds: int = BUFFER_SECONDS
) -> DataFrame:
    """Summarize the delay between event time and stream arrival time for each sender, in seconds."""
    events = parse_events(records, ["ts"], column="payload").dropna(subset="ts")
    ts, arrived_at, delay, occurrences = map(
        F.col, ("ts", "arrived_at", "delay", "occurrences")
    )
    delays = materialize(
        events.groupBy("sender", micros_between(ts, arrived_at).alias("delay")).agg(
            F.count("*").alias("occurrences"),
            F.count_if(utc_date(ts) != utc_date(arrived_at)).alias("other_day"),
        )
    )
    sender_stats = delays.groupBy("sender").agg(
        F.sum(occurrences).alias("event_count"),
        F.sum(
            F.when(
                delay > late_threshold_seconds * MICROS_PER_SECOND, occurrences
            ).otherwise(0)
        ).alias("late_count"),
        F.sum(F.when(delay < 0, occurrences).otherwise(0)).alias("early_count"),
        F.sum("other_day").alias("other_day_count"),
        (F.max(delay) / MICROS_PER_SECOND).alias("max_delay"),
    )
    medians = exact_quantiles(delays, ["sender"], "delay", {"median": Fraction(1, 2)})
    median_delay = (F.col("median") / MICROS_PER_SECOND).alias("median_delay")
    return null_safe_join(sender_stats, medians, ["sender"]).select(
        *sender_stats.columns[:-1], median_delay, "max_delay"
    )
