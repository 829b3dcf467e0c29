"""Storage maintenance reports on a file listing with ``store``, ``file_path``, ``size_bytes`` and ``created_at``."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.times import utc_date


@dataclass(frozen=True)
class LifecyclePolicy:
    """Age thresholds, in days, at which a file enters the cold tier and expires."""

    cold_days: int = 30
    expiry_days: int = 365
    cold_days_by_store: Mapping[str, int] = field(
        default_factory=lambda: {"enriched": 90}
    )


def with_tiers(
    listing: DataFrame, as_of: date, policy: LifecyclePolicy = LifecyclePolicy()
) -> DataFrame:
    """Add ``age_days`` and the storage ``tier`` (hot, cold or expired)."""
    age = F.date_diff(F.lit(as_of), utc_date(F.col("created_at")))
    store_overrides = (
        F.when(F.col("store") == store, days)
        for store, days in policy.cold_days_by_store.items()
    )
    cold_threshold = F.coalesce(*store_overrides, F.lit(policy.cold_days))
    tier = (
        F.when(age >= policy.expiry_days, "expired")
        .when(age >= cold_threshold, "cold")
        .otherwise("hot")
    )
    return listing.withColumns({"age_days": age, "tier": tier})


def find_incomplete_runs(listing: DataFrame, store: str = "processed") -> DataFrame:
    """Find mining runs where either output folder is partial or missing, with the count and size of leftover files."""
    path_regex = r"(?s)^(.*)-(logs|template-summary)/([^/]*)\z"
    run, output_type, file_name = (
        F.regexp_extract("file_path", path_regex, group) for group in (1, 2, 3)
    )
    files = listing.filter(
        (F.col("store") == store) & F.col("file_path").rlike(path_regex)
    ).select(
        run.alias("run"),
        output_type.alias("kind"),
        (file_name == "_SUCCESS").alias("is_marker"),
        "size_bytes",
    )

    def get_output_state(folder: str) -> Column:
        has_success_marker = F.max(F.when(F.col("kind") == folder, F.col("is_marker")))
        return (
            F.when(has_success_marker, "complete")
            .when(~has_success_marker, "partial")
            .otherwise("missing")
        )

    runs = files.groupBy("run").agg(
        get_output_state("logs").alias("logs_state"),
        get_output_state("template-summary").alias("summary_state"),
        F.count_if(~F.col("is_marker")).alias("leftover_files"),
        F.sum(F.when(F.col("is_marker"), 0).otherwise(F.col("size_bytes"))).alias(
            "leftover_bytes"
        ),
    )
    return runs.filter(
        (F.col("logs_state") != "complete") | (F.col("summary_state") != "complete")
    )
