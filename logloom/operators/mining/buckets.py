"""Bucket comparable log lines by token count and head (leading tokens)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.tokens import fingerprint
from logloom.operators.core.joins import null_safe_join, sized_for_join
from logloom.operators.core.ordering import top_per_group
from logloom.operators.patterns import with_pattern, with_bucket_keys
from logloom.session import materialize
from logloom.settings import DEFAULTS, Settings

LINE_ORDER = ("file_path", "line_id")


def get_fallback_head(settings: Settings) -> str:
    """Return the wildcard head for lines that start with a variable, or whose head is beyond the ``max_heads`` cap."""
    return " ".join([settings.wildcard] * settings.leading_tokens)


def limit_heads(
    df: DataFrame, group_cols: Sequence[str] = (), settings: Settings = DEFAULTS
) -> DataFrame:
    """Keep the earliest heads per token count, by ``first_line``, and replace the rest with the fallback head."""
    bucket_keys = [*group_cols, "token_count", "head"]
    fallback_head = F.lit(get_fallback_head(settings))
    heads = (
        df.filter(F.col("head") != fallback_head)
        .groupBy(*bucket_keys)
        .agg(F.min("first_line").alias("first_line"))
    )
    earliest_heads = top_per_group(
        heads,
        bucket_keys[:-1],
        ["first_line", "head"],
        settings.max_heads - 1,
        "_head_place",
    )
    allowed_heads, _ = sized_for_join(earliest_heads.drop("first_line"))
    head = F.when(F.col("_head_place").isNull(), fallback_head).otherwise(F.col("head"))
    return (
        null_safe_join(df, allowed_heads, bucket_keys, "left")
        .withColumn("head", head)
        .drop("_head_place")
    )


def profile_buckets(
    lines: DataFrame,
    order_by: Sequence[str] = LINE_ORDER,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count lines and distinct patterns per bucket to show how the mining workload is distributed."""
    head_stats = materialize(
        with_bucket_keys(with_pattern(lines, "raw", settings), settings)
        .groupBy("token_count", "head")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct(fingerprint(F.col("pattern"))).alias("distinct_lines"),
            F.min(F.struct(*order_by)).alias("first_line"),
        )
    )
    return (
        limit_heads(head_stats, settings=settings)
        .groupBy("token_count", "head")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("distinct_lines").alias("distinct_lines"),
        )
    )
