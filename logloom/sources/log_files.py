"""Read plain or compressed text files from nested directories as one row per line."""

import logging
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.sources.folders import Location

SUMMARY_MARKER = "-template-summary"
ERRORS_FOLDER = "errors"

_HIDDEN_LOGS_GLOB = "[0-9][0-9][0-9][0-9]/[0-9][0-9]/[0-9][0-9]/_*.*"


def read_logs(spark: SparkSession, root: str, include_errors: bool = True) -> DataFrame:
    """Recursively read lines under ``root`` as ``raw``, relative ``file_path``, ``file_size`` and ``split_start``.

    Filters on ``file_path`` or ``file_size`` prune files without opening them. Spark skips files whose names begin
    with an underscore, so such a log file in a date directory raises an error to prevent silent data loss.
    """
    _check_no_hidden_logs(spark, root)
    lines_df = _select_line_columns(
        spark.read.option("recursiveFileLookup", True).text(root), root
    )
    return lines_df if include_errors else exclude_error_files(lines_df)


def read_log_files(
    spark: SparkSession, root: str, file_paths: Sequence[str]
) -> DataFrame:
    """Read only the given files under ``root``, with the same schema as ``read_logs``."""
    escaped_paths = (re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in file_paths)
    raw_df = spark.read.option("recursiveFileLookup", True).text(
        [f"{root}/{path}" for path in escaped_paths]
    )
    return _select_line_columns(raw_df, root)


def read_log_stream(
    spark: SparkSession, root: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream files as they arrive under ``root``, with the same schema as ``read_logs``."""
    _check_no_hidden_logs(spark, root)
    rate_limit = {"maxBytesPerTrigger": bytes_per_batch} if bytes_per_batch else {}
    return _select_line_columns(
        spark.readStream.options(recursiveFileLookup=True, **rate_limit).text(root),
        root,
    )


def read_summary_files(spark: SparkSession, root: str) -> DataFrame:
    """Read the template summary lines of all runs under ``root``."""
    return read_logs(spark, root).filter(F.col("file_path").contains(SUMMARY_MARKER))


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List ``file_path`` and ``file_size`` for the non-empty files that a scan would read, without opening them."""
    _check_no_hidden_logs(spark, root)
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    )
    return files_df.select(
        _relative_path(spark, root).alias("file_path"),
        F.col("length").alias("file_size"),
    )


def log_file_stats(files_df: DataFrame) -> int:
    """Log the file count, total size and path range, and return the file count."""
    count, total_bytes, min_path, max_path = files_df.agg(
        F.count("*"), F.sum("file_size"), F.min("file_path"), F.max("file_path")
    ).first()
    logging.getLogger(__name__).info(
        "Found %d files of %d bytes, from %s to %s",
        count,
        total_bytes or 0,
        min_path,
        max_path,
    )
    return count


def exclude_error_files(df: DataFrame) -> DataFrame:
    """Filter out the records that the landing step routed to the errors directory."""
    return df.filter(~F.col("file_path").startswith(f"{ERRORS_FOLDER}/"))


def with_position(lines_df: DataFrame) -> DataFrame:
    """Add a ``position`` that orders lines within a file, even across input splits. Call directly after the scan."""
    position = F.struct("split_start", F.monotonically_increasing_id().alias("turn"))
    return lines_df.select("file_path", position.alias("position"), "raw")


def get_parent_folder(file_path: Column) -> Column:
    """Return the parent directory of a relative path, without a trailing slash."""
    return F.regexp_replace(file_path, r"/?[^/]++\z", "")


def _check_no_hidden_logs(spark: SparkSession, root: str) -> None:
    root_dir = Location(spark, root)
    if hidden_files := root_dir.glob(_HIDDEN_LOGS_GLOB) + root_dir.glob(
        f"{ERRORS_FOLDER}/*/{_HIDDEN_LOGS_GLOB}"
    ):
        raise ValueError(
            f"Spark would skip these files; rename them: {', '.join(map(str, hidden_files))}"
        )


def _select_line_columns(raw_df: DataFrame, root: str) -> DataFrame:
    return raw_df.select(
        _relative_path(raw_df.sparkSession, root).alias("file_path"),
        "_metadata.file_size",
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("raw"),
    )


def _relative_path(spark: SparkSession, root: str) -> Column:
    root_prefix_regex = (
        rf"^[^/]*+(?://[^/]*+)?+(?:/[^/]++){{{Location(spark, root).depth}}}/"
    )
    encoded_path = F.regexp_replace("_metadata.file_path", root_prefix_regex, "")
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
