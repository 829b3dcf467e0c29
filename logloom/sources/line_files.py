"""Write lines as gzip files in plain directories. Files are written to a staging directory, then moved into place."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.sources.folders import Location
from logloom.sources.tables import empty_table

BYTE_ORDER_MARK = "\ufeff"
_MAX_CONCURRENT_MOVES = 16


def stage_line_files(
    lines_df: DataFrame, sort_cols: Sequence[str], staging_dir: str
) -> None:
    """Write the ``text`` column to one file per ``folder`` and ``part``, sorted by ``sort_cols``.

    Readers strip a byte order mark (BOM) at the start of a file. If the first line begins with one, an extra
    BOM is prepended to preserve it.
    """
    file_window = Window.partitionBy("folder", "part").orderBy(*sort_cols)
    needs_extra_bom = (F.row_number().over(file_window) == 1) & F.col(
        "text"
    ).startswith(BYTE_ORDER_MARK)
    text = F.when(needs_extra_bom, F.concat(F.lit(BYTE_ORDER_MARK), "text")).otherwise(
        F.col("text")
    )
    # Prepend a slash so that the root directory does not produce an empty partition value.
    prefixed_df = lines_df.withColumn(
        "folder", F.concat(F.lit("/"), "folder")
    ).withColumn("text", text)
    sorted_df = prefixed_df.sortWithinPartitions("folder", "part", *sort_cols).select(
        "folder", "part", "text"
    )
    sorted_df.write.partitionBy("folder", "part").text(staging_dir, compression="gzip")


def count_staged_lines(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Read back the staged files and return the line ``count`` per ``folder``."""
    staged_df = spark.read.text(staging_dir)
    if "folder" not in staged_df.columns:
        return empty_table(spark, "folder string, count bigint")
    return staged_df.groupBy(F.substr("folder", F.lit(2)).alias("folder")).count()


def move_line_files(root: Location, staging_dir: Location) -> None:
    """Move staged files to their directories under ``root``, named by step and part so that they sort in order."""

    def move_file(staged_file: Location) -> None:
        folder, part = (
            unquote(segment.partition("=")[2])
            for segment in str(staged_file).split("/")[-3:-1]
        )
        staged_file.move_to(
            root / f"{folder}/{staging_dir.name.rpartition('.')[0]}-{int(part):08}.gz"
        )

    with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
        list(pool.map(move_file, staging_dir.glob("folder=*/part=*/part-*.gz")))
