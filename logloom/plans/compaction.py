"""Compact the small files in each landing folder into fewer, larger files."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from logloom.operators.core.groups import python_values
from logloom.operators.core.joins import sized_for_join
from logloom.operators.core.ordering import with_preceding_aggregates
from logloom.session import materialize
from logloom.sources.folders import Location
from logloom.sources.line_files import (
    count_staged_lines,
    move_line_files,
    stage_line_files,
)
from logloom.sources.log_files import get_parent_folder, list_files, read_logs
from logloom.sources.staging import recover, stage_and_publish
from logloom.streaming.landing import TEXT_BYTES_PER_FILE

_SPLIT_KEYS = ["file_path", "split_start"]


def run_compaction(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    file_bytes: int = TEXT_BYTES_PER_FILE,
) -> None:
    """Compact each folder into gzip files of ``file_bytes`` uncompressed bytes, ordered by file name and offset.

    Every file except a folder's last is within one line of the target size. Files are published only after their
    line counts are validated, and the input is not modified. A rerun resumes an interrupted run and is otherwise
    a no-op. An output folder is tied to one set of input files; use a new one if the input changes.
    """
    output_dir = Location(spark, output_root)
    files = list_files(spark, input_root)
    step_id = (
        "lines-"
        + files.agg(F.hex(F.xxhash64(F.bit_xor(F.xxhash64(*files.columns))))).first()[0]
    )
    journal = output_dir / "_compaction"
    publish = partial(move_line_files, output_dir)
    if recover(journal, step_id, publish):
        return
    if journal.glob("done/*"):
        raise FileExistsError(f"{output_dir} holds the compaction of other files")

    def stage_and_validate(staging_path: str) -> None:
        lines = read_logs(spark, input_root).select(
            *_SPLIT_KEYS, F.col("raw").alias("text")
        )
        lines = lines.withColumns(
            {
                "folder": get_parent_folder(F.col("file_path")),
                "size": F.octet_length("text") + 1,
            }
        )
        aggregates = F.sum("size").alias("size"), F.count("*").alias("lines")
        splits = materialize(lines.groupBy("folder", *_SPLIT_KEYS).agg(*aggregates))
        splits_with_offsets = with_preceding_aggregates(
            splits, ["folder"], _SPLIT_KEYS, totals={"before": F.col("size")}
        )
        split_offsets, _ = sized_for_join(
            splits_with_offsets.select(*_SPLIT_KEYS, "before")
        )
        with_local_offsets = lines.mapInArrow(
            _with_offsets,
            StructType([*lines.schema, StructField("offset", LongType())]),
        )
        with_folder_offsets = with_local_offsets.join(
            split_offsets, _SPLIT_KEYS
        ).withColumn("offset", F.col("before") + F.col("offset"))
        part_index = F.call_function("div", F.col("offset"), F.lit(file_bytes))
        stage_line_files(
            with_folder_offsets.withColumn("part", part_index), ["offset"], staging_path
        )

        expected_counts = splits.groupBy("folder").agg(F.sum("lines").alias("expected"))
        comparison = expected_counts.join(
            count_staged_lines(spark, staging_path), "folder", "full"
        )
        if mismatch := comparison.filter(
            ~F.col("count").eqNullSafe(F.col("expected"))
        ).first():
            raise OSError(
                f"{mismatch.folder} had {mismatch.expected} lines, but {mismatch['count']} were written"
            )

    stage_and_publish(journal, step_id, stage_and_validate, publish)


def _with_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each line's byte offset within its split. Splits are scanned in order, so no shuffle is needed."""
    current_split, offset = None, 0
    for batch in batches:
        offsets = []
        for size, *split in zip(
            *(python_values(batch[name]) for name in ("size", *_SPLIT_KEYS))
        ):
            if split != current_split:
                current_split, offset = split, 0
            offsets.append(offset)
            offset += size
        yield batch.append_column("offset", pa.array(offsets, pa.int64()))
