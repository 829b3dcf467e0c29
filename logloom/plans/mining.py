"""Mine templates from landed log files, writing labelled lines and per-template counts."""

import logging
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from logloom.operators.mining.catalogue import assign_final_templates, update_catalogue
from logloom.operators.mining.online import label_online
from logloom.operators.summaries import count_by_template, get_top_templates
from logloom.session import materialize_with_metrics
from logloom.settings import DEFAULTS, Settings
from logloom.sources.log_files import (
    list_files,
    read_logs,
    log_file_stats,
    with_position,
    exclude_error_files,
)
from logloom.sources.runs import Run
from logloom.sources.tables import has_enough_splits, repartition_if_small

LABELLED_SCHEMA = "raw string, template string"
MAX_IN_PLACE_FILE_BYTES = 32 << 20
PREVIEW_ROWS = 20

_log = logging.getLogger(__name__)


class MiningReport(NamedTuple):
    file_count: int
    line_count: int
    preview: list[Row]


def run_mining(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    started_at: datetime,
    settings: Settings = DEFAULTS,
    use_final_templates: bool = False,
    include_errors: bool = True,
) -> MiningReport:
    """Write the run's ``-logs`` and ``-template-summary`` folders; an input without lines writes nothing.

    By default every file has its own online miner. With ``finished_templates`` all files are mined together,
    and a line gets the final template of its cluster.
    """
    files = list_files(spark, input_root)
    file_count = log_file_stats(files if include_errors else exclude_error_files(files))
    lines = read_logs(spark, input_root, include_errors)
    if lines.isEmpty():
        return MiningReport(file_count, 0, [])

    run = Run(spark, output_root, started_at)
    if not run.has("logs"):
        run.write(
            "logs",
            (
                _label_across_files(lines, settings)
                if use_final_templates
                else label_files(lines, settings)
            ),
        )
    labelled = run.read("logs", LABELLED_SCHEMA)
    counts, metrics = materialize_with_metrics(
        count_by_template(labelled), lines=F.sum("count")
    )
    run.write("template-summary", get_top_templates(counts))

    report = MiningReport(file_count, metrics["lines"], labelled.take(PREVIEW_ROWS))
    _log.info(
        "Wrote %d lines to %s, for example:", report.line_count, run.folder("logs")
    )
    for row in report.preview:
        _log.info("%s => %s", row.raw, row.template)
    return report


def label_files(
    lines: DataFrame, settings: Settings = DEFAULTS, in_place_bytes: int | None = None
) -> DataFrame:
    """Return ``raw`` and ``template`` for each scanned line, using one online miner per file.

    Spark reads a gzip file sequentially as one split, so those up to ``in_place_bytes`` are mined in the scan stage
    without a shuffle. Other files, and by default any input with too few splits to use the whole cluster, are
    repartitioned for masking and then sorted back into their original order.
    """
    label_lines = partial(label_online, keep=["raw"], settings=settings)
    if in_place_bytes is None and not has_enough_splits(lines):
        return label_lines(
            repartition_if_small(with_position(lines)), order=["position"]
        )
    within_size_limit = F.col("file_size") <= (
        in_place_bytes or MAX_IN_PLACE_FILE_BYTES
    )
    mine_in_place = F.col("file_path").endswith(".gz") & within_size_limit
    shuffled = with_position(lines.filter(~mine_in_place)).repartition(
        "file_path", "position"
    )
    return label_lines(lines.filter(mine_in_place), order=None).unionByName(
        label_lines(shuffled, order=["position"])
    )


def run_catalogue_update(
    catalogue: DataFrame,
    lines: DataFrame,
    output_path: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge lines into ``catalogue`` and write the result to a new folder, for use as the next run's catalogue."""
    updated = update_catalogue(catalogue, lines, settings)
    updated.write.parquet(output_path, compression="zstd")
    return catalogue.sparkSession.read.schema(updated.schema).parquet(output_path)


def _label_across_files(lines: DataFrame, settings: Settings) -> DataFrame:
    return assign_final_templates(
        repartition_if_small(with_position(lines)),
        order=["file_path", "position"],
        keep=["raw"],
        settings=settings,
    )
