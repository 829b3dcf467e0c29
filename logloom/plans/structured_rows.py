"""Build ``processed_rows``, the structured log table: one row per line, partitioned by event date.

A row keeps the template that its cluster had at load time. Later loads may generalize that template; they record
the change as template lineage, which :func:`read_current_rows` and :func:`read_rows_for_statistics` resolve on read.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.functions.times import end_of_day, utc_date
from logloom.functions.tokens import template_id
from logloom.operators.core.joins import null_safe_join, sized_for_join
from logloom.operators.events import parse_events
from logloom.operators.mining.buckets import LINE_ORDER
from logloom.operators.mining.catalogue import CatalogueExtension, extend_catalogue
from logloom.operators.mining.lineage import with_latest_template
from logloom.operators.mining.parameters import with_parameters
from logloom.operators.statistics import WEEK
from logloom.session import materialize, materialize_with_metrics, estimate_task_count
from logloom.settings import DEFAULTS, Settings
from logloom.sources.log_files import list_files, read_log_files, with_position
from logloom.sources.partitioned import PartitionedTable

TABLE_NAME = "processed_rows"

_LINES_PER_SHUFFLE_CHUNK = 256
_PARTITION_FORMATS = {"year": "yyyy", "month": "MM", "day": "dd"}
_ENVELOPE_FIELDS = ["ts", "service", "level", "message"]
_SCHEMA = (
    "line_id bigint, template_id string, template_text string, ts timestamp, service string, level string,"
    " message string, parameters array<string>, file_path string, run_at timestamp,"
    " year string, month string, day string"
)


class LoadState:
    """Incremental load state that avoids rescanning stored rows. Defaults to the table's ``_state`` directory.

    The state tables are append-only and are written before the rows, so a load can always be retried.
    A file is recorded with a null size when its load starts, and again with its actual size when the load completes.
    """

    def __init__(self, spark: SparkSession, path: str, state: str | None = None):
        def get_state_table(name: str, schema: str) -> PartitionedTable:
            return PartitionedTable(
                spark, f"{state or f'{path}/_state'}/{name}", schema, []
            )

        self.files = get_state_table("files", "file_path string, file_size bigint")
        self.first_sightings = get_state_table(
            "first_sightings", "template_text string, service string, ts timestamp"
        )
        self.templates = get_state_table(
            "templates",
            "token_count int, head string, template string, template_id string, old_template string, old_id string",
        )

    def catalogue(self) -> DataFrame | None:
        """Return the templates that have not been superseded, or None if the templates table does not exist."""
        if not self.templates.exists():
            return None
        history = self.templates.read()
        current = history.join(
            history.select(F.col("old_template").alias("template")),
            "template",
            "left_anti",
        )
        return materialize(
            current.select(
                "token_count", "head", "template", F.lit(0).alias("line_count")
            ).distinct()
        )

    def remember(self, extension: CatalogueExtension) -> None:
        """Append new and generalized templates with their lineage, and any new or earlier first-seen timestamps."""
        new_templates = extension.catalogue.join(
            self.templates.read(), "template", "left_anti"
        )
        id_columns = {
            "template_id": template_id(F.col("template")),
            "old_id": template_id(F.col("old_template")),
        }
        self.templates.append(
            new_templates.join(extension.changes, "template", "left").withColumns(
                id_columns
            )
        )

        keys = ["template_text", "service"]
        incoming = (
            extension.labelled.withColumnRenamed("template", "template_text")
            .groupBy(*keys)
            .agg(F.min("ts").alias("ts"))
        )
        stored = (
            self.first_sightings.read().groupBy(*keys).agg(F.min("ts").alias("known"))
        )
        self.first_sightings.append(
            null_safe_join(incoming, stored, keys, "left").filter(
                "NOT least(ts, known) <=> known"
            )
        )


def get_processed_rows_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, _SCHEMA, list(_PARTITION_FORMATS))


def assign_line_ids(scanned: DataFrame) -> DataFrame:
    """Assign a per-file ``line_id`` to freshly scanned lines without sorting them, then repartition evenly.

    Repartitioning avoids skew: a scan packs the largest files into one task, which would otherwise have to parse
    and mask much of the input.
    """
    lines, metrics = materialize_with_metrics(
        with_position(scanned), size=F.sum(F.octet_length("raw"))
    )
    lines = lines.select("file_path", "position.*", "raw")
    splits = lines.groupBy("file_path", "split_start").agg(
        F.count("*").alias("size"), F.max("turn").alias("last_turn")
    )
    cumulative_lines = F.sum("size").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    offsets, _ = sized_for_join(
        splits.withColumn("shift", cumulative_lines - F.col("last_turn"))
    )
    line_id = (F.col("turn") + F.col("shift")).alias("line_id")
    numbered = lines.join(offsets, ["file_path", "split_start"]).select(
        "file_path", line_id, "raw"
    )
    num_partitions = estimate_task_count(scanned.sparkSession, metrics["size"])
    return numbered.repartition(
        num_partitions,
        "file_path",
        F.floor(F.col("line_id") / _LINES_PER_SHUFFLE_CHUNK),
    )


def load_new_files(
    spark: SparkSession,
    root: str,
    path: str,
    run_at: datetime,
    settings: Settings = DEFAULTS,
    state: str | None = None,
) -> DataFrame:
    """Incrementally load the files under ``root`` that are new or have grown. Other files are not opened.

    The paths to load are collected to the driver, where Spark's reader lists a scan's files anyway.
    """
    files_table = LoadState(spark, path, state).files
    new_files = materialize(
        list_files(spark, root).join(
            files_table.read(), files_table.schema.names, "left_anti"
        )
    )
    if file_paths := new_files.toArrow()["file_path"].to_pylist():
        load_processed_rows(
            assign_line_ids(read_log_files(spark, root, file_paths)),
            path,
            run_at,
            settings,
            state,
        )
        files_table.append(new_files)
    return get_processed_rows_table(spark, path).read()


def load_processed_rows(
    lines: DataFrame,
    path: str,
    run_at: datetime,
    settings: Settings = DEFAULTS,
    state: str | None = None,
) -> DataFrame:
    """Append lines not already in the table, keyed by ``file_path`` and ``line_id``, and register it for SQL.

    Each message is split into its template and parameters. Stored rows are read only to deduplicate files that an
    earlier load had started.
    """
    table = get_processed_rows_table(lines.sparkSession, path)
    load_state = LoadState(lines.sparkSession, path, state)
    files = lines.select("file_path").distinct()
    if table.exists():
        started_files = (
            files.join(load_state.files.read(), "file_path", "left_semi")
            if load_state.files.exists()
            else files
        )
        started_files, started_count = sized_for_join(started_files)
        if started_count:
            lines = lines.join(
                table.read().join(started_files, "file_path", "left_semi"),
                list(LINE_ORDER),
                "left_anti",
            )
    load_state.files.append(files.withColumn("file_size", F.lit(None)))

    events = parse_events(lines, _ENVELOPE_FIELDS).select(
        *LINE_ORDER, *_ENVELOPE_FIELDS
    )
    extension = extend_catalogue(
        load_state.catalogue(), events, settings=settings, column="message"
    )
    load_state.remember(extension)
    partition_columns = {
        name: F.date_format(utc_date(F.col("ts")), fmt)
        for name, fmt in _PARTITION_FORMATS.items()
    }
    rows = _split_messages(
        extension.labelled.withColumnRenamed("template", "template_text"), settings
    )
    table.append(rows.withColumns(partition_columns | {"run_at": F.lit(run_at)}))
    table.register(TABLE_NAME)
    return table.read()


def read_current_rows(
    spark: SparkSession,
    path: str,
    settings: Settings = DEFAULTS,
    state: str | None = None,
) -> DataFrame:
    """Read the table as if every row had been loaded with its cluster's latest template."""
    stored = get_processed_rows_table(spark, path).read()
    rows = with_latest_template(
        stored, LoadState(spark, path, state).templates.read(), "template_text"
    )
    return (
        rows.filter("NOT widened")
        .unionByName(_split_messages(rows.filter("widened"), settings))
        .drop("widened")
    )


def read_rows_for_statistics(
    spark: SparkSession, path: str, day: date, state: str | None = None
) -> DataFrame:
    """Read the week of rows ending on ``day`` plus older first-seen records, resolved to the latest templates."""
    load_state = LoadState(spark, path, state)
    cutoff_date = day - timedelta(days=WEEK)
    partition_date = F.concat_ws("-", *_PARTITION_FORMATS)
    recent = (
        get_processed_rows_table(spark, path)
        .read()
        .filter((partition_date > str(cutoff_date)) & (partition_date <= str(day)))
    )
    older = load_state.first_sightings.read().filter(
        F.col("ts") < end_of_day(cutoff_date)
    )
    rows = with_latest_template(
        older.union(recent.select(*older.columns)),
        load_state.templates.read(),
        "template_text",
    )
    return rows.withColumn("template_id", template_id(F.col("template_text")))


def _split_messages(rows: DataFrame, settings: Settings) -> DataFrame:
    parsed = with_parameters(rows, "message", "template_text", settings)
    return parsed.withColumn("template_id", template_id(F.col("template_text")))
