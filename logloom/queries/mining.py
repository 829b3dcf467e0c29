"""Queries that mine templates from raw lines or match lines against a saved catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators.events import parse_events
from logloom.operators.mining import catalogue, online
from logloom.operators.mining.evaluation import evaluate_against_known_templates
from logloom.operators.mining.parameters import with_parameters
from logloom.operators.summaries import get_top_templates
from logloom.plans.mining import run_catalogue_update
from logloom.plans.structured_rows import load_processed_rows
from logloom.queries import RUN_TIME
from logloom.queries import sql_parts as sql
from logloom.queries.lines import LINE_TOKENS_SQL
from logloom.session import new_workspace_path
from logloom.settings import Settings
from logloom.sources.tables import read_table, read_text_table


def label_lines_online(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each line with its template as of the time it was mined, using one miner per file."""
    return online.label_online(_read_raw_lines(spark, data_dir), keep=["line_id"])


def mine_templates_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine each file using Jaccard similarity, then count lines and files per template."""
    labelled = online.label_online(
        _read_raw_lines(spark, data_dir),
        keep=["file_path"],
        settings=Settings(similarity="jaccard"),
    )
    return labelled.groupBy("template").agg(
        F.count("*").alias("line_count"),
        F.count_distinct("file_path").alias("file_count"),
    )


def miner_settings_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare online mining results across three similarity thresholds and two template limits."""
    return online.sweep_settings(
        _read_raw_lines(spark, data_dir),
        threshold_percents=(40, 60, 80),
        template_limits=(64, 1024),
    )


def mine_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine a single catalogue of final templates from all lines."""
    return catalogue.mine_templates(_read_raw_lines(spark, data_dir))


def most_frequent_messages(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Return the most frequent message templates by descending count, for exploring unfamiliar logs."""
    mined = catalogue.mine_templates(
        parse_events(_read_raw_lines(spark, data_dir), ["message"]), "message"
    )
    return get_top_templates(mined.withColumnRenamed("line_count", "count"), limit)


def label_lines_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each line with its cluster's final template."""
    return catalogue.assign_final_templates(
        _read_raw_lines(spark, data_dir), keep=["line_id"]
    )


def mine_messages_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine messages per service and level, so that shared JSON keys do not merge errors with routine lines."""
    events = parse_events(
        _read_raw_lines(spark, data_dir), ["service", "level", "message"]
    )
    mined = catalogue.mine_templates(
        events, "message", by=["service", "level"], example="line_id"
    )
    return mined.withColumnRenamed("line_id", "example_line_id")


def mining_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-mine the messages in the structured log table and evaluate how well each known template is recovered."""
    return evaluate_against_known_templates(
        read_text_table(spark, data_dir, "past_rows")
    )


def update_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved catalogue updated from the raw lines, with each template's change status."""
    snapshot = read_table(spark, data_dir, "template_snapshot")
    return run_catalogue_update(
        snapshot,
        _read_raw_lines(spark, data_dir),
        new_workspace_path(spark, "catalogue"),
    )


def match_known_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each line with the most specific saved template that matches it, if any."""
    return _match_raw_lines(spark, data_dir, "line_id")


KNOWN_TEMPLATES_SQL = f"""
    WITH saved AS (SELECT cluster_id, template, string_split(template, ' ') AS parts FROM template_snapshot),
    best AS (
        SELECT line_id, cluster_id, template FROM ({LINE_TOKENS_SQL}) JOIN saved ON {sql.covers("parts", "tokens")}
        QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY {sql.wildcards("parts")}, cluster_id) = 1
    )
    SELECT line_id, cluster_id, template FROM raw_lines LEFT JOIN best USING (line_id)
"""


def extract_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the original parameter values from each line that matches a saved template."""
    matched = _match_raw_lines(spark, data_dir, "line_id", "raw").dropna(
        subset="cluster_id"
    )
    return with_parameters(matched).select("line_id", "cluster_id", "parameters")


def processed_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the structured log table, register it as ``processed_rows`` and read it back."""
    table = load_processed_rows(
        _read_raw_lines(spark, data_dir),
        new_workspace_path(spark, "processed-rows"),
        RUN_TIME,
    )
    return table.drop("file_path", "run_at")


def _read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_table(spark, data_dir, "raw_lines")


def _match_raw_lines(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    return catalogue.label_known(
        _read_raw_lines(spark, data_dir),
        read_table(spark, data_dir, "template_snapshot"),
        keep=keep,
    )
