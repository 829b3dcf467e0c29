"""Enrichment jobs that generate LLM verdicts from template summaries."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.levels import SEVERITIES, label_to_rank
from logloom.operators.enrichment import stages
from logloom.operators.enrichment.calls import Caller
from logloom.operators.enrichment.prompts import make_batches
from logloom.operators.enrichment.replies import last_valid_analyses, with_reply
from logloom.operators.summaries import (
    get_invalid_summary_lines,
    get_latest_template_counts,
    parse_summaries,
    sum_template_counts,
)
from logloom.session import materialize
from logloom.sources.folders import Location
from logloom.sources.log_files import (
    SUMMARY_MARKER,
    list_files,
    read_summary_files,
    log_file_stats,
)
from logloom.sources.partitioned import PartitionedTable
from logloom.sources.runs import (
    Run,
    append_missing_rows,
    read_json_lines,
    read_template_changes,
)
from logloom.sources.tables import empty_table

ACTIONS_SCHEMA = (
    "template string, level string, priority int, patternName string, immediateActions array<string>,"
    " longTermFixes array<string>, resources array<string>, successCriteria string"
)
_LOGGED_ANALYSIS_SCHEMA = (
    "task string, batch_id bigint, sent array<struct<template string, count bigint>>, attempts int, reply string,"
    " error_text string"
)


def run_analysis(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    started_at: datetime,
    caller: Caller,
    disjoint_runs: bool = False,
) -> DataFrame:
    """Rate every template of the summaries under ``input_root``, and return the run's ``-log-analysis`` folder.

    A template's count is that of its last run. With ``disjoint_runs``, as recurring mining writes them, counts are
    added up instead, each under the template that its own has since become.

    Bad summary lines go to ``-quarantine``, templates without a valid answer to ``-unanswered``, and replies to
    ``-analysis-calls``. While a template is unanswered the run is not complete, and another attempt adds the rest.
    """
    run = Run(spark, output_root, started_at)
    if run.has("log-analysis"):
        return run.read("log-analysis", stages.ANALYSIS_SCHEMA)
    log_file_stats(
        list_files(spark, input_root).filter(
            F.col("file_path").contains(SUMMARY_MARKER)
        )
    )
    changes = read_template_changes(spark, input_root) if disjoint_runs else None
    batches = _build_template_batches(
        read_summary_files(spark, input_root), run, changes
    )
    analyses = stages.analyze(batches, caller.logging_to(run.folder("analysis-calls")))
    is_complete = not stages.report_unanswered(
        analyses.unanswered, run.folder("unanswered")
    )
    return append_missing_rows(
        run.folder("log-analysis"),
        analyses.results.drop("batch_id"),
        "template",
        is_complete,
    )


def run_staged_enrichment(
    summary_lines: DataFrame, output_root: str, started_at: datetime, caller: Caller
) -> DataFrame:
    """Detect patterns, use them to analyze templates, then plan actions. Return the run's ``-actions`` output.

    A batch that fails a stage skips later stages and is listed in ``-unanswered``. A retry resumes at that stage.
    """
    run = Run(summary_lines.sparkSession, output_root, started_at)
    if run.has("actions"):
        return run.read("actions", ACTIONS_SCHEMA)
    patterns = stages.find_patterns(
        _build_template_batches(summary_lines, run),
        caller.logging_to(run.folder("pattern-calls")),
    )
    analyses = stages.analyze(
        patterns.results, caller.logging_to(run.folder("analysis-calls"))
    )
    actions = stages.plan_actions(
        stages.rebatch(analyses.results), caller.logging_to(run.folder("action-calls"))
    )
    unanswered = patterns.unanswered.union(analyses.unanswered).union(
        actions.unanswered
    )
    is_complete = not stages.report_unanswered(unanswered, run.folder("unanswered"))
    append_missing_rows(
        run.folder("patterns"),
        stages.list_patterns(patterns.results),
        "batch_id",
        is_complete,
    )
    append_missing_rows(
        run.folder("log-analysis"),
        analyses.results.drop("batch_id"),
        "template",
        is_complete,
    )
    return append_missing_rows(
        run.folder("actions"), actions.results, "template", is_complete
    )


def run_resubmission(
    recorded_calls: DataFrame, output_root: str, caller: Caller
) -> DataFrame:
    """Write a verdict for every template in the recorded calls to ``output_root/analyses`` and return that output.

    Each template reuses its latest valid response, with ``origin`` set to ``recorded``. Templates without one are
    resubmitted with their highest recorded count. The output is incomplete until all have a verdict; rerun to retry.
    """
    spark = recorded_calls.sparkSession
    analyses_path = f"{output_root}/analyses"
    if Location(spark, analyses_path).is_complete():
        return read_json_lines(
            spark, analyses_path, f"{stages.ANALYSIS_SCHEMA}, origin string"
        )
    templates = materialize(last_valid_analyses(with_reply(recorded_calls)))
    batches = make_batches(
        templates.filter("level IS NULL").select("template", "count"), ["template"]
    )
    analyses = stages.analyze(batches, caller.logging_to(f"{output_root}/calls"))
    is_complete = not stages.report_unanswered(
        analyses.unanswered, f"{output_root}/unanswered"
    )
    resubmitted = analyses.results.drop("batch_id").withColumn(
        "origin", F.lit("resubmitted")
    )
    recorded = templates.dropna(subset="level").withColumn("origin", F.lit("recorded"))
    return append_missing_rows(
        analyses_path, resubmitted.unionByName(recorded), "template", is_complete
    )


def get_verdict_table(spark: SparkSession, state_root: str) -> PartitionedTable:
    schema = "template string, level string, line_count bigint, origin string"
    return PartitionedTable(spark, f"{state_root}/verdicts", schema, ["level"])


def run_incremental_analysis(
    summary_lines: DataFrame,
    state_root: str,
    caller: Caller,
    initial_verdicts: DataFrame | None = None,
) -> DataFrame:
    """Send only templates without a verdict to the model, and upsert results and latest counts into the verdict table.

    ``initial_verdicts`` seeds the table on the first run. Responses are persisted under ``state_root``, and those
    from an interrupted run are reused before any new calls. Templates in failed batches are retried on the next run.
    """
    spark = summary_lines.sparkSession
    table = get_verdict_table(spark, state_root)
    verdicts = (
        table.read()
        if initial_verdicts is None or table.has_partitions()
        else initial_verdicts
    )
    latest_counts = get_latest_template_counts(parse_summaries(summary_lines)).select(
        "template", "count", "last_run"
    )
    merged = materialize(
        verdicts.select("template", "level", "line_count").join(
            latest_counts, "template", "full"
        )
    )
    unrated = merged.filter(F.col("level").isNull()).select("template", "count")

    calls_dir = Location(spark, state_root) / "calls"
    batches = make_batches(
        unrated.join(_read_severity_levels(spark, calls_dir), "template", "left_anti"),
        ["template"],
    )
    analyses = stages.analyze(
        batches, caller.logging_to(str(calls_dir / uuid.uuid4().hex))
    )
    stages.report_unanswered(analyses.unanswered, f"{state_root}/unanswered")

    added = unrated.join(_read_severity_levels(spark, calls_dir), "template").select(
        "template", "level", "count", F.lit("added")
    )
    origin = F.when(F.col("last_run").isNull(), "kept").otherwise("refreshed")
    existing = merged.dropna(subset="level").select(
        "template", "level", F.coalesce("count", "line_count"), origin
    )
    table.merge_once(
        uuid.uuid4().hex, lambda: existing.union(added).toDF(*table.schema.names)
    )
    return table.read()


def _build_template_batches(
    summary_lines: DataFrame, run: Run, changes: DataFrame | None = None
) -> DataFrame:
    summaries = parse_summaries(summary_lines)
    run.write("quarantine", get_invalid_summary_lines(summaries))
    counts = (
        get_latest_template_counts(summaries)
        if changes is None
        else sum_template_counts(summaries, changes)
    )
    return make_batches(counts.select("template", "count"), ["template"])


def _read_severity_levels(spark: SparkSession, calls_dir: Location) -> DataFrame:
    if not calls_dir.exists():
        return empty_table(spark, "template string, level string")
    calls = (
        spark.read.schema(_LOGGED_ANALYSIS_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(str(calls_dir))
    )
    most_severe = F.max_by("level", label_to_rank(SEVERITIES, F.col("level")))
    return (
        stages.accepted_levels(calls)
        .groupBy("template")
        .agg(most_severe.alias("level"))
    )
