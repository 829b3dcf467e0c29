"""Queries that enrich templates using a language model.

The ``*_job`` queries use the offline keyword model so that their results are deterministic. The others call the
model configured in ``spark.logloom.model``, falling back to the offline model with a warning if it is unset.
The ``answered_by`` column records which model was used. A template without a valid answer still gets a row, with
the ``failure`` and any ``error_text``; responses and failures are also written to the shared directory.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators.enrichment import stages
from logloom.operators.enrichment.calls import Caller
from logloom.operators.enrichment.models import keyword_model, load_model, model_name
from logloom.operators.enrichment.prompts import make_batches, with_prompt
from logloom.plans.analysis import run_incremental_analysis, run_staged_enrichment
from logloom.plans.statistics import run_daily_stats
from logloom.plans.triage import run_triage
from logloom.queries import REPORT_DAY, RUN_TIME
from logloom.queries import sql_parts as sql
from logloom.queries.statistics import DAILY_STATS_SQL
from logloom.queries.summaries import DISTINCT_TEMPLATES_SQL, latest_counts
from logloom.queries.verdicts import LATEST_VERDICTS_SQL, current_verdicts
from logloom.session import new_workspace_path
from logloom.sources.tables import read_table, read_text_table

_OFFLINE_CALLER = Caller(keyword_model)


def render_prompt_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each template with its batch, its position in the batch, and the batch's analysis prompt."""
    exploded = with_prompt(_build_template_batches(spark, data_dir), "analysis").select(
        "*", F.posexplode("sent")
    )
    return exploded.select(
        "col.template",
        "col.count",
        "batch_id",
        (F.col("pos") + 1).alias("slot"),
        "prompt",
    )


def explain_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each template's severity, likely root cause, impact and relationships, ranked within its batch."""
    return _run_model_stage(
        stages.analyze,
        _build_template_batches(spark, data_dir),
        stages.rank_within_batches,
    )


def discover_issue_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the main issues in each batch of templates, with examples and questions."""
    return _run_model_stage(
        stages.find_patterns,
        _build_template_batches(spark, data_dir),
        stages.list_patterns,
    )


def plan_remediations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a prioritised remediation plan for every template that has a verdict."""
    analyses = current_verdicts(spark, data_dir).select(
        "template", "level", "line_count", "possible_root_cause"
    )
    return _run_model_stage(
        stages.plan_actions, make_batches(analyses, ["level", "template"])
    )


def staged_enrichment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pattern, analysis and action stages on every batch; return each template's level and plan."""
    lines = read_text_table(spark, data_dir, "summary_lines")
    return run_staged_enrichment(
        lines, new_workspace_path(spark, "enriched"), RUN_TIME, _OFFLINE_CALLER
    )


def incremental_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify templates that have no verdict, update the counts of the rest, and return the merged verdict table."""
    lines = read_text_table(spark, data_dir, "summary_lines")
    state_path = new_workspace_path(spark, "verdicts")
    return run_incremental_analysis(
        lines, state_path, _OFFLINE_CALLER, current_verdicts(spark, data_dir)
    )


MERGED_VERDICTS_SQL = f"""
    SELECT template, coalesce(level, {sql.keyword_level("template")}) AS level,
        coalesce(count, line_count) AS line_count,
        CASE WHEN verdict_count IS NULL THEN 'added' WHEN run_count IS NULL THEN 'kept' ELSE 'refreshed' END AS origin
    FROM ({LATEST_VERDICTS_SQL}) FULL JOIN ({DISTINCT_TEMPLATES_SQL}) USING (template)
"""


def triage_job(spark: SparkSession, data_dir: str, day: date = REPORT_DAY) -> DataFrame:
    """Store the day's statistics, then label each template IMPORTANT, SUSPICIOUS or NOISE and save the labels."""
    root = new_workspace_path(spark, "triage")
    run_daily_stats(
        read_table(spark, data_dir, "past_rows"), f"{root}/template_stats", day
    )
    return run_triage(spark, f"{root}/template_stats", root, day, _OFFLINE_CALLER)


TRIAGE_LABELS_SQL = f"""
    SELECT date, template_id,
        CASE WHEN {sql.keyword_level("min(template_text)")} IN ('CRITICAL', 'ERROR') THEN 'IMPORTANT'
            WHEN 2 * sum(cnt_24h) > sum(cnt_7d) THEN 'SUSPICIOUS' ELSE 'NOISE' END AS label
    FROM ({DAILY_STATS_SQL}) GROUP BY date, template_id
"""


def _build_template_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return make_batches(latest_counts(spark, data_dir), ["template"])


def _run_model_stage(
    stage: Callable[[DataFrame, Caller], stages.StageResult],
    batches: DataFrame,
    postprocess: Callable[[DataFrame], DataFrame] = lambda results: results,
) -> DataFrame:
    spark = batches.sparkSession
    output_dir = new_workspace_path(spark, "model")
    results, unanswered = stage(
        batches, Caller(load_model(spark), log=f"{output_dir}/calls")
    )
    stages.report_unanswered(unanswered, f"{output_dir}/unanswered")
    template = F.from_json("item", "template string")["template"].alias("template")
    failures = unanswered.select(
        template, F.col("reason").alias("failure"), "error_text"
    )
    combined = postprocess(results).unionByName(failures, allowMissingColumns=True)
    return combined.withColumn("answered_by", F.lit(model_name(spark)))
