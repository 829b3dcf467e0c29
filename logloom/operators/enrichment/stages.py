"""Enrichment stages. Each takes batches from ``make_batches`` and reports every item as answered or unanswered.

If the ``Caller`` has a call log, valid responses in it are reused instead of being requested again.
"""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.levels import SEVERITIES, TRIAGE_LABELS, label_to_rank
from logloom.operators.core.joins import null_safe_join
from logloom.operators.enrichment.calls import Caller
from logloom.operators.enrichment.prompts import with_prompt
from logloom.operators.enrichment.replies import count_hallucinated, with_answers
from logloom.session import materialize, materialize_counted
from logloom.sources.staging import configure_append

ANALYSIS_SCHEMA = (
    "template string, count bigint, level string, patternName string, possibleRootCause string, impact string,"
    " relationships string"
)

_PATTERNS_PREFIX = "Issues already found in this batch: "
_MAX_LOGGED_ERRORS = 10

# Maps each task to the key that matches an answer to its item and the predicate that validates the answer.
_ANSWER_VALIDATORS = {
    "analysis": ("template", lambda answer: answer["level"].isin(*SEVERITIES)),
    "actions": ("template", lambda answer: answer["priority"].try_cast("int") > 0),
    "triage": ("template_id", lambda answer: answer["label"].isin(*TRIAGE_LABELS)),
}


class StageResult(NamedTuple):
    """A stage's valid results and its unanswered items (``task``, ``batch_id``, ``item`` and ``reason``)."""

    results: DataFrame
    unanswered: DataFrame


def find_patterns(batches: DataFrame, caller: Caller) -> StageResult:
    """Identify the main issues in each batch. The results are batches with ``patterns``, ready for ``analyze``."""
    is_valid, cached = F.col("reason").isNull(), None
    if (previous_calls := caller.earlier_calls(batches)) is not None:
        logged_patterns = (
            with_answers(previous_calls, "patterns")
            .filter(is_valid)
            .groupBy("sent")
            .agg(F.min("answers").alias("patterns"))
        )
        joined = materialize(null_safe_join(batches, logged_patterns, ["sent"], "left"))
        cached = joined.dropna(subset="patterns")
        batches = joined.filter("patterns IS NULL").drop("patterns")
    calls = with_answers(caller.ask(with_prompt(batches, "patterns")), "patterns")
    succeeded = calls.filter(is_valid).select(
        "batch_id", "sent", F.col("answers").alias("patterns")
    )
    failed = calls.filter(~is_valid).withColumn("item", F.explode("sent"))
    return StageResult(
        succeeded if cached is None else succeeded.unionByName(cached),
        _format_unanswered(failed),
    )


def list_patterns(batches: DataFrame) -> DataFrame:
    """Return one row per pattern, with its number of hallucinated examples."""
    patterns = batches.select("batch_id", "sent", F.inline("patterns"))
    return patterns.withColumn(
        "invented_examples", count_hallucinated(F.col("examples"))
    ).drop("sent")


def analyze(batches: DataFrame, caller: Caller) -> StageResult:
    """Rate the severity of each ``template``. Its text and ``count`` come from the input, never from the response."""
    context = (
        F.concat(F.lit(_PATTERNS_PREFIX), F.to_json("patterns"))
        if "patterns" in batches.columns
        else None
    )
    answered, unanswered = _request_answers(batches, caller, "analysis", context)
    verdict_cols = [
        f"answer.{name}"
        for name in (
            "level",
            "patternName",
            "possibleRootCause",
            "impact",
            "relationships",
        )
    ]
    return StageResult(
        answered.select("batch_id", "item.template", "item.count", *verdict_cols),
        unanswered,
    )


def rank_within_batches(analyses: DataFrame) -> DataFrame:
    """Add ``rank`` within each batch by severity and count, rather than relying on the response order."""
    order_by = [-label_to_rank(SEVERITIES, F.col("level")), F.desc("count"), "template"]
    return analyses.withColumn(
        "rank", F.row_number().over(Window.partitionBy("batch_id").orderBy(*order_by))
    )


def rebatch(analyses: DataFrame) -> DataFrame:
    """Regroup a stage's results by ``batch_id`` as input for the next stage."""
    item = F.struct(*analyses.drop("batch_id").columns)
    return analyses.groupBy("batch_id").agg(
        F.sort_array(F.collect_list(item)).alias("sent")
    )


def plan_actions(batches: DataFrame, caller: Caller) -> StageResult:
    """Generate a remediation plan for each analysis, which must have at least ``template`` and ``level``."""
    answered, unanswered = _request_answers(batches, caller, "actions")
    text_fields = (
        "patternName",
        "immediateActions",
        "longTermFixes",
        "resources",
        "successCriteria",
    )
    plan_cols = [f"answer.{name}" for name in text_fields]
    priority = F.col("answer.priority").cast("int").alias("priority")
    return StageResult(
        answered.select("item.template", "item.level", priority, *plan_cols), unanswered
    )


def triage(batches: DataFrame, caller: Caller) -> StageResult:
    """Label each ``template_id`` from its statistics."""
    answered, unanswered = _request_answers(batches, caller, "triage")
    return StageResult(answered.select("item.template_id", "answer.label"), unanswered)


def accepted_levels(calls: DataFrame) -> DataFrame:
    """Return the ``template`` and ``level`` of every valid answer in stored analysis calls."""
    answered, _ = _match_valid_answers(calls, "analysis")
    return answered.select("item.template", "answer.level")


def report_unanswered(unanswered: DataFrame, output_dir: str) -> int:
    """Append timestamped unanswered items to ``output_dir``, log the most common errors, and return the item count."""
    unanswered, count = materialize_counted(unanswered)
    if count:
        configure_append(
            unanswered.withColumn("noted_at", F.current_timestamp()).write
        ).json(output_dir)
        error_counts = unanswered.groupBy("task", "reason", "error_text").count()
        logger = logging.getLogger(__name__)
        for task, reason, error_text, item_count in error_counts.orderBy(
            F.desc("count"), "error_text"
        ).take(_MAX_LOGGED_ERRORS):
            logger.error(
                "%s: %s for %d templates: %s",
                task,
                reason,
                item_count,
                error_text or "the call raised no error",
            )
        logger.error(
            "%d templates are still unanswered, and are listed in %s; run the job again",
            count,
            output_dir,
        )
    return count


def _request_answers(
    batches: DataFrame, caller: Caller, task: str, context: Column | None = None
) -> StageResult:
    """Return ``batch_id``, ``item`` and ``answer`` for each valid answer, from the call log or else a new request."""
    columns = ["batch_id", "item", "answer"]
    cached = None
    if (previous_calls := caller.earlier_calls(batches)) is not None:
        logged_answers = (
            _match_valid_answers(previous_calls, task)
            .results.groupBy("item")
            .agg(F.min("answer").alias("answer"))
        )
        items = batches.select("*", F.posexplode("sent").alias("slot", "item")).drop(
            "sent"
        )
        items = materialize(null_safe_join(items, logged_answers, ["item"], "left"))
        cached = items.filter("answer IS NOT NULL").select(*columns)
        pending = items.filter("answer IS NULL")
        sent = F.sort_array(F.collect_list(F.struct("slot", "item")))["item"].alias(
            "sent"
        )
        batches = pending.groupBy(*batches.drop("sent").columns).agg(sent)
    answered, unanswered = _match_valid_answers(
        caller.ask(with_prompt(batches, task, context).drop("patterns")), task
    )
    return StageResult(
        answered if cached is None else answered.select(*columns).union(cached),
        unanswered,
    )


def _match_valid_answers(calls: DataFrame, task: str) -> StageResult:
    """Match each requested ``item`` to its first valid ``answer``, ignoring answers that match no item."""
    key, is_valid = _ANSWER_VALIDATORS[task]
    matches = F.filter(
        "answers", lambda answer: (answer[key] == F.col("item")[key]) & is_valid(answer)
    )
    items = (
        with_answers(calls, task)
        .withColumn("item", F.explode("sent"))
        .withColumn("answer", F.get(matches, 0))
    )
    is_unanswered = F.col("answer").isNull()
    return StageResult(
        items.filter(~is_unanswered), _format_unanswered(items.filter(is_unanswered))
    )


def _format_unanswered(items: DataFrame) -> DataFrame:
    reason = F.coalesce("reason", F.lit("no_valid_answer")).alias("reason")
    return items.select(
        "task",
        "batch_id",
        F.to_json("item").alias("item"),
        reason,
        "attempts",
        "error_text",
    )
