"""Queries over recorded language model calls: outcomes, responses and cost."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators.enrichment import replies
from logloom.operators.enrichment.calls import replay_recorded
from logloom.plans.housekeeping import split_recorded_calls
from logloom.queries import sql_parts as sql
from logloom.session import new_workspace_path
from logloom.sources.tables import read_table, read_text_table

_REPLIES_SQL = f"""
    SELECT *, {sql.json_text(sql.json_value("body"), "content[0].text")} AS reply, {sql.json_value("reply")} AS doc,
        json_extract(doc, CASE WHEN task IN ('patterns', 'actions') THEN '$.' || task ELSE '$' END) AS elements,
        list_transform(sent, lambda item: item.template) AS sent_templates
    FROM model_calls
"""

_ANSWERS_SQL = f"""
    SELECT * FROM (
        SELECT call_id, task, sent_templates, unnest(items) AS item, generate_subscripts(items, 1)::INT AS item_no
        FROM (SELECT *, json_extract(elements, '$[*]') AS items FROM ({_REPLIES_SQL}) WHERE error_text IS NULL)
    ) WHERE json_type(item) = 'OBJECT'
"""


def _fields_sql(extract_field, *field_names: str) -> str:
    return ", ".join(f"{extract_field('item', name)} AS {name}" for name in field_names)


def retry_throttled_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's outcome under the retry policy, replaying recorded calls in place of the live service."""
    return replay_recorded(read_table(spark, data_dir, "model_calls"))


RETRY_OUTCOMES_SQL = """
    WITH tries AS (
        SELECT *, (row_number() OVER (PARTITION BY batch_id ORDER BY call_id))::INT AS attempts,
            count(*) OVER (PARTITION BY batch_id) AS recorded,
            coalesce(contains(error_text, 'ThrottlingException'), false) AS throttled
        FROM model_calls
    )
    SELECT batch_id,
        CASE WHEN error_text IS NULL THEN 'ok' WHEN NOT throttled THEN 'failed'
            WHEN attempts = 5 THEN 'exhausted' ELSE 'pending' END AS outcome,
        attempts, call_id AS last_call_id, (2 ** (attempts + throttled::INT) - 2)::INT AS backoff_seconds
    FROM tries WHERE NOT throttled OR attempts IN (5, recorded)
    QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY attempts) = 1
"""


def parse_analysis_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse analyses from model responses into exactly the seven expected fields."""
    return _read_answers(spark, data_dir, "analysis").drop("sent")


ANALYSIS_REPLIES_SQL = f"""
    SELECT call_id, item_no, {_fields_sql(sql.json_text, "patternName", "template", "level")},
        {_fields_sql(sql.json_integer, "count")},
        {_fields_sql(sql.json_text, "possibleRootCause", "impact", "relationships")}
    FROM ({_ANSWERS_SQL}) WHERE task = 'analysis'
"""


def parse_pattern_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse patterns from model responses and count hallucinated examples (those not in the batch)."""
    patterns = _read_answers(spark, data_dir, "patterns")
    return patterns.withColumn(
        "invented_examples", replies.count_hallucinated(F.col("examples"))
    ).drop("sent")


PATTERN_REPLIES_SQL = f"""
    SELECT call_id, item_no, {_fields_sql(sql.json_text, "name", "description")},
        {_fields_sql(sql.json_texts, "examples", "questions")},
        coalesce(len(list_filter(examples, lambda text: NOT list_contains(sent_templates, text))), 0)::INT
            AS invented_examples
    FROM ({_ANSWERS_SQL}) WHERE task = 'patterns'
"""


def parse_action_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse actions from model responses and flag whether each action's template was in the batch."""
    actions = _read_answers(spark, data_dir, "actions")
    return actions.withColumn("was_sent", replies.was_sent(F.col("template"))).drop(
        "sent"
    )


ACTION_REPLIES_SQL = f"""
    SELECT call_id, item_no, {_fields_sql(sql.json_text, "patternName", "template")},
        {_fields_sql(sql.json_integer, "priority")},
        {_fields_sql(sql.json_texts, "immediateActions", "longTermFixes", "resources")},
        {_fields_sql(sql.json_text, "successCriteria")},
        coalesce(list_contains(sent_templates, template), false) AS was_sent
    FROM ({_ANSWERS_SQL}) WHERE task = 'actions'
"""


def failed_model_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write failed and usable calls separately, and return the failed calls with their failure reason."""
    failed = split_recorded_calls(
        read_text_table(spark, data_dir, "model_calls"),
        new_workspace_path(spark, "calls"),
    )
    return failed.select(
        "call_id",
        "batch_id",
        "task",
        "reason",
        F.array_size("sent").alias("template_count"),
    )


FAILED_CALLS_SQL = f"""
    SELECT call_id, batch_id, task,
        CASE WHEN contains(error_text, 'ThrottlingException') THEN 'throttled'
            WHEN error_text IS NOT NULL THEN 'call_error' WHEN reply IS NULL THEN 'no_text'
            WHEN doc IS NULL THEN 'not_json' WHEN json_type(elements) IS DISTINCT FROM 'ARRAY' THEN 'wrong_shape'
        END AS reason,
        len(sent)::INT AS template_count
    FROM ({_REPLIES_SQL}) WHERE reason IS NOT NULL
"""


def validate_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each response against its batch.

    Flags missing, hallucinated or duplicate templates, unknown levels and count mismatches.
    """
    return replies.validate_analyses(
        replies.with_reply(read_text_table(spark, data_dir, "model_calls"))
    )


VALIDATED_ANALYSES_SQL = f"""
    WITH mentions AS (
        SELECT call_id, template, level, count, true AS answered FROM ({ANALYSIS_REPLIES_SQL})
        UNION ALL
        SELECT call_id, item.template, NULL, item.count, false FROM (
            SELECT call_id, unnest(sent) AS item FROM ({_REPLIES_SQL})
            WHERE task = 'analysis' AND error_text IS NULL AND json_type(elements) = 'ARRAY')
    )
    SELECT call_id, template, (count(*) FILTER (answered))::INT AS answer_count,
        CASE WHEN bool_and(answered) THEN 'invented' WHEN answer_count = 0 THEN 'missing'
            WHEN answer_count > 1 THEN 'repeated'
            WHEN coalesce(max(level), '') NOT IN ('INFO', 'WARNING', 'ERROR', 'CRITICAL') THEN 'bad_level'
            WHEN NOT list_has_any(list(concat(count)) FILTER (answered), list(concat(count)) FILTER (NOT answered))
                THEN 'wrong_count'
        END AS problem
    FROM mentions GROUP BY call_id, template
"""


def model_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report model usage per day and task: calls, throttling, errors and tokens."""
    return replies.usage_report(read_table(spark, data_dir, "model_calls"))


MODEL_USAGE_SQL = f"""
    SELECT {sql.utc_date("called_at")} AS call_date, task, count(*) AS call_count,
        count(DISTINCT batch_id) AS batch_count,
        count(*) FILTER (contains(error_text, 'ThrottlingException')) AS throttled,
        count(error_text) - throttled AS other_errors,
        coalesce(sum({sql.json_integer("doc", "usage.input_tokens")}), 0)::BIGINT AS input_tokens,
        coalesce(sum({sql.json_integer("doc", "usage.output_tokens")}), 0)::BIGINT AS output_tokens
    FROM (SELECT *, {sql.json_value("body")} AS doc FROM model_calls) GROUP BY 1, 2
"""


def _read_answers(spark: SparkSession, data_dir: str, task: str) -> DataFrame:
    calls = replies.with_reply(read_text_table(spark, data_dir, "model_calls"))
    return replies.flatten_answers(calls, task).select(
        "call_id", "item_no", *replies.ANSWER_FIELDS[task], "sent"
    )
