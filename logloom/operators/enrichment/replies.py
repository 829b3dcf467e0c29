"""Parse and validate model replies. This needs no shuffle, as each call row holds both the batch and its reply.

Call rows have ``task``, ``sent``, ``error_text`` and ``reply`` columns. Use ``with_reply`` to extract ``reply``
from a recorded response ``body``.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.json_values import (
    as_array,
    as_integer,
    as_text,
    as_texts,
    is_object,
    get_field,
    parse_wrapped_value,
    unwrap_value,
)
from logloom.functions.levels import SEVERITIES
from logloom.functions.times import utc_date
from logloom.operators.core.projection import with_columns_no_pushdown
from logloom.operators.enrichment.models import ThrottlingException
from logloom.operators.events import with_json_object

THROTTLED = ThrottlingException.__name__

# Answer schema for each task, mapping field names to JSON type converters.
ANSWER_FIELDS: Mapping[str, Mapping[str, Callable[[Column], Column]]] = {
    "patterns": {
        "name": as_text,
        "description": as_text,
        "examples": as_texts,
        "questions": as_texts,
    },
    "analysis": {
        "patternName": as_text,
        "template": as_text,
        "level": as_text,
        "count": as_integer,
        "possibleRootCause": as_text,
        "impact": as_text,
        "relationships": as_text,
    },
    "actions": {
        "patternName": as_text,
        "template": as_text,
        "priority": as_integer,
        "immediateActions": as_texts,
        "longTermFixes": as_texts,
        "resources": as_texts,
        "successCriteria": as_text,
    },
    "triage": {"template_id": as_text, "label": as_text},
}
_TASKS_WITH_WRAPPED_ARRAY = ("patterns", "actions")


def with_reply(calls: DataFrame) -> DataFrame:
    """Extract the text of the first content block in the response ``body`` as ``reply``."""
    text = as_text(get_field(F.col("object.content"), "[0].text"))
    return (
        with_json_object(calls, "body", ["content"])
        .withColumn("reply", text)
        .drop("object")
    )


def with_elements(calls: DataFrame) -> DataFrame:
    """Parse each reply into an ``elements`` array of variants, or set a failure ``reason`` if it is unusable.

    Replies may contain duplicate JSON keys, in which case the last value is used. Spark only supports this
    through a session-level setting, which this function enables.
    """
    calls.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    reply = F.col("reply")
    value = F.col("_value")
    error = F.col("error_text")
    parsed = calls.withColumn("_value", parse_wrapped_value(reply)).withColumn(
        "_value", unwrap_value(value, reply)
    )
    array = value
    for task in _TASKS_WITH_WRAPPED_ARRAY:
        array = F.when(F.col("task") == task, get_field(value, task)).otherwise(array)
    reason = (
        F.when(error.contains(THROTTLED), "throttled")
        .when(error.isNotNull(), "call_error")
        .when(reply.isNull(), "no_text")
        .when(value.isNull(), "not_json")
        .when(F.col("elements").isNull(), "wrong_shape")
    )
    unwrapped = parsed.withColumn("elements", F.when(error.isNull(), as_array(array)))
    return with_columns_no_pushdown(
        unwrapped, {"elements": F.col("elements"), "reason": reason}
    ).drop("_value")


def conform_to_schema(element: Column, task: str) -> Column:
    """Build a struct with the task's schema. Missing or mistyped fields become null, and extra keys are dropped."""
    return F.struct(
        *(
            convert(get_field(element, name)).alias(name)
            for name, convert in ANSWER_FIELDS[task].items()
        )
    )


def with_answers(calls: DataFrame, task: str) -> DataFrame:
    """Filter calls to ``task`` and add ``reason`` and ``answers``, the reply objects conformed to its schema."""
    answers = F.transform(
        F.filter("elements", is_object),
        lambda element: conform_to_schema(element, task),
    )
    return with_columns_no_pushdown(
        with_elements(calls.filter(F.col("task") == task)), {"answers": answers}
    ).drop("elements")


def flatten_answers(calls: DataFrame, task: str) -> DataFrame:
    """Explode usable replies into one row per object, with the task's fields and 1-based array index ``item_no``."""
    elements = with_elements(calls.filter(F.col("task") == task)).select(
        *calls.columns, F.posexplode("elements")
    )
    return (
        elements.filter(is_object(F.col("col")))
        .withColumn("answer", conform_to_schema(F.col("col"), task))
        .select(*calls.columns, (F.col("pos") + 1).alias("item_no"), "answer.*")
    )


def was_sent(template: Column) -> Column:
    return F.coalesce(F.array_contains("sent.template", template), F.lit(False))


def count_hallucinated(examples: Column) -> Column:
    """Count the examples that do not match any template in the input batch."""
    return F.coalesce(
        F.array_size(F.filter(examples, lambda example: ~was_sent(example))), F.lit(0)
    )


def validate_analyses(calls: DataFrame) -> DataFrame:
    """Report the answer count and any ``problem`` for each template sent or returned in a usable analysis call."""
    usable_calls = with_answers(calls, "analysis").filter(F.col("reason").isNull())
    templates = usable_calls.withColumn(
        "template", F.explode(F.array_union("sent.template", "answers.template"))
    )

    def matches_template(item: Column) -> Column:
        return item["template"].eqNullSafe(F.col("template"))

    matched = templates.withColumns(
        {name: F.filter(name, matches_template) for name in ("sent", "answers")}
    )
    answer = F.get("answers", 0)
    answer_count = F.array_size("answers")
    problem = (
        F.when(F.array_size("sent") == 0, "invented")
        .when(answer_count == 0, "missing")
        .when(answer_count > 1, "repeated")
        .when(
            answer["level"].isNull() | ~answer["level"].isin(*SEVERITIES), "bad_level"
        )
        .when(
            ~F.exists("sent", lambda item: item["count"].eqNullSafe(answer["count"])),
            "wrong_count",
        )
    )
    return matched.select(
        "call_id",
        "template",
        answer_count.alias("answer_count"),
        problem.alias("problem"),
    )


def last_valid_analyses(calls: DataFrame) -> DataFrame:
    """Return each ``template`` sent for analysis with its maximum ``count`` and latest valid analysis, if any."""
    sent_templates = (
        calls.filter(F.col("task") == "analysis")
        .select(F.inline("sent"))
        .dropna(subset="template")
    )
    valid = flatten_answers(calls, "analysis").filter(
        was_sent(F.col("template")) & F.col("level").isin(*SEVERITIES)
    )
    analysis = F.struct(
        *(
            name
            for name in ANSWER_FIELDS["analysis"]
            if name not in ("template", "count")
        )
    )
    latest = valid.groupBy("template").agg(
        F.max_by(analysis, F.struct("called_at", "call_id", "item_no")).alias("last")
    )
    counts = sent_templates.groupBy("template").agg(F.max("count").alias("count"))
    return counts.join(latest, "template", "left").select("template", "count", "last.*")


def usage_report(calls: DataFrame) -> DataFrame:
    """Aggregate call, batch, throttling, error and token counts by UTC date and task."""
    is_throttled = F.col("error_text").contains(THROTTLED)
    token_totals = [
        F.coalesce(
            F.sum(as_integer(get_field(F.col("object.usage"), name))), F.lit(0)
        ).alias(name)
        for name in ("input_tokens", "output_tokens")
    ]
    return (
        with_json_object(calls, "body", ["usage"])
        .groupBy(utc_date(F.col("called_at")).alias("call_date"), "task")
        .agg(
            F.count("*").alias("call_count"),
            F.count_distinct("batch_id").alias("batch_count"),
            F.count_if(is_throttled).alias("throttled"),
            F.count_if(~is_throttled).alias("other_errors"),
            *token_totals,
        )
    )
