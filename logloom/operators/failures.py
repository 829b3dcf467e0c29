"""Error analysis on raw log lines: stack trace grouping, user impact and alert correlation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.json_values import may_contain_key
from logloom.functions.times import MICROS_PER_SECOND
from logloom.operators.core.joins import null_safe_join
from logloom.operators.core.ordering import HOT_GROUP_ROWS, with_preceding_aggregates
from logloom.operators.core.projection import with_columns_no_pushdown
from logloom.operators.events import parse_events
from logloom.operators.patterns import with_masked
from logloom.session import materialize
from logloom.settings import DEFAULTS, Settings

_STACK_FRAME_PATTERN = r"(?:\A|\n)[ \t]*+at "


def stack_trace_groups(lines: DataFrame) -> DataFrame:
    """Group stack traces of any log level by service, exception and top frame (with numbers masked)."""
    stack = F.col("stack")
    events = parse_events(
        lines.filter(may_contain_key(F.col("raw"), "stack")), ["ts", "service", "stack"]
    )
    traces = events.filter(stack != "").withColumn(
        "depth", F.regexp_count(stack, F.lit(_STACK_FRAME_PATTERN))
    )
    exception = F.when(
        ~stack.rlike(r"^[ \t]*+at "), F.regexp_extract(stack, r"^[ \t]*+([^:\n]*+)", 1)
    )
    top_frame = F.regexp_replace(
        F.regexp_extract(stack, _STACK_FRAME_PATTERN + r"([^\n]*+)", 1), "[0-9]+", "#"
    )
    return traces.groupBy(
        "service",
        exception.alias("exception"),
        F.when(F.col("depth") > 0, top_frame).alias("top_frame"),
    ).agg(
        F.count("*").alias("event_count"),
        F.max("depth").alias("max_depth"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )


def user_impact(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count errors, distinct requests and distinct users per service and masked error message.

    An error without a ``user_id`` is attributed to its request's user, if the request has exactly one.
    """
    is_error = F.col("level") == "ERROR"
    has_request_and_user = (
        F.col("request_id").isNotNull() & F.col("user_id").isNotNull()
    )
    events = materialize(
        parse_events(lines, ["service", "level", "message", "request_id", "user_id"])
        .filter(is_error | has_request_and_user)
        .select(
            "request_id",
            "user_id",
            F.when(is_error, F.struct("service", "message")).alias("error"),
        )
    )
    errors = events.filter(F.col("error").isNotNull()).select(
        "request_id", "user_id", "error.*"
    )
    errors = with_columns_no_pushdown(
        with_masked(errors, "message", settings), {"pattern": F.col("masked")}
    )
    error_counts = errors.groupBy("service", "pattern", "request_id", "user_id").count()
    request_users = (
        events.filter(has_request_and_user)
        .groupBy("request_id")
        .agg(
            F.when(F.min("user_id") == F.max("user_id"), F.min("user_id")).alias(
                "sole_user"
            )
        )
    )
    return (
        null_safe_join(error_counts, request_users, ["request_id"], "left")
        .groupBy("service", "pattern")
        .agg(
            F.sum("count").alias("error_count"),
            F.count_distinct("request_id").alias("request_count"),
            F.count_distinct(F.coalesce("user_id", "sole_user")).alias("user_count"),
        )
    )


def alert_context(
    lines: DataFrame, lookback_seconds: int = 600, hot_rows: int = HOT_GROUP_ROWS
) -> DataFrame:
    """For each threshold breach, return the target service's error count and first error in the lookback window.

    To avoid a range join between alerts and errors, each service's events are scanned once in reverse time order,
    with a marker row at both boundaries of every lookback window. The error count is the difference between the
    running counts at the two markers, and the last error scanned is the earliest.
    """
    fields = ["ts", "service", "level", "message", "metric", "target_service"]
    is_error = (F.col("level") == "ERROR") & F.col("service").isNotNull()
    is_alert = (
        F.col("metric").isNotNull()
        & F.col("target_service").isNotNull()
        & (F.col("value") > F.col("threshold"))
    )
    events = materialize(
        parse_events(lines, fields, numbers=["value", "threshold"])
        .filter(F.col("ts").isNotNull() & (is_error | is_alert))
        .select("line_id", *fields, "value", "threshold")
    )
    # On timestamp ties, the window end marker (-1) sorts before errors (0), and the start marker (1) after them.
    age = -F.unix_micros("ts")
    errors = events.filter(is_error).select(
        "service",
        age.alias("age"),
        F.lit(0).alias("side"),
        "line_id",
        F.struct("ts", "message").alias("error"),
    )
    markers = (
        events.filter(is_alert)
        .select(F.col("target_service").alias("service"), "line_id", "ts", "metric")
        .withColumn("side", F.explode(F.lit([-1, 1])))
        .withColumn(
            "age",
            age
            + F.when(F.col("side") > 0, lookback_seconds * MICROS_PER_SECOND).otherwise(
                0
            ),
        )
    )
    running_totals = with_preceding_aggregates(
        errors.unionByName(markers, allowMissingColumns=True),
        ["service"],
        ["age", "side", F.bitwise_not("line_id")],
        totals={"errors_passed": (F.col("side") == 0).cast("int")},
        latest={"error": F.col("error")},
        hot_rows=hot_rows,
    )
    error_count = F.sum(F.col("errors_passed") * F.col("side"))
    first_error = F.when(error_count > 0, F.max_by("error", "side"))
    return (
        running_totals.filter(F.col("side") != 0)
        .groupBy("line_id", "ts", "metric", F.col("service").alias("target_service"))
        .agg(
            error_count.alias("error_count"),
            first_error["ts"].alias("first_error_at"),
            first_error["message"].alias("first_error_message"),
        )
    )
