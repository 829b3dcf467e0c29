"""Queries for root cause and impact analysis of errors."""

from pyspark.sql import DataFrame, SparkSession

from logloom.operators import episodes, failures, service_graph
from logloom.queries import sql_parts as sql
from logloom.queries.statistics import DATED_ROWS_SQL
from logloom.sources.tables import read_table, read_text_table


def error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each template's errors into bursts with a start time, end time and line count."""
    return episodes.error_bursts(read_table(spark, data_dir, "past_rows"))


ERROR_BURSTS_SQL = f"""
    WITH gaps AS (
        SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY template_id ORDER BY ts) AS gap
        FROM ({DATED_ROWS_SQL}) WHERE level = 'ERROR'
    ), bursts AS (
        SELECT *, count(*) FILTER (gap > 300000000) OVER (PARTITION BY template_id ORDER BY ts) AS burst FROM gaps
    )
    SELECT template_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS line_count,
        count(DISTINCT service) AS service_count
    FROM bursts GROUP BY template_id, burst HAVING line_count >= 3
"""


def template_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-occurring error templates, as evidence for relationships that a model can only suggest."""
    return episodes.cooccurring_errors(read_table(spark, data_dir, "past_rows"))


COOCCURRENCE_SQL = f"""
    WITH active AS (
        SELECT template_id, {sql.slot_start("ts", 60)} AS minute, count(*) OVER (PARTITION BY template_id) AS minutes
        FROM ({DATED_ROWS_SQL}) WHERE level = 'ERROR' GROUP BY 1, 2
    )
    SELECT a.template_id AS template_a, b.template_id AS template_b, count(*) AS minutes_together,
        count(*) * total / (a.minutes * b.minutes) AS lift
    FROM active a JOIN active b USING (minute), (SELECT count(DISTINCT minute) AS total FROM active)
    WHERE a.template_id < b.template_id GROUP BY 1, 2, a.minutes, b.minutes, total
    HAVING minutes_together >= 2 AND lift >= 2
"""


def stack_trace_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stack traces by service, exception and top frame, regardless of log level."""
    return failures.stack_trace_groups(_read_raw_lines(spark, data_dir))


STACK_TRACE_GROUPS_SQL = f"""
    WITH traces AS (
        SELECT service, ts, {sql.json_text("doc", "stack")} AS stack,
            list_transform(string_split(stack, chr(10)), lambda line: ltrim(line, ' ' || chr(9))) AS lines
        FROM {sql.events()} WHERE stack <> ''
    )
    SELECT service, CASE WHEN NOT starts_with(lines[1], 'at ') THEN split_part(lines[1], ':', 1) END AS exception,
        regexp_replace(frames[1][4:], '[0-9]+', '#', 'g') AS top_frame, count(*) AS event_count,
        max(len(frames))::INT AS max_depth, min(ts) AS first_seen, max(ts) AS last_seen
    FROM (SELECT *, list_filter(lines, lambda line: starts_with(line, 'at ')) AS frames FROM traces) GROUP BY 1, 2, 3
"""


def error_user_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests and users affected by each error pattern."""
    return failures.user_impact(_read_raw_lines(spark, data_dir))


USER_IMPACT_SQL = f"""
    WITH parsed AS {sql.events()}, owners AS (
        SELECT request_id, min(user_id) AS owner FROM parsed GROUP BY request_id HAVING count(DISTINCT user_id) = 1
    )
    SELECT service, {sql.masked("message")} AS pattern, count(*) AS error_count,
        count(DISTINCT request_id) AS request_count, count(DISTINCT coalesce(user_id, owner)) AS user_count
    FROM parsed LEFT JOIN owners USING (request_id) WHERE level = 'ERROR' GROUP BY 1, 2
"""


def alert_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each metric alert, summarize the errors its target service logged in the preceding ten minutes."""
    return failures.alert_context(_read_raw_lines(spark, data_dir))


ALERT_CONTEXT_SQL = f"""
    WITH parsed AS {sql.events()}, alerts AS (
        SELECT line_id, ts, {sql.json_text("doc", "metric")} AS metric, target_service FROM parsed
        WHERE ts IS NOT NULL AND metric IS NOT NULL AND target_service IS NOT NULL
            AND {sql.json_number("doc", "value")} > {sql.json_number("doc", "threshold")}
    )
    SELECT alerts.*, count(error.ts) AS error_count, min(error.ts) AS first_error_at,
        first(error.message ORDER BY error.ts, error.line_id) AS first_error_message
    FROM alerts LEFT JOIN (FROM parsed WHERE level = 'ERROR') error ON error.service = alerts.target_service
        AND epoch_us(alerts.ts) - epoch_us(error.ts) BETWEEN 0 AND 600000000
    GROUP BY 1, 2, 3, 4
"""


def service_failure_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate failed calls into edges from the calling service to the target service."""
    return service_graph.build_failure_edges(_read_raw_lines(spark, data_dir))


FAILURE_EDGES_SQL = f"""
    SELECT service, target_service, count(*) AS failure_count, count(DISTINCT request_id) AS request_count,
        first(error_type ORDER BY of_type DESC, error_type) AS commonest_error_type,
        min(ts) AS first_seen, max(ts) AS last_seen
    FROM (
        SELECT *, count(error_type) OVER (PARTITION BY service, target_service, error_type) AS of_type
        FROM {sql.events()} WHERE level = 'ERROR' AND service IS NOT NULL AND target_service IS NOT NULL
    ) GROUP BY service, target_service
"""


def root_cause_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an hourly root cause score per service; services at the end of failing call chains score high."""
    return service_graph.rank_root_causes(_read_raw_lines(spark, data_dir))


def _read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_table(spark, data_dir, "raw_lines")
