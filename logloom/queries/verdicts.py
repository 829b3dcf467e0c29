"""Queries that apply historical verdicts and triage labels to the structured log table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from logloom.operators import verdicts
from logloom.plans.housekeeping import run_noise_filter
from logloom.queries import REPORT_DAY
from logloom.queries import sql_parts as sql
from logloom.session import new_workspace_path
from logloom.sources.tables import read_table

_SEVERITY_SQL = "list_position(['INFO', 'WARNING', 'ERROR', 'CRITICAL'], level)"


def current_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest verdict per template, flagging those the model assigned inconsistent levels."""
    return verdicts.get_latest_verdicts(read_table(spark, data_dir, "past_analyses"))


LATEST_VERDICTS_SQL = f"""
    SELECT template, level, line_count, run_at, possible_root_cause, count(*) OVER same AS verdict_count,
        count(DISTINCT level) OVER same > 1 AS wavering
    FROM past_analyses WHERE template IS NOT NULL AND {_SEVERITY_SQL} > 0
    WINDOW same AS (PARTITION BY template)
    QUALIFY 1 = row_number() OVER (
        same ORDER BY run_at DESC, {_SEVERITY_SQL} DESC, line_count DESC NULLS LAST, possible_root_cause NULLS LAST)
"""


def prioritize_analyses(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Rank all analysed templates by severity, then by seven-day volume, both descending."""
    return verdicts.prioritize_verdicts(
        current_verdicts(spark, data_dir), read_table(spark, data_dir, "past_rows"), day
    )


PRIORITIES_SQL = f"""
    SELECT *, row_number() OVER (ORDER BY {_SEVERITY_SQL} DESC, cnt_7d DESC, template) AS place
    FROM (
        SELECT template, verdict.level, count(ts) AS cnt_7d, count(DISTINCT service) AS service_count
        FROM ({LATEST_VERDICTS_SQL}) verdict LEFT JOIN past_rows
            ON template_text = template AND DATE '{REPORT_DAY}' - {sql.utc_date("ts")} BETWEEN 0 AND 6
        GROUP BY 1, 2
    )
"""


def severity_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily volume per service and severity, with a count of severe messages logged at DEBUG or INFO."""
    return verdicts.compute_severity_exposure(
        read_table(spark, data_dir, "past_rows"), current_verdicts(spark, data_dir)
    )


SEVERITY_EXPOSURE_SQL = f"""
    SELECT {sql.utc_date("ts")} AS event_date, service, coalesce(verdict.level, 'UNRATED') AS severity,
        count(*) AS line_count, count(DISTINCT template_text) AS template_count,
        count(*) FILTER (verdict.level IN ('ERROR', 'CRITICAL') AND past_rows.level IN ('DEBUG', 'INFO')) AS understated
    FROM past_rows LEFT JOIN ({LATEST_VERDICTS_SQL}) verdict ON template_text = template GROUP BY 1, 2, 3
"""


def noise_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rows whose template was not labelled NOISE at event time, and return the savings per service."""
    logs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("past_rows", "triage_labels")
    )
    return run_noise_filter(logs_df, labels_df, new_workspace_path(spark, "kept-rows"))


NOISE_SAVINGS_SQL = f"""
    WITH labels AS (
        SELECT template_id, label_date, bool_and(label = 'NOISE') AS is_noise FROM triage_labels
        WHERE label IN ('IMPORTANT', 'SUSPICIOUS', 'NOISE') GROUP BY 1, 2
    ), labelled AS (
        SELECT service, message, (
            SELECT arg_max(is_noise, label_date) FROM labels
            WHERE labels.template_id = past_rows.template_id AND label_date < {sql.utc_date("ts")}) AS is_noise
        FROM past_rows
    )
    SELECT service, count(*) AS line_count, count(*) FILTER (is_noise) AS dropped,
        count(*) FILTER (is_noise IS NULL) AS unlabelled,
        coalesce(sum(strlen(message)) FILTER (is_noise), 0)::BIGINT AS dropped_bytes
    FROM labelled GROUP BY service
"""
