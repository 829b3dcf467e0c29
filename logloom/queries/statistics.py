"""Queries for counts, trends and samples over the structured log table."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from logloom.operators import statistics, trends
from logloom.operators.relations import remap_to_generalized_templates
from logloom.plans.statistics import backfill_stats, run_daily_stats
from logloom.queries import REPORT_DAY
from logloom.queries import sql_parts as sql
from logloom.session import new_workspace_path
from logloom.sources.tables import read_table

SPIKE_DETECTION_START = datetime(2026, 2, 16, tzinfo=UTC)

DATED_ROWS_SQL = f"""
    SELECT *, {sql.utc_date("ts")} AS day, DATE '{REPORT_DAY}' - day AS days_ago FROM past_rows
    WHERE ts IS NOT NULL AND template_id IS NOT NULL
"""


def template_stats_backfill(
    spark: SparkSession, data_dir: str, end_date: date = REPORT_DAY
) -> DataFrame:
    """Backfill ``template_stats`` for the full history, including days with no log activity."""
    return backfill_stats(
        _read_past_rows(spark, data_dir),
        new_workspace_path(spark, "template-stats"),
        end_date,
    )


ALL_STATS_SQL = f"""
    WITH dated AS ({DATED_ROWS_SQL}), dates AS (
        SELECT DISTINCT day + ahead::INT AS date FROM dated, range(7) AS week(ahead) WHERE ahead <= days_ago
    ), pairs AS (
        SELECT date, template_id, service, min(template_text) AS template_text,
            count(*) FILTER (day = date) AS cnt_24h, count(*) FILTER (day > date - 7) AS cnt_7d,
            min(ts) AS first_seen, max(ts) AS last_seen
        FROM dates JOIN dated ON day <= date GROUP BY 1, 2, 3 HAVING cnt_7d > 0
    )
    SELECT date::VARCHAR AS date, template_id, service, template_text, cnt_24h, cnt_7d,
        1 - cnt_7d / sum(cnt_7d) OVER (PARTITION BY pairs.date) AS rarity, first_seen, last_seen
    FROM pairs
"""


def template_stats_job(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Write ``template_stats`` for ``day``: rolling counts, rarity, and first-seen and last-seen timestamps."""
    return run_daily_stats(
        _read_past_rows(spark, data_dir),
        new_workspace_path(spark, "template-stats"),
        day,
    )


DAILY_STATS_SQL = f"SELECT * FROM ({ALL_STATS_SQL}) WHERE date = '{REPORT_DAY}'"


def stats_for_triage(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return the daily triage input: the stored statistics for ``day``, aggregated per template across services."""
    return statistics.stats_for_date(template_stats_job(spark, data_dir, day), day)


TRIAGE_STATS_SQL = f"""
    SELECT template_id, min(template_text) AS template_text, sum(cnt_24h)::BIGINT AS cnt_24h,
        sum(cnt_7d)::BIGINT AS cnt_7d, 1 - sum(cnt_7d) / sum(sum(cnt_7d)) OVER () AS rarity
    FROM ({DAILY_STATS_SQL}) GROUP BY template_id
"""


def consolidated_template_stats(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Compute daily statistics under each template's most general form, so generalization preserves its history."""
    return statistics.stats_of_day(
        remap_to_generalized_templates(_read_past_rows(spark, data_dir)), day
    )


CONSOLIDATED_STATS_SQL = f"""
    WITH texts AS (
        SELECT template_text, string_split(template_text, ' ') AS parts, min(template_id) AS id FROM past_rows
        WHERE template_id IS NOT NULL AND template_text <> '' GROUP BY template_text
    ), widest AS (
        SELECT narrow.template_text, wide.template_text AS wide_text, wide.id AS wide_id
        FROM texts narrow JOIN texts wide ON {sql.covers("wide.parts", "narrow.parts")}
        QUALIFY 1 = row_number() OVER (
            PARTITION BY narrow.template_text ORDER BY {sql.wildcards("wide.parts")} DESC, wide_text)
    ), rekeyed_rows AS (
        SELECT coalesce(wide_id, template_id) AS template_id, coalesce(wide_text, template_text) AS template_text,
            ts, service
        FROM past_rows LEFT JOIN widest USING (template_text) WHERE past_rows.template_id IS NOT NULL
    )
    {DAILY_STATS_SQL.replace("past_rows", "rekeyed_rows")}
"""


def template_novelty(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Find templates that are new, have reappeared or have stopped occurring on ``day``."""
    return trends.detect_template_novelty(_read_past_rows(spark, data_dir), day)


NOVELTY_SQL = f"""
    SELECT template_id,
        CASE WHEN max(days_ago) = 0 THEN 'new'
            WHEN min(days_ago) = 0 AND count(*) FILTER (days_ago BETWEEN 1 AND 7) = 0 THEN 'returned'
            WHEN min(days_ago) > 0 AND count(DISTINCT day) FILTER (days_ago <= 7) >= 5 THEN 'silent' END AS status,
        count(*) FILTER (days_ago = 0) AS cnt_24h, min(ts) AS first_seen, max(ts) AS last_seen
    FROM ({DATED_ROWS_SQL}) WHERE days_ago >= 0 GROUP BY template_id HAVING status IS NOT NULL
"""


def rarest_templates(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return the ten rarest templates per service over the last seven days, each with an example message."""
    return trends.find_rarest_templates(_read_past_rows(spark, data_dir), day)


RAREST_TEMPLATES_SQL = f"""
    SELECT service,
        (row_number() OVER (PARTITION BY service ORDER BY count(*), max(ts) DESC, template_id))::INT AS place,
        template_id, count(*) AS cnt_7d, max(ts) AS last_seen,
        first(message ORDER BY ts DESC, message NULLS LAST) AS example
    FROM ({DATED_ROWS_SQL}) WHERE days_ago BETWEEN 0 AND 6 GROUP BY service, template_id QUALIFY place <= 10
"""


def noisiest_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent templates per service and day, with their message bytes and share of lines."""
    return trends.find_most_frequent_templates(_read_past_rows(spark, data_dir))


MOST_FREQUENT_TEMPLATES_SQL = f"""
    SELECT day AS event_date, service, (row_number() OVER (same ORDER BY count(*) DESC, template_id))::INT AS place,
        template_id, count(*) AS line_count, coalesce(sum(strlen(message)), 0)::BIGINT AS message_bytes,
        count(*) / sum(count(*)) OVER same AS share
    FROM ({DATED_ROWS_SQL}) GROUP BY day, service, template_id
    WINDOW same AS (PARTITION BY day, service) QUALIFY place <= 5
"""


def template_spikes(
    spark: SparkSession, data_dir: str, start_time: datetime = SPIKE_DETECTION_START
) -> DataFrame:
    """Detect hours in which a template's count spikes above its baseline from the preceding seven days."""
    return trends.detect_spikes(_read_past_rows(spark, data_dir), start_time)


SPIKES_SQL = f"""
    SELECT template_id, hour_start, line_count, total / 168 AS baseline_mean,
        sqrt(168 * squares - total * total) / 168 AS baseline_sd
    FROM (
        SELECT template_id, {sql.slot_start("ts", 3600)} AS hour_start, count(*) AS line_count,
            coalesce(sum(count(*)) OVER week, 0) AS total, coalesce(sum(count(*) * count(*)) OVER week, 0) AS squares
        FROM ({DATED_ROWS_SQL}) GROUP BY 1, 2
        WINDOW week AS (
            PARTITION BY template_id ORDER BY epoch(hour_start) RANGE BETWEEN 168 * 3600 PRECEDING AND 1 PRECEDING)
    )
    WHERE hour_start >= '{SPIKE_DETECTION_START}' AND line_count >= 3 AND line_count > baseline_mean + 4 * baseline_sd
"""


def sample_rows_per_template(
    spark: SparkSession, data_dir: str, size: int = 10, seed: int = 1
) -> DataFrame:
    """Take a random sample stratified by template, so that rare templates are represented alongside common ones."""
    logs_df = _read_past_rows(spark, data_dir).select(
        "template_id", "ts", "service", "message"
    )
    return trends.sample_per_template(logs_df, size, seed)


def _read_past_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "past_rows")
