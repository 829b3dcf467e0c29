"""Storage queries: retention tiers, incomplete runs and exports."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from logloom.operators import storage
from logloom.plans.export import export_query, read_export
from logloom.plans.housekeeping import run_retention
from logloom.queries import REPORT_DAY
from logloom.queries import sql_parts as sql
from logloom.session import new_workspace_path
from logloom.sources.tables import read_table

LISTING_DAY = date(2026, 3, 21)

_ROWS_BY_LEVEL_SQL = """
    SELECT ts, service, template_id, message FROM past_rows WHERE level = :level AND ts >= :since AND ts < :until
"""


def retention_tiers(
    spark: SparkSession, data_dir: str, as_of: date = LISTING_DAY
) -> DataFrame:
    """Classify each stored file as hot, cold or expired, and write separate lists of retained and expired files."""
    tiers = run_retention(
        read_table(spark, data_dir, "stored_objects"),
        new_workspace_path(spark, "retention"),
        as_of,
    )
    return tiers.select("store", "file_path", "size_bytes", "age_days", "tier")


RETENTION_TIERS_SQL = f"""
    SELECT store, file_path, size_bytes, (DATE '{LISTING_DAY}' - {sql.utc_date("created_at")})::INT AS age_days,
        CASE WHEN age_days >= 365 THEN 'expired' WHEN age_days >= if(store = 'enriched', 90, 30) THEN 'cold'
            ELSE 'hot' END AS tier
    FROM stored_objects
"""


def unfinished_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mining runs whose log or summary output is missing or incomplete."""
    return storage.find_incomplete_runs(read_table(spark, data_dir, "stored_objects"))


INCOMPLETE_RUNS_SQL = """
    WITH files AS (
        SELECT size_bytes, ends_with(file_path, '/_SUCCESS') AS is_marker,
            unnest(regexp_extract(file_path, '^(.*)-(logs|template-summary)/[^/]*$', ['run', 'kind']))
        FROM stored_objects WHERE store = 'processed'
    )
    SELECT run,
        coalesce(min(if(is_marker, 'complete', 'partial')) FILTER (kind = 'logs'), 'missing') AS logs_state,
        coalesce(min(if(is_marker, 'complete', 'partial')) FILTER (kind <> 'logs'), 'missing') AS summary_state,
        count(*) FILTER (NOT is_marker) AS leftover_files, sum(if(is_marker, 0, size_bytes))::BIGINT AS leftover_bytes
    FROM files WHERE kind <> '' GROUP BY run HAVING logs_state <> 'complete' OR summary_state <> 'complete'
"""


def export_sql_result(
    spark: SparkSession, data_dir: str, level: str = "ERROR", day: date = REPORT_DAY
) -> DataFrame:
    """Export the rows at ``level`` for the seven days ending on ``day`` to CSV, and read them back."""
    read_table(spark, data_dir, "past_rows").createOrReplaceTempView("past_rows")
    end_time = datetime.combine(day + timedelta(days=1), time.min, UTC)
    parameters = {
        "level": level,
        "since": end_time - timedelta(days=7),
        "until": end_time,
    }
    return read_export(
        spark,
        export_query(
            spark, _ROWS_BY_LEVEL_SQL, parameters, new_workspace_path(spark, "export")
        ),
    )


WEEKLY_ERRORS_SQL = f"""
    SELECT ts, service, template_id, message FROM past_rows
    WHERE level = 'ERROR' AND DATE '{REPORT_DAY}' - {sql.utc_date("ts")} BETWEEN 0 AND 6
"""
