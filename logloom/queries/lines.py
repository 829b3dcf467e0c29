"""Queries that mask, tokenize, parse and quality-check raw lines and stream records before mining."""

from pyspark.sql import DataFrame, SparkSession

from logloom.operators import events, patterns, quality
from logloom.operators.mining import buckets
from logloom.queries import sql_parts as sql
from logloom.settings import Settings
from logloom.sources.tables import read_table, read_text_table


def mask_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace identifiers, addresses, hex sequences, numbers and commands in each line with placeholders."""
    return patterns.with_masked(read_text_table(spark, data_dir, "raw_lines")).select(
        "line_id", "masked"
    )


MASKED_LINES_SQL = f"SELECT line_id, {sql.masked('raw')} AS masked FROM raw_lines"


def mask_custom_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask each line with the user-defined rules in ``mask_rules`` and count the rules that matched."""
    settings = Settings(
        rules=patterns.rules_from_table(read_table(spark, data_dir, "mask_rules"))
    )
    masked = patterns.with_rule_hits(
        read_text_table(spark, data_dir, "raw_lines"), settings=settings
    )
    return masked.select("line_id", "masked", "rules_hit")


CUSTOM_MASKED_LINES_SQL = r"""
    WITH RECURSIVE rules AS (SELECT *, row_number() OVER (ORDER BY rule_no) AS turn FROM mask_rules),
    steps AS (
        SELECT line_id, raw AS masked, 0 AS rules_hit, 0::BIGINT AS done FROM raw_lines
        UNION ALL
        SELECT line_id, regexp_replace(masked, regex_pattern, '<:' || replace(mask_with, '\', '\\') || ':>', 'g'),
            rules_hit + regexp_matches(masked, regex_pattern)::INT, turn
        FROM steps JOIN rules ON turn = done + 1
    )
    SELECT line_id, masked, rules_hit FROM steps WHERE done = (SELECT count(*) FROM rules)
"""


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's tokens for mining, and the leading token used to assign its bucket."""
    tokenized = patterns.with_tokens(read_text_table(spark, data_dir, "raw_lines"))
    return tokenized.select("line_id", "tokens", "token_count", "head")


LINE_TOKENS_SQL = f"""
    SELECT line_id, tokens, len(tokens)::INT AS token_count,
        CASE WHEN regexp_matches(tokens[1], '[0-9]') THEN '<:*:>' ELSE coalesce(tokens[1], '') END AS head
    FROM (SELECT line_id, {sql.tokens("raw")} AS tokens FROM raw_lines)
"""


def bucket_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and distinct line counts for each mining bucket."""
    return buckets.profile_buckets(read_text_table(spark, data_dir, "raw_lines"))


BUCKET_PROFILE_SQL = f"""
    WITH lines AS (
        SELECT *, row_number() OVER (ORDER BY file_path, line_id) AS turn
        FROM ({LINE_TOKENS_SQL}) JOIN raw_lines USING (line_id)
    ), kept AS (
        SELECT token_count, head, head AS own_head FROM lines WHERE head <> '<:*:>' GROUP BY token_count, head
        QUALIFY row_number() OVER (PARTITION BY token_count ORDER BY min(turn)) <= 99
    )
    SELECT token_count, coalesce(own_head, '<:*:>') AS head, count(*) AS line_count,
        count(DISTINCT tokens) AS distinct_lines
    FROM lines LEFT JOIN kept USING (token_count, head) GROUP BY 1, 2
"""


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line into a typed event; non-JSON lines keep their text as the message."""
    parsed = events.parse_events(read_text_table(spark, data_dir, "raw_lines"))
    return parsed.select("line_id", "is_event", *events.EVENT_FIELDS)


PARSED_EVENTS_SQL = (
    f"SELECT line_id, is_event, {', '.join(events.EVENT_FIELDS)} FROM {sql.events()}"
)


def json_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the observed schema of each service's JSON logs."""
    return quality.profile_json_fields(read_text_table(spark, data_dir, "raw_lines"))


JSON_FIELD_PROFILE_SQL = f"""
    WITH objects AS (
        SELECT service, doc, count(*) OVER (PARTITION BY service) AS total FROM {sql.events()} WHERE is_event
    ), counts AS (
        SELECT service, entry.key AS field,
            CASE WHEN entry.type = 'VARCHAR' THEN 'string'
                WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(entry.type) END AS json_type,
            count(*) AS line_count, count(*) / any_value(total) AS share
        FROM objects, json_each(doc) AS entry GROUP BY 1, 2, 3
    )
    SELECT *, count(*) FILTER (json_type <> 'null') OVER (PARTITION BY service, field) > 1 AS conflicting FROM counts
"""


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per sender that are blank, malformed, duplicated or oversized, or lack a timestamp or level."""
    return quality.build_quality_report(read_text_table(spark, data_dir, "raw_lines"))


LOG_QUALITY_SQL = f"""
    SELECT sender, count(*) AS line_count, count(*) FILTER (is_event) AS event_lines,
        count(*) FILTER (opening = '') AS blank_lines,
        count(*) FILTER (NOT is_event AND opening = '{{') AS broken_json,
        count(*) FILTER (NOT is_event AND opening NOT IN ('', '{{')) AS text_lines,
        count(*) FILTER (is_event AND ts IS NULL) AS bad_time,
        count(*) FILTER (is_event AND level IS NULL) AS bad_level,
        count(*) FILTER (length(raw) > 4096) AS oversize, count(*) - count(DISTINCT raw) AS repeated_lines
    FROM (SELECT *, left(ltrim(raw, ' ' || chr(9)), 1) AS opening FROM {sql.events()}) GROUP BY sender
"""


def arrival_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sender's ingestion lag and how many events land in another day's partition."""
    return quality.compute_arrival_delays(
        read_text_table(spark, data_dir, "stream_records")
    )


ARRIVAL_DELAYS_SQL = f"""
    SELECT sender, count(*) AS event_count, count(*) FILTER (delay > 300) AS late_count,
        count(*) FILTER (delay < 0) AS early_count,
        count(*) FILTER ({sql.utc_date("ts")} <> {sql.utc_date("arrived_at")}) AS other_day_count,
        quantile_disc(delay, 0.5) AS median_delay, max(delay) AS max_delay
    FROM (SELECT *, (epoch_us(arrived_at) - epoch_us(ts)) / 1e6 AS delay FROM {sql.events("stream_records", "payload")})
    WHERE ts IS NOT NULL GROUP BY sender
"""
