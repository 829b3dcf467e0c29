"""Queries over the template summaries written by previous mining runs."""

from pyspark.sql import DataFrame, SparkSession

from logloom.operators import relations, summaries
from logloom.plans.housekeeping import quarantine_bad_summaries
from logloom.queries import sql_parts as sql
from logloom.session import materialize, new_workspace_path
from logloom.sources.tables import read_text_table


def parse_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all summary lines permissively. Invalid lines are also written to a quarantine directory."""
    lines_df = read_text_table(spark, data_dir, "summary_lines")
    parsed_df = quarantine_bad_summaries(
        lines_df, new_workspace_path(spark, "quarantine")
    )
    return parsed_df.select("run", "template", "count", "problem")


PARSED_SUMMARIES_SQL = f"""
    SELECT split_part(file_path, '-template-summary', 1) AS run, {sql.json_text("doc", "template")} AS template,
        {sql.json_integer("doc", "count")} AS count,
        CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN template IS NULL THEN 'no_template' WHEN count IS NULL THEN 'no_count' END AS problem
    FROM (SELECT *, {sql.json_value("raw")} AS doc FROM summary_lines) WHERE contains(file_path, '-template-summary')
"""


def distinct_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct templates across all runs, each with a stable ID and its latest count."""
    return summaries.get_latest_template_counts(_read_parsed_summaries(spark, data_dir))


_RUN_COUNTS_SQL = f"""
    SELECT run, template, sum(count)::BIGINT AS count FROM ({PARSED_SUMMARIES_SQL})
    WHERE template IS NOT NULL GROUP BY run, template
"""

DISTINCT_TEMPLATES_SQL = f"""
    SELECT template, left(sha256(template), 32) AS template_id, arg_max_null(count, run) AS count,
        count(*) AS run_count, min(run) AS first_run, max(run) AS last_run
    FROM ({_RUN_COUNTS_SQL}) GROUP BY template
"""


def latest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ``template`` and ``count`` from ``distinct_templates``."""
    return distinct_templates(spark, data_dir).select("template", "count")


def rank_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank templates by frequency, with their individual and cumulative share of log volume."""
    return summaries.rank_templates(latest_counts(spark, data_dir))


RANKED_TEMPLATES_SQL = f"""
    SELECT template, count, row_number() OVER ranking AS place, count / nullif(sum(count) OVER (), 0) AS share,
        sum(count) OVER ranking / nullif(sum(count) OVER (), 0) AS cumulative_share
    FROM ({DISTINCT_TEMPLATES_SQL}) WHERE count IS NOT NULL WINDOW ranking AS (ORDER BY count DESC, template)
"""


def summary_run_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the templates that were added, were removed or changed count between consecutive runs."""
    return summaries.diff_consecutive_runs(_read_parsed_summaries(spark, data_dir))


RUN_DIFFERENCES_SQL = f"""
    WITH counts AS (SELECT run, template, coalesce(count, 0) AS count FROM ({_RUN_COUNTS_SQL})),
    steps AS (SELECT run, lag(run) OVER (ORDER BY run) AS earlier FROM counts GROUP BY run QUALIFY earlier IS NOT NULL),
    current AS (SELECT run, template, count AS count_after FROM steps JOIN counts USING (run)),
    former AS (SELECT steps.run, template, count AS count_before FROM steps JOIN counts ON counts.run = earlier)
    SELECT run, template,
        CASE WHEN count_before IS NULL THEN 'new' WHEN count_after IS NULL THEN 'gone' ELSE 'changed' END AS change,
        count_before, count_after
    FROM current FULL JOIN former USING (run, template) WHERE count_before IS DISTINCT FROM count_after
"""

_SPLIT_TEMPLATES_SQL = f"SELECT template, count, string_split(template, ' ') AS parts FROM ({DISTINCT_TEMPLATES_SQL})"


def consolidate_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each template to the most general template that matches it, as only that one needs a model call."""
    return relations.consolidate_templates(materialize(latest_counts(spark, data_dir)))


CONSOLIDATED_TEMPLATES_SQL = f"""
    WITH templates AS ({_SPLIT_TEMPLATES_SQL}), folded AS (
        SELECT narrow.template, narrow.count, wide.template AS general_template
        FROM templates narrow JOIN templates wide ON {sql.covers("wide.parts", "narrow.parts")}
        QUALIFY 1 = row_number() OVER (
            PARTITION BY narrow.template ORDER BY {sql.wildcards("wide.parts")} DESC, wide.template)
    )
    SELECT template, general_template,
        (sum(coalesce(count, 0)) OVER (PARTITION BY general_template))::BIGINT AS general_count
    FROM folded
"""


def template_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group templates into families: connected components of templates that differ by a single token."""
    return relations.group_template_families(latest_counts(spark, data_dir))


TEMPLATE_FAMILIES_SQL = f"""
    WITH RECURSIVE templates AS ({_SPLIT_TEMPLATES_SQL}), neighbours AS (
        SELECT a.template, b.template AS other
        FROM templates a JOIN templates b ON len(a.parts) = len(b.parts)
        WHERE len(a.parts) >= 4 AND len(list_filter(list_zip(a.parts, b.parts), lambda pair: pair[1] <> pair[2])) = 1
    ), reached AS (
        SELECT template AS origin, template FROM templates
        UNION SELECT origin, other FROM reached JOIN neighbours USING (template)
    )
    SELECT template, family, count(*) OVER kin AS family_size,
        (sum(coalesce(count, 0)) OVER kin)::BIGINT AS family_count
    FROM (SELECT template, min(origin) AS family FROM reached GROUP BY template) JOIN templates USING (template)
    WINDOW kin AS (PARTITION BY family)
"""


def similar_template_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-duplicate templates that mining does not merge, including those of different lengths."""
    return relations.find_similar_pairs(latest_counts(spark, data_dir))


SIMILAR_PAIRS_SQL = f"""
    WITH sets AS (
        SELECT template, list_distinct(list_filter(parts, lambda token: token NOT IN ('', '<:*:>'))) AS tokens
        FROM ({_SPLIT_TEMPLATES_SQL}) WHERE len(tokens) > 0
    )
    SELECT a.template AS template_a, b.template AS template_b,
        len(list_intersect(a.tokens, b.tokens)) / len(list_distinct(a.tokens || b.tokens)) AS similarity
    FROM sets a JOIN sets b ON a.template < b.template WHERE similarity >= 0.8
"""


def _read_parsed_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.parse_summaries(read_text_table(spark, data_dir, "summary_lines"))
