"""Compare every query expressible in SQL with its reference SQL on sample logs, edge cases and empty tables."""

import pytest

from logloom.queries import (
    enrichment,
    incidents,
    learning,
    lines,
    mining,
    model_calls,
    parameters,
    statistics,
    storage,
    summaries,
    verdicts,
)
from tests.comparing import assert_equals_sql

SQL_BY_QUERY = {
    lines.mask_lines: lines.MASKED_LINES_SQL,
    lines.mask_custom_rules: lines.CUSTOM_MASKED_LINES_SQL,
    lines.tokenize_lines: lines.LINE_TOKENS_SQL,
    lines.bucket_profile: lines.BUCKET_PROFILE_SQL,
    lines.parse_events: lines.PARSED_EVENTS_SQL,
    lines.json_field_census: lines.JSON_FIELD_PROFILE_SQL,
    lines.log_quality_report: lines.LOG_QUALITY_SQL,
    lines.arrival_delay_report: lines.ARRIVAL_DELAYS_SQL,
    mining.match_known_templates: mining.KNOWN_TEMPLATES_SQL,
    summaries.parse_summaries: summaries.PARSED_SUMMARIES_SQL,
    summaries.distinct_templates: summaries.DISTINCT_TEMPLATES_SQL,
    summaries.rank_templates: summaries.RANKED_TEMPLATES_SQL,
    summaries.summary_run_diff: summaries.RUN_DIFFERENCES_SQL,
    summaries.consolidate_summaries: summaries.CONSOLIDATED_TEMPLATES_SQL,
    summaries.template_families: summaries.TEMPLATE_FAMILIES_SQL,
    summaries.similar_template_pairs: summaries.SIMILAR_PAIRS_SQL,
    enrichment.incremental_analysis_job: enrichment.MERGED_VERDICTS_SQL,
    enrichment.triage_job: enrichment.TRIAGE_LABELS_SQL,
    model_calls.retry_throttled_batches: model_calls.RETRY_OUTCOMES_SQL,
    model_calls.parse_analysis_replies: model_calls.ANALYSIS_REPLIES_SQL,
    model_calls.parse_pattern_replies: model_calls.PATTERN_REPLIES_SQL,
    model_calls.parse_action_replies: model_calls.ACTION_REPLIES_SQL,
    model_calls.failed_model_calls: model_calls.FAILED_CALLS_SQL,
    model_calls.validate_analyses: model_calls.VALIDATED_ANALYSES_SQL,
    model_calls.model_usage_report: model_calls.MODEL_USAGE_SQL,
    verdicts.current_verdicts: verdicts.LATEST_VERDICTS_SQL,
    verdicts.prioritize_analyses: verdicts.PRIORITIES_SQL,
    verdicts.severity_exposure: verdicts.SEVERITY_EXPOSURE_SQL,
    verdicts.noise_filter: verdicts.NOISE_SAVINGS_SQL,
    statistics.template_stats_backfill: statistics.ALL_STATS_SQL,
    statistics.template_stats_job: statistics.DAILY_STATS_SQL,
    statistics.stats_for_triage: statistics.TRIAGE_STATS_SQL,
    statistics.consolidated_template_stats: statistics.CONSOLIDATED_STATS_SQL,
    statistics.template_novelty: statistics.NOVELTY_SQL,
    statistics.rarest_templates: statistics.RAREST_TEMPLATES_SQL,
    statistics.noisiest_templates: statistics.MOST_FREQUENT_TEMPLATES_SQL,
    statistics.template_spikes: statistics.SPIKES_SQL,
    parameters.parameter_profile: parameters.PARAMETER_PROFILE_SQL,
    parameters.parameter_outliers: parameters.PARAMETER_OUTLIERS_SQL,
    incidents.error_bursts: incidents.ERROR_BURSTS_SQL,
    incidents.template_cooccurrence: incidents.COOCCURRENCE_SQL,
    incidents.stack_trace_groups: incidents.STACK_TRACE_GROUPS_SQL,
    incidents.error_user_impact: incidents.USER_IMPACT_SQL,
    incidents.alert_context: incidents.ALERT_CONTEXT_SQL,
    incidents.service_failure_edges: incidents.FAILURE_EDGES_SQL,
    storage.retention_tiers: storage.RETENTION_TIERS_SQL,
    storage.unfinished_runs: storage.INCOMPLETE_RUNS_SQL,
    storage.export_sql_result: storage.WEEKLY_ERRORS_SQL,
}

QUERIES_WITHOUT_SQL = [
    mining.label_lines_online,
    mining.mine_templates_jaccard,
    mining.mine_templates,
    mining.most_frequent_messages,
    mining.label_lines_final,
    mining.mine_messages_by_service,
    mining.mining_agreement,
    mining.update_catalogue,
    mining.extract_parameters,
    mining.processed_rows_job,
    enrichment.render_prompt_batches,
    enrichment.explain_root_causes,
    enrichment.discover_issue_patterns,
    enrichment.plan_remediations,
    enrichment.staged_enrichment_job,
    statistics.sample_rows_per_template,
    parameters.approx_heavy_parameters,
    incidents.root_cause_ranking,
    learning.learn_template_severity,
    learning.learn_triage_labels,
    learning.cluster_template_topics,
    learning.unusual_hours,
]


@pytest.mark.parametrize("tables", ["medium_data", "awkward_data", "empty_data"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    assert_equals_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_query_returns_no_rows_for_empty_tables(spark, empty_data, query):
    assert query(spark, empty_data).collect() == []
