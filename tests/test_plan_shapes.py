"""Tests for physical plan properties that determine performance at scale."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from logloom.operators import trends
from logloom.operators.enrichment import replies
from logloom.operators.events import parse_events
from logloom.operators.mining.catalogue import label_known
from logloom.operators.mining.online import label_online, sweep_settings
from logloom.operators.patterns import with_pattern
from logloom.plans.statistics import backfill_stats, get_stats_table
from logloom.sources.tables import read_table
from tests.comparing import get_physical_plan


@pytest.fixture
def table(spark, small_data):
    return lambda name: read_table(spark, small_data, name)


def test_masking_runs_in_jvm_and_is_not_duplicated_by_filter(table):
    patterns_df = with_pattern(table("raw_lines")).select("pattern")
    plan = get_physical_plan(patterns_df.filter(F.col("pattern") != ""))
    assert (
        "Python" not in plan
        and "Exchange" not in plan
        and "ReadSchema: struct<raw:string>" in plan
    )
    assert plan.count("regexp_replace") == get_physical_plan(patterns_df).count(
        "regexp_replace"
    )


def test_each_line_is_parsed_once(table):
    errors_df = (
        parse_events(table("raw_lines"))
        .filter(F.col("level") == "ERROR")
        .dropna(subset=["ts", "service"])
    )
    assert get_physical_plan(errors_df).count("from_json") == 1


def test_online_mining_shuffles_at_most_once(table):
    assert get_physical_plan(label_online(table("raw_lines"))).count("Exchange") == 1
    assert "Exchange" not in get_physical_plan(
        label_online(table("raw_lines"), order=None)
    )


def test_sweep_partition_counts_scale_with_input_size(spark, monkeypatch):
    monkeypatch.setattr("logloom.session._BYTES_PER_TASK", 1000)

    def get_partition_counts(num_lines):
        lines_df = spark.range(num_lines).selectExpr(
            "id AS line_id", "string(id div 10) AS file_path", "'job done' AS raw"
        )
        plan = get_physical_plan(sweep_settings(lines_df, [40], [64]))
        return [
            int(count) for count in re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan)
        ]

    baseline_counts = get_partition_counts(2000)
    assert len(baseline_counts) == 2 and get_partition_counts(6000) == [
        3 * count for count in baseline_counts
    ]


def test_template_matching_and_reply_validation_do_not_shuffle(table):
    assert "Exchange" not in get_physical_plan(
        label_known(table("raw_lines"), table("template_snapshot"))
    )
    assert "Exchange" not in get_physical_plan(
        replies.validate_analyses(replies.with_reply(table("model_calls")))
    )


def test_rarest_templates_pushes_down_date_filter_and_limits_before_shuffle(
    table, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(
        trends.find_rarest_templates(table("past_rows"), date(2026, 3, 8))
    )
    assert "GreaterThanOrEqual(ts," in plan and "LessThan(ts," in plan
    assert "10, Partial" in plan


def test_sampling_applies_broadcast_joins_before_shuffle(table):
    plan = get_physical_plan(trends.sample_per_template(table("past_rows")))
    assert (
        plan.rpartition("Exchange hashpartitioning")[2].count("BroadcastHashJoin") == 2
    )


def test_merge_reads_only_affected_partitions(spark, table, tmp_path):
    backfill_stats(table("past_rows"), str(tmp_path), date(2026, 2, 12))
    affected_df = get_stats_table(spark, str(tmp_path)).read_partitions_of(
        spark.sql("SELECT '2026-02-11' AS date")
    )
    assert "DataFilters: []" in get_physical_plan(
        affected_df
    ) and "PartitionFilters: []" not in get_physical_plan(affected_df)
    assert {row.date for row in affected_df.collect()} == {"2026-02-11"}
