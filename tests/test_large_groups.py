"""Tests that fallback plans for groups too large for one task return the same results as the default plans."""

from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from itertools import combinations
from random import Random

import numpy as np
import pytest

from logloom.operators import episodes, failures, relations, service_graph
from logloom.queries import incidents
from logloom.sources.tables import read_table
from tests.awkward_tables import read_table_rows
from tests.brute_force import parse_event
from tests.comparing import assert_equals_sql, assert_same_rows

pytestmark = pytest.mark.usefixtures("many_partitions")

SQL_BY_QUERY = {
    failures.alert_context: incidents.ALERT_CONTEXT_SQL,
}


@pytest.mark.parametrize("operator", SQL_BY_QUERY)
def test_range_partitioned_hot_keys_match_reference_sql(spark, awkward_data, operator):
    assert_equals_sql(
        operator(read_table(spark, awkward_data, "raw_lines"), hot_rows=10),
        SQL_BY_QUERY[operator],
        awkward_data,
    )


@pytest.mark.parametrize(("threshold", "crowded"), [(0.8, 1), (0.5, 3), (0.8, 10**6)])
def test_finds_all_similar_pairs_regardless_of_block_splitting(
    spark, threshold, crowded
):
    rng = Random(4)
    templates = sorted(
        {
            " ".join(rng.choices("abcdefghijklm", k=rng.randint(1, 18)))
            for _ in range(400)
        }
    )
    scored_pairs = (
        (a, b, len(set(a.split()) & set(b.split())) / len({*a.split(), *b.split()}))
        for a, b in combinations(templates, 2)
    )
    templates_df = spark.createDataFrame(
        [(template,) for template in templates], "template string"
    )
    assert_same_rows(
        relations.find_similar_pairs(templates_df, threshold, crowded=crowded),
        [pair for pair in scored_pairs if pair[2] >= threshold],
    )


def test_outage_affecting_all_templates_adds_no_cooccurrence_pairs(spark):
    outage_ts = datetime(2026, 3, 1, tzinfo=UTC)
    isolated_errors = [
        (f"t{i}", outage_ts + timedelta(minutes=1 + i)) for i in range(30_000)
    ]
    rows = [
        *isolated_errors,
        *((template_id, outage_ts) for template_id, _ in isolated_errors),
        ("t1", isolated_errors[0][1]),
    ]
    errors_df = spark.createDataFrame(
        [(*row, "ERROR") for row in rows],
        "template_id string, ts timestamp, level string",
    )
    assert_same_rows(
        episodes.cooccurring_errors(errors_df), [("t0", "t1", 2, 2 * 30_001 / 6)]
    )


def compute_reference_pagerank(data_dir, damping):
    edges_by_hour = defaultdict(Counter)
    for event in (
        parse_event(row["raw"]) for row in read_table_rows(data_dir, "raw_lines")
    ):
        if str(event.get("lvl")).upper() == "ERROR" and None not in (
            event["ts"],
            event["service"],
            event["target_service"],
        ):
            hour = (
                event["ts"].astimezone(UTC).replace(minute=0, second=0, microsecond=0)
            )
            edges_by_hour[hour][event["service"], event["target_service"]] += 1
    for hour, edges in edges_by_hour.items():
        nodes = sorted({service for edge in edges for service in edge})
        weights = np.array([[edges[src, dst] for dst in nodes] for src in nodes], float)
        weights[weights.sum(axis=1) == 0] = 1
        transition_matrix = weights / weights.sum(axis=1, keepdims=True)
        scores = np.linalg.solve(
            np.eye(len(nodes)) - damping * transition_matrix.T,
            np.full(len(nodes), (1 - damping) / len(nodes)),
        )
        yield from ((hour, node, score) for node, score in zip(nodes, scores.tolist()))


@pytest.mark.parametrize("tables", ["medium_data", "awkward_data"])
def test_root_cause_scores_match_reference_pagerank(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        incidents.root_cause_ranking(spark, data_dir),
        compute_reference_pagerank(data_dir, 0.85),
    )


def test_join_based_ranking_of_large_graphs_matches_reference_pagerank(
    spark, awkward_data
):
    ranked_df = service_graph.rank_root_causes(
        read_table(spark, awkward_data, "raw_lines"), damping=0.3, edges_per_task=12
    )
    assert_same_rows(ranked_df, compute_reference_pagerank(awkward_data, 0.3))
