"""Build and rank the graph of failed service-to-service calls, using error events that have a ``target_service``."""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.json_values import may_contain_key
from logloom.functions.times import HOUR, time_bucket_start, time_bucket
from logloom.operators.core.groups import map_sorted_groups
from logloom.operators.core.joins import (
    null_safe_join,
    sized_for_join,
    with_group_aggregates,
)
from logloom.operators.events import parse_events
from logloom.session import Scratch, materialize, materialize_counted

EDGES_PER_TASK = 1_000_000

_EDGE_KEYS = ["service", "target_service"]


def build_failure_edges(lines: DataFrame) -> DataFrame:
    """Compute the failure count, affected request count and most frequent error type for each caller-target pair."""
    failures = materialize(_extract_failed_calls(lines, "request_id", "error_type"))
    edges = failures.groupBy(*_EDGE_KEYS).agg(
        F.count("*").alias("failure_count"),
        F.count_distinct("request_id").alias("request_count"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )
    mode = F.min(F.struct(-F.col("count"), "error_type"))["error_type"].alias(
        "commonest_error_type"
    )
    top_errors = (
        failures.dropna(subset="error_type")
        .groupBy(*_EDGE_KEYS, "error_type")
        .count()
        .groupBy(*_EDGE_KEYS)
        .agg(mode)
    )
    return edges.join(top_errors, _EDGE_KEYS, "left").select(
        *_EDGE_KEYS,
        "failure_count",
        "request_count",
        "commonest_error_type",
        "first_seen",
        "last_seen",
    )


def rank_root_causes(
    lines: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-12,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Rank likely root causes by running PageRank on each hour's failure graph.

    Scores propagate along failed calls and accumulate at downstream services. An hour with at most
    ``edges_per_task`` distinct edges is ranked in a single task; larger graphs use distributed joins.
    """
    failures = _extract_failed_calls(lines).dropna(subset="ts")
    edges, edge_count = materialize_counted(
        failures.groupBy(time_bucket(F.col("ts"), HOUR).alias("hour"), *_EDGE_KEYS).agg(
            F.count("*").alias("weight")
        )
    )
    large_hour_count = 0
    if edge_count > edges_per_task:
        large_hours, large_hour_count = sized_for_join(
            edges.groupBy("hour").count().filter(F.col("count") > edges_per_task)
        )
    if large_hour_count:
        large_hour_scores = _rank_by_joins(
            edges.join(large_hours, "hour", "left_semi"), damping, tolerance
        )
        scores = _rank_in_tasks(
            edges.join(large_hours, "hour", "left_anti"), damping, tolerance
        ).unionByName(large_hour_scores)
    else:
        scores = _rank_in_tasks(edges, damping, tolerance)
    return scores.select(
        time_bucket_start(F.col("hour"), HOUR).alias("hour_start"), "service", "score"
    )


def _extract_failed_calls(lines: DataFrame, *extra_fields: str) -> DataFrame:
    fields = [*_EDGE_KEYS, "ts", *extra_fields]
    events = parse_events(
        lines.filter(may_contain_key(F.col("raw"), "target_service")),
        ["level", *fields],
    )
    return (
        events.filter(F.col("level") == "ERROR")
        .dropna(subset=_EDGE_KEYS)
        .select(*fields)
    )


def _compute_max_iterations(damping: float, tolerance: float) -> int:
    """Return the iterations needed to reach ``tolerance``, given that each one shrinks the error by the damping factor."""
    return math.ceil(math.log(tolerance) / math.log(damping))


def _rank_in_tasks(edges: DataFrame, damping: float, tolerance: float) -> DataFrame:
    max_iterations = _compute_max_iterations(damping, tolerance)

    def compute_pagerank(rows: Iterator[tuple]) -> Iterator[tuple]:
        hours, callers, targets, weights = zip(*rows)
        node_ids = {
            name: index for index, name in enumerate(dict.fromkeys(callers + targets))
        }
        src, dst = (
            np.array([node_ids[name] for name in names]) for names in (callers, targets)
        )
        damped_weights = damping * np.array(weights) / np.bincount(src, weights)[src]
        scores = np.full(len(node_ids), 1 / len(node_ids))
        for _ in range(max_iterations):
            contributions = np.bincount(
                dst, scores[src] * damped_weights, len(node_ids)
            )
            previous_scores, scores = scores, contributions + (
                1 - contributions.sum()
            ) / len(node_ids)
            if np.abs(scores - previous_scores).sum() < tolerance:
                break
        return (
            (hours[0], name, score) for name, score in zip(node_ids, scores.tolist())
        )

    return map_sorted_groups(
        edges,
        ["hour"],
        _EDGE_KEYS,
        compute_pagerank,
        "hour bigint, service string, score double",
    )


def _rank_by_joins(edges: DataFrame, damping: float, tolerance: float) -> DataFrame:
    node_keys = ["hour", "service"]
    links = materialize(
        with_group_aggregates(edges, node_keys, outgoing=F.sum("weight")).select(
            *node_keys,
            "target_service",
            (damping * F.col("weight") / F.col("outgoing")).alias("share"),
        )
    )
    nodes = edges.select(
        "hour", F.explode(F.array(*_EDGE_KEYS)).alias("service")
    ).distinct()
    scores = materialize(
        with_group_aggregates(nodes, ["hour"], nodes=F.count("*")).withColumn(
            "score", 1 / F.col("nodes")
        )
    )
    with Scratch(edges.sparkSession) as scratch:
        for _ in range(_compute_max_iterations(damping, tolerance)):
            scores, metrics = scratch.store_measured(
                _run_pagerank_iteration(links, scores, node_keys), moved=F.sum("moved")
            )
            if metrics["moved"] < tolerance:
                break
        return materialize(scores.select(*node_keys, "score"))


def _run_pagerank_iteration(
    links: DataFrame, scores: DataFrame, node_keys: list[str]
) -> DataFrame:
    contributions = null_safe_join(links, scores, node_keys).select(
        "hour",
        F.col("target_service").alias("service"),
        (F.col("score") * F.col("share")).alias("flow"),
    )
    incoming_mass = contributions.groupBy(*node_keys).agg(
        F.sum("flow").alias("received")
    )
    teleport_mass = incoming_mass.groupBy("hour").agg(
        (1 - F.sum("received")).alias("undirected")
    )
    score = F.coalesce("received", F.lit(0.0)) + F.col("undirected") / F.col("nodes")
    return null_safe_join(
        scores.join(incoming_mass, node_keys, "left"), teleport_mass, ["hour"]
    ).select(
        *node_keys,
        "nodes",
        F.abs(score - F.col("score")).alias("moved"),
        score.alias("score"),
    )
