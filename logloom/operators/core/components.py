"""Connected components of a graph represented as an edge list."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.operators.core.joins import null_safe_join
from logloom.session import Scratch, materialize, materialize_counted

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in the ``a``-``b`` edge list with a representative node of its ``component``.

    Until the graph fits in one task, each node is merged into its first neighbour in a pseudo-random
    order (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions", 2018).
    Each contraction step removes a constant fraction of the nodes, regardless of the graph's diameter.
    """
    with Scratch(edges.sparkSession) as scratch:
        return _contract_components(
            edges.select("a", "b"), edges_per_task, scratch, step=0
        )


def _contract_components(
    edges: DataFrame, edges_per_task: int, scratch: Scratch, step: int
) -> DataFrame:
    materialize_fn = scratch.store_counted if step else materialize_counted
    edges, edge_count = materialize_fn(edges.filter(F.col("a") != F.col("b")))
    if edge_count <= edges_per_task:
        return edges.coalesce(1).mapInArrow(
            _union_find, edges.toDF("node", "component").schema
        )

    endpoints = edges.select(F.explode(F.array("a", "b")).alias("node"), "a", "b")
    min_endpoint = F.least(
        *(
            F.struct(
                F.xxhash64(F.lit(step), side).alias("draw"), F.col(side).alias("id")
            )
            for side in "ab"
        )
    )
    merge_targets = materialize(
        endpoints.groupBy("node").agg(F.min(min_endpoint)["id"].alias("into"))
    )
    for side in "ab":
        edges = (
            null_safe_join(edges, merge_targets.toDF(side, "into"), [side])
            .drop(side)
            .withColumnRenamed("into", side)
        )
    contracted = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()
    labels = _contract_components(contracted, edges_per_task, scratch, step + 1).toDF(
        "into", "component"
    )
    return materialize(
        null_safe_join(merge_targets, labels, ["into"], "left").select(
            "node", F.coalesce("component", "into").alias("component")
        )
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents = {}

    def find_root(node):
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    node_type = None
    for batch in batches:
        node_type = batch["a"].type
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            smaller, larger = sorted((find_root(a), find_root(b)))
            parents[larger] = smaller
    if parents:
        nodes = list(parents)
        columns = [
            pa.array(nodes, node_type),
            pa.array([find_root(node) for node in nodes], node_type),
        ]
        yield pa.record_batch(columns, names=["node", "component"])
